"""Pass each message of a topic on once, although producers send some of them again.

A message is a retry if one with exactly the same bytes was passed on shortly before.
Messages are dealt by their bytes to a fixed number of groups.  The state of a group is
the messages that wait for the watermark and those passed on that a retry can refer to.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerwatch.schemas import TOPIC_MESSAGE
from ledgerwatch.sources import batches
from ledgerwatch.sources.topics import Topic
from ledgerwatch.streaming.held import STATE, is_released, pack, read_with_heartbeats, unpack

_COLUMNS = ["msg_partition", "msg_offset", "at", "value"]
_GROUPS = 2048


def first_sendings(waiting: list[tuple], passed: int | None, within: int) -> tuple[list[tuple], int | None]:
    """The messages that are no retries, of equal ones in order, and the time of the last one passed on."""
    kept = []
    for message in waiting:
        if passed is None or message[0] - passed > within:
            kept.append(message)
            passed = message[0]
    return kept, passed


def _kept(messages: pd.DataFrame, within: int) -> np.ndarray:
    """Flags of the messages to pass on; ``messages`` are in order and include those ``passed`` on before."""
    kept = ~messages["passed"].to_numpy(bool)
    value = messages["value"]
    repeated = np.flatnonzero(value.notna() & value.duplicated(keep=False))
    equal, passed = defaultdict(list), {}
    for place, body, at, is_passed in zip(repeated.tolist(), value.iloc[repeated], messages["at"].iloc[repeated].tolist(),
                                          messages["passed"].iloc[repeated].tolist()):
        if is_passed:
            passed[body] = at
        else:
            equal[body].append((at, place))
    kept[repeated] = False
    for body, sent in equal.items():
        kept[[place for _, place in first_sendings(sent, passed.get(body), within)[0]]] = True
    return kept


def _group_step(within: int):
    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [frame[frame["msg_partition"].notna()].assign(passed=False) for frame in frames]  # without heartbeats
        if state.exists:
            parts.insert(0, unpack(state.get))
        messages = pd.concat([part for part in parts if len(part)] or [pd.DataFrame(columns=[*_COLUMNS, "passed"])])
        messages = messages[[*_COLUMNS, "passed"]].sort_values(["at", "msg_partition", "msg_offset"])
        watermark = state.getCurrentWatermarkMs()
        ready = is_released(messages["at"].to_numpy(np.int64), watermark)
        due, waiting = messages[ready], messages[~ready]
        kept = _kept(due, within)
        if kept.any():
            yield due.loc[kept, _COLUMNS]
        due = due[(kept | due["passed"].to_numpy(bool)) & due["value"].notna().to_numpy()].assign(passed=True)
        due = due[~is_released(due["at"].to_numpy(np.int64) + within, watermark)]
        if not len(due) and not len(waiting):
            if state.exists:
                state.remove()
            return
        state.update((pack(pd.concat([part for part in (due, waiting) if len(part)])),))
        wake = min([*(due["at"][:1] + within), *waiting["at"][:1]])
        state.setTimeoutTimestamp(max(-(-int(wake) // 1000), watermark + 1))
    return step


def start_dropping_retries(spark: SparkSession, source: Topic, location: str, heartbeats: str, checkpoint: str,
                           within: _dt.timedelta = _dt.timedelta(minutes=10), delay: str = "10 minutes",
                           trigger: str = "10 seconds", available_now: bool = False,
                           max_per_trigger: int | None = None) -> StreamingQuery:
    """Write the messages of a topic that are no retries to the folder topic at ``location``.

    Messages count in the order of time, partition and offset.  One is a retry if an
    equal one was passed on at most ``within`` before it; messages without a value are
    all passed on.  A message is decided when the latest one is over ``delay`` younger;
    messages that come later than that are dropped.
    """
    messages = read_with_heartbeats(spark, source, heartbeats, delay, max_per_trigger)
    place = F.concat_ws(":", "msg_partition", "msg_offset").cast("binary")
    group = F.pmod(F.xxhash64(F.coalesce("value", place)), F.lit(_GROUPS))
    offset = F.coalesce("msg_offset", F.lit(0)).alias("msg_offset")  # heartbeats have none
    kept = messages.select("event_time", "msg_partition", offset, "at", "value", group.alias("group")).groupBy(
        "group").applyInPandasWithState(
        _group_step(within // _dt.timedelta(microseconds=1)), "msg_partition int, msg_offset long, at long, value binary",
        STATE, "append", GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        time = F.timestamp_add("MICROSECOND", F.col("at"), F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
        rows = batch.withColumn("msg_ts", time).select(*TOPIC_MESSAGE.names)
        batches.commit_batch(spark, location, batch_id, rows.write.parquet)

    when = {"availableNow": True} if available_now else {"processingTime": trigger}
    return (kept.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**when).start())


def read_kept_messages(spark: SparkSession, location: str) -> DataFrame:
    return batches.read_folder_table(spark, location, TOPIC_MESSAGE).select("msg_partition", "msg_offset", "msg_ts", "value")
