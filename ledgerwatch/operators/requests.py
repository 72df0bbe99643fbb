"""Validation of posted transaction bodies by the ingest endpoint's field rules.

Each body is parsed once, with every known field as a VARIANT that keeps its
JSON type, so the rules run inside the JVM:

* the body must be a JSON object;
* type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
  oldbalanceDest and newbalanceDest are required; step defaults to 1,
  isFraud and isFlaggedFraud to 0;
* no field may be an explicit null;
* step, isFraud and isFlaggedFraud must be whole numbers (3, 3.0 or "3");
* money fields must be numbers or numeric strings ("5.5" becomes 5.5);
* type, nameOrig and nameDest must be JSON strings.

Extra keys are dropped; there are no range or category checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ledgerwatch.functions.json_fields import with_json_object
from ledgerwatch.schemas import MONEY_FIELDS, NUMBER_TEXT, TRANSACTION_FIELDS

WHOLE_FIELDS = {"step": 1, "isFraud": 0, "isFlaggedFraud": 0}
_INT_MIN, _INT_MAX = -2147483648, 2147483647
_BODY = T.StructType([T.StructField(name, T.VariantType()) for name in TRANSACTION_FIELDS])


def validated_requests(requests: DataFrame, body: str = "body",
                       keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Every request with ``accepted``, ``reason`` and the 11 typed fields.

    Fields are filled only for accepted requests; ``reason`` names every
    failing field of a rejected one.  The verdict leaves through a one-element
    ``inline``, so a filter on it can't be pushed back through the rules, which
    would run them twice.
    """
    columns = [*keep, body]
    parsed = with_json_object(requests, F.col(body), _BODY, "_body", columns)
    texts = parsed.select(*columns, "_body", *[
        F.call_function("try_variant_get", F.col(f"_body.{n}"), F.lit("$"), F.lit("string")).alias(f"_text_{n}")
        for n in TRANSACTION_FIELDS])
    problems: list[Column] = []
    values: list[Column] = []
    for n in TRANSACTION_FIELDS:
        missing, text = F.col(f"_body.{n}").isNull(), F.col(f"_text_{n}")
        number = F.when(F.trim(text).rlike(NUMBER_TEXT), F.trim(text)).try_cast("double")
        if n in WHOLE_FIELDS:
            whole = (number == F.floor(number)) & number.between(_INT_MIN, _INT_MAX)
            problems.append(F.when(~missing & ~F.coalesce(whole, F.lit(False)), F.lit(f"{n} is not a whole number")))
            values.append(F.when(missing, F.lit(WHOLE_FIELDS[n])).otherwise(number.try_cast("int")).alias(n))
        elif n in MONEY_FIELDS:
            problems.append(F.when(missing, F.lit(f"{n} is missing"))
                            .when(number.isNull(), F.lit(f"{n} is not a number")))
            values.append(number.alias(n))
        else:
            kind = F.call_function("schema_of_variant", F.col(f"_body.{n}"))
            problems.append(F.when(missing, F.lit(f"{n} is missing"))
                            .when(kind != "STRING", F.lit(f"{n} is not a string")))
            values.append(text.alias(n))
    reason = F.when(F.col("_body").isNull(), F.lit("not a JSON object")).otherwise(F.concat_ws("; ", *problems))
    judged = texts.select(*columns, F.inline(F.array(F.struct(F.nullif(reason, F.lit("")).alias("reason"), *values))))
    accepted = F.col("reason").isNull()
    return judged.select(*columns, accepted.alias("accepted"), "reason",
                         *[F.when(accepted, F.col(n)).alias(n) for n in TRANSACTION_FIELDS])


def accepted_requests(requests: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """The accepted requests as typed transaction rows with defaults filled."""
    return (validated_requests(requests, keep=keep)
            .filter(F.col("accepted")).select(*keep, *TRANSACTION_FIELDS))
