"""Prepare a corpus for training: filter, deduplicate, decontaminate, scrub and encode.

Each stage takes the documents that the one before kept and returns the same
columns; the last returns piece ids.  Stages are written as Parquet in the shared
folder and read again, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.decontamination import find_contamination
from ledgerwatch.llm.language_id import UNDETERMINED, learned_languages, predict_language
from ledgerwatch.llm.pieces import PieceModel, default_model_path, encode_documents
from ledgerwatch.llm.simhash import near_duplicates
from ledgerwatch.llm.surrogates import replace_personal_data
from ledgerwatch.llm.tables import documents, stored
from ledgerwatch.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that their names can't clash with those of a stage."""
    return docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("document"))


def unpacked(changed: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` from packed rows, ``new`` ones in place of the old."""
    new["text"] = F.col("text")
    return changed.select(*[new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be determined: null texts and texts without a letter.

    Repeated rows are judged one by one.  Languages are learned from the column ``lang``.
    """
    network = learned_languages(docs)
    found = predict_language(packed(docs), network)
    return unpacked(found.where(found["lang_pred"] != UNDETERMINED), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component.

    Texts without words count as copies of one another.  Documents without an id stay.
    """
    groups = near_duplicates(docs.select("doc_id", "text").where("doc_id is not null"))
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; null and empty texts contain none."""
    found = stored(find_contamination(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(),
                   "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def with_surrogates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in every text; ``n_chars``, if there, follows the new text."""
    changed = replace_personal_data(packed(docs), key="corpus")
    new = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return unpacked(changed, docs, **new)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text and check that decoding restores it."""
    return encode_documents(docs, PieceModel.load(default_model_path()))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_test_items),
    ("personal data", with_surrogates),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
