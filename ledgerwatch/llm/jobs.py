"""Jobs over the tables of a corpus folder: one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.byte_repeats import remove_shared_strings
from ledgerwatch.llm.decontamination import find_contamination
from ledgerwatch.llm.embedding_groups import near_embeddings
from ledgerwatch.llm.language_id import identify_languages
from ledgerwatch.llm.pieces import PieceModel, default_model_path, encode_documents
from ledgerwatch.llm.quality import judge_quality
from ledgerwatch.llm.sharding import assign_shards
from ledgerwatch.llm.simhash import near_duplicates
from ledgerwatch.llm.surrogates import replace_personal_data
from ledgerwatch.llm.tables import documents, key_remainder, stored
from ledgerwatch.llm.toxicity import rate_toxicity
from ledgerwatch.llm.vector_codes import codebook_digest, compress_vectors
from ledgerwatch.llm.word_repeats import remove_repeated_passages
from ledgerwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    return judge_quality(documents(spark, folder), read_table(spark, folder, "labels"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, with a gapless slot in each."""
    placed = assign_shards(documents(spark, folder), shards=40, keep=["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of training."""
    found = identify_languages(documents(spark, folder), keep=["doc_id", "text"])
    return found.select("doc_id", (key_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training."""
    return rate_toxicity(documents(spark, folder), read_table(spark, folder, "labels"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encode_documents(documents(spark, folder), PieceModel.load(default_model_path()))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a test item, with the item."""
    return find_contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))


def surrogate_texts(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced by surrogates that ``key`` decides."""
    return replace_personal_data(documents(spark, folder), key).select("doc_id", "text", "n_entities")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 20-word passages that an earlier one already has."""
    return remove_repeated_passages(documents(spark, folder)).drop("kept_text")


def without_shared_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings that one with a smaller id already has."""
    return remove_shared_strings(documents(spark, folder)).drop("kept")


def near_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding, by cosine."""
    return near_embeddings(read_table(spark, folder, "embeddings"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, its error, and the error of all embeddings with its label."""
    compressed, books = compress_vectors(read_table(spark, folder, "embeddings"))
    coded = stored(compressed, "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "other")
    two_digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("other"))).select(
        "vec_id", F.concat_ws("", two_digits).alias("code"), "error", "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"))
