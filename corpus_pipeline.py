"""Prepare a corpus for training, stage by stage.

Each stage takes the session, the documents kept so far and the folder of the corpus tables. ``run``
writes every stage's result to the cluster's shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontamination, near_duplicates, quality_rules, queries, secrets
from strata.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept; null and empty texts are judged like others."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_rules.is_good(model, queries.GOOD))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that of the smallest doc_id. Rows get a key of their
    own for this, so that doc_id may be null or repeated. Null and blank texts have no copies and stay."""
    key = max(docs.columns, key=len) + " key"  # a name that no column has
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(keyed, key).join(keyed.select(key, "doc_id"), key)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no id"), "doc_id", key)).alias("first"))
    return keyed.join(first.select(F.col("first")[key].alias(key)), key, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages cover by less than a twentieth; null and empty texts stay."""
    found = decontamination.find_passages(docs.select(F.struct(*docs.columns).alias("row"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~decontamination.contaminated()).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked and n_chars, if there, counted anew where the text changed.
    Null and empty texts stay as they are."""
    masked = secrets.mask_secrets(docs, secrets.character_ratios(secrets.labelled_strings(docs)))
    if "n_chars" not in docs.columns:
        return masked
    changed = F.coalesce(F.instr("text", "[secret]") > 0, F.lit(False))
    return masked.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids. Ids that don't decode to their text fail the job.

    The ids are stored before they are decoded: in one pass, every task would hold two Python processes
    with a vocabulary each."""
    ranks = bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = bpe.decode_ids(stored(bpe.encode_texts(docs, ranks)), ranks, decoded="decoded text")
    same = F.col("decoded text") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("token ids don't decode to their text")).cast("binary"))
    return decoded.withColumn("token_ids", checked).drop("decoded text")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
