"""From raw documents to packed training sequences, in five stages.

Each stage takes the table that the one before it has written and returns the same columns, so
stages can be run, stored and restarted one by one; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from memberlake.llm import near_duplicates, packing, passages, pseudonyms, quality
from memberlake.llm.storage import stored


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Brings the length column, where there is one, in line with the changed texts."""
    return (docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else docs).select(columns)


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Adds ``_row``, a key that only rows with equal id and text share, and ``_shared``.

    The key is the id itself wherever that names one text.  Further texts of an id, and texts
    without one, get keys above all ids.  ``_shared`` tells that other rows may have the same key.
    """
    known = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min(F.xxhash64("text")).alias("_first"))
    known = stored(known.where("n > 1").select(F.col("doc_id").alias("_id"), "_first"), "shared-ids")
    joined = docs.join(known, F.col("doc_id") == F.col("_id"), "left")
    other = F.col("doc_id").isNull() | F.coalesce(F.xxhash64("text") != F.col("_first"), F.lit(False))
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    keys = {"_row": F.when(other, own).otherwise(F.col("doc_id").cast("long")), "_shared": F.col("doc_id").isNull() | F.col("_id").isNotNull()}
    return joined.withColumns(keys).select(*docs.columns, *keys)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.train(quality.labelled_documents(docs, labels))
    return quality.assess(docs, model, carry=docs.columns).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, that with the smallest id.

    Rows with equal id and text are one document, of which one row stays.  Different texts that
    share an id, or have none, are judged each by itself.
    """
    rows = _with_row_keys(docs)
    dropped = near_duplicates.near_duplicates(rows, "_row").where(~F.col("kept")).select("_row").distinct().checkpoint()
    left = rows.join(dropped, "_row", "left_anti")
    return left.where("not _shared").unionByName(left.where("_shared").dropDuplicates(["_row"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that stand in an earlier place of the corpus as well."""
    rows = _with_row_keys(docs)
    return _measured(passages.cut_passages(rows, passages.repeated_passages(rows, "_row"), "_row"), docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal data."""
    return _measured(pseudonyms.pseudonymise(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokenised documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on ``documents`` in ``sf_dir``; each writes to the shared checkpoint folder."""
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        folder = f"{shared}/pipeline-{uuid.uuid4().hex}/{number}"
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
