"""Drops lines that stand in many documents, such as menus, notices and licence headers.

Lines are compared by a key: the line without white space at its ends, with A-Z in lower case.
Every document's keys are exploded and hashed, the documents of each hash are counted, and the
lines over the threshold are left out when the text is put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from memberlake.llm.storage import stored

#: Lines found in at least so many documents go.
MIN_DOCUMENTS = 10

#: White space that doesn't count at the ends of a line.
_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What a line is compared by."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(text: Column, min_chars: int) -> Column:
    """The 128-bit hash of each line's key in hex, NULL for keys that are too short to count."""

    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.length(key) >= min_chars, F.md5(key))

    return F.transform(_lines(text), hashed)


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines whose key stands in at least ``min_documents`` of its rows.

    Returns all columns of ``docs`` with the new ``text``, and the longs ``n_lines`` (before
    dropping) and ``n_dropped``, which replace columns of those names.  All lines with such a key
    go, the first included; keys under ``min_chars`` code points always stay.  A NULL or empty text
    is one empty line and comes back empty.  Each row is a document of its own, whatever its other
    columns hold, so a row that was sent ten times makes its lines frequent.

    Only hashes are shuffled to count and to find the lines.  The frequent hashes are stored, so that
    Spark knows their size when it chooses between a broadcast and a shuffle.
    """
    # Distinct as text: Spark compares arrays of binary values pair by pair.
    hashes = docs.select(F.explode(F.array_distinct(_hashes(F.col("text"), min_chars))).alias("hash")).where("hash is not null")
    hashes = hashes.select(F.unhex("hash").alias("hash"))
    counts = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    frequent = stored(counts.where(F.col("n") >= min_documents).select("hash"), "frequent-lines")

    # Equal texts lose equal lines, so a text is named by its hash; the rest of the row only spreads copies.
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest"))
    spread = F.pmod(F.xxhash64(*[F.col(f"row.`{name}`") for name, kind in docs.dtypes if "map<" not in kind]), F.lit(1 << 20))
    rows = rows.withColumn("spread", spread)
    places = rows.select("digest", "spread", F.posexplode(_hashes(F.col("row.text"), min_chars)).alias("place", "hash"))
    dropped = (
        places.where("hash is not null")
        .withColumn("hash", F.unhex("hash"))
        .join(frequent, "hash", "left_semi")
        .groupBy("digest", "spread")
        .agg(F.collect_set("place").alias("dropped"))
    )
    lines = _lines(F.col("row.text"))
    count = F.size(lines)
    kept = F.array_except(F.sequence(F.lit(0), count - 1), F.col("dropped"))
    # The outer transform splits the text once, not once for every line.
    left = F.flatten(F.transform(F.array(lines), lambda split: F.transform(kept, lambda place: F.get(split, place))))
    text = F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(left, "\n"))
    new = {"text": text, "n_lines": count.cast("long"), "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
    others = [name for name in docs.columns if name not in new]
    columns = {name: F.col(f"row.`{name}`") for name in others} | new
    order = [name for name in docs.columns if name in columns] + [name for name in new if name not in docs.columns]
    return rows.join(dropped, ["digest", "spread"], "left").select(*[columns[name].alias(name) for name in order])


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its lines, how many of them were dropped, and the hash of the text that is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
