"""Token counts: how many tokens each text has under a SentencePiece model."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from memberlake.llm import pieces
from memberlake.llm.textblocks import blocks

MODEL = "piece_bpe_32k.model"


@lru_cache(maxsize=2)
def _pieces(path: str) -> pieces.Pieces:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return pieces.Pieces(pieces.at_single_spaces, lambda texts: [len(x) for x in model.encode(texts, num_threads=1)])


def count_tokens(texts: DataFrame, text: str = "text", model: str = MODEL, folder: str | None = None) -> DataFrame:
    """Adds ``n_tokens`` (long) to every row; NULL and empty texts have 0 tokens.

    Batches are cut into blocks of equal bytes and texts at spaces, where no token can reach
    across, so a text of any length takes bounded memory; only lengths leave the tokenizer.
    Special strings inside texts are ordinary text.  ``folder`` holds the model file and defaults
    to the environment variable ``TOKENIZER_DIR``; an existing ``n_tokens`` column is replaced.
    """
    texts = texts.drop("n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], model))
        for batch in batches:
            total = np.zeros(batch.num_rows, np.int64)
            for block in blocks(batch.column(text)):
                values, which, rows = known.of(block)
                if len(which):
                    lengths = np.array(values, np.int64)[which]
                    total[block.first : block.last] = np.bincount(rows, lengths, block.last - block.first)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total)], [*batch.schema.names, "n_tokens"])

    return texts.mapInArrow(count, StructType([*texts.schema.fields, StructField("n_tokens", LongType())]))


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context window."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(sized).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
