"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from memberlake.config import shared_folder


def stored(table: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """``table`` written to the shared folder and read again.

    This cuts the lineage, and Spark knows the size of what it reads when it chooses how to join.
    With ``schema``, columns are read as the types given there.
    """
    folder = f"{shared_folder(table.sparkSession)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(folder)
    return table.sparkSession.read.schema(schema or table.schema).parquet(folder)
