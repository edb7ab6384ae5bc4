"""Loading the source tables with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.schemas import TABLES


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns, declared order and types.

    Casting a column to the type it already has is removed by the optimizer,
    so this costs nothing on well-typed Parquet and keeps column pruning.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = TABLES.get(name)
    return typed(df, schema) if schema is not None else df
