"""The staging CSV: nine item columns, UTF-8, with a header.

Quotes are doubled, fields holding commas, quotes or newlines are quoted,
and surrounding spaces are kept. Reading treats quoted newlines as part of
the value and turns empty fields into NULL. A staging path is a folder of
part files, so appending adds files and never rewrites earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import ITEM_COLUMNS, ITEMS

WRITE_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Empty strings of string columns become NULL."""
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def write_items_csv(items: DataFrame, path: str) -> None:
    """Append the nine item columns, in staging order, to the staging folder ``path``."""
    items.select(*ITEM_COLUMNS).write.mode("append").options(**WRITE_OPTIONS).csv(path)


def read_items_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a staging folder or file; short rows are NULL-padded, empty fields NULL.

    A missing path raises an error rather than giving an empty table.
    """
    raw = spark.read.schema(ITEMS).options(**READ_OPTIONS).csv(path)
    return blanks_to_null(raw)
