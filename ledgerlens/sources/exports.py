"""Exports for the browser explorer: the story view as CSV and the entity index as JSON.

Each export is written twice, plain and gzip-compressed, as folders of
part files (JSON Lines for the index). Readers pick the codec from the file
extension.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import ENTITY_EXPORT, STORY_EXPORT
from ledgerlens.session import checkpointed
from ledgerlens.sources.staging_csv import READ_OPTIONS, WRITE_OPTIONS, blanks_to_null

log = logging.getLogger("ledgerlens")

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def camel_case(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def export_name(view_name: str) -> str:
    """Default file name of a view's export: a trailing ``_view`` is dropped."""
    return view_name[:-5] if view_name.endswith("_view") else view_name


def _write_both(rows: DataFrame, kind: str, options: dict[str, str], path: str) -> int:
    """Write ``rows`` plain and gzip-compressed; returns their number, counted on the way."""
    counted = Observation()
    watched = rows.observe(counted, F.count(F.lit(1)).alias("n"))
    watched.write.mode("errorifexists").options(**options).format(kind).save(path)
    (rows.write.mode("errorifexists").options(**options, compression="gzip").format(kind)
     .save(f"{path}.gz"))
    log.info("exported %d rows to %s", counted.get["n"], path)
    return counted.get["n"]


def export_view_csv(df: DataFrame, out_dir: str, name: str) -> int:
    """Write ``df`` with camelCase headers to ``<out_dir>/<name>.csv`` and
    ``<out_dir>/<name>.csv.gz``; returns the row count. Empty input writes nothing."""
    if df.isEmpty():
        return 0
    return _write_both(df.toDF(*[camel_case(c) for c in df.columns]), "csv",
                       dict(WRITE_OPTIONS, timestampNTZFormat=TIMESTAMP_FORMAT),
                       f"{out_dir}/{name}.csv")


def read_story_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a story export back with typed id and publishDate; '' reads as NULL."""
    opts = dict(READ_OPTIONS, timestampNTZFormat=TIMESTAMP_FORMAT)
    return blanks_to_null(spark.read.schema(STORY_EXPORT).options(**opts).csv(path))


def export_entities_json(index: DataFrame, out_dir: str, name: str = "entities") -> int:
    """Write (name, type, storyIds) in descending score order, plain and gzip JSON Lines.

    ``index`` has name, type, story_ids, total_score and id; a NULL list is
    written as []. Returns the row count.
    """
    # Stored, because sorting and each of the two files read them.
    rows = (checkpointed(index).orderBy(F.desc("total_score"), F.asc("id"))
            .select("name", "type",
                    F.coalesce(F.col("story_ids"), F.array().cast("array<bigint>"))
                    .alias("storyIds")))
    return _write_both(rows, "json", {"ignoreNullFields": "false", "encoding": "UTF-8"},
                       f"{out_dir}/{name}.json")


def read_entity_export(spark: SparkSession, out_dir: str, name: str = "entities") -> DataFrame:
    """The gzip export if present, else the plain one, else no entities and a warning."""
    for path in (f"{out_dir}/{name}.json.gz", f"{out_dir}/{name}.json"):
        try:
            df = spark.read.schema(ENTITY_EXPORT).json(path)
            df.schema  # resolves the path
            return df.select("name", "type", F.coalesce(F.col("storyIds"),
                                                       F.array().cast("array<bigint>"))
                             .alias("storyIds"))
        except AnalysisException:
            continue
    log.warning("no entity export under %s; returning no entities", out_dir)
    return spark.createDataFrame([], ENTITY_EXPORT)
