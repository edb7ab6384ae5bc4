"""Captured pages: choosing one attempt per URL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ["url", "capture_id", "page_kind", "attempt", "fetched_at", "html", "error"]


def read_page_attempts(captures: DataFrame, max_attempts: int = 3,
                       within: Sequence[str] = ()) -> DataFrame:
    """One row per URL: its first successful attempt, else its last failed one.

    A success has no error and some html; ties go to the smaller capture id
    (for successes) or the larger one (for failures). Attempts beyond
    ``max_attempts`` are ignored. The winner is chosen on small columns. A URL that never succeeds yields its error
    row and does not stop the job. With ``within``, each combination of these columns is judged
    by itself, and they come first in the result.
    """
    tried = captures.filter(F.col("attempt") <= max_attempts)
    ok = F.col("error").isNull() & F.col("html").isNotNull()
    slim = tried.select(*within, "url", "capture_id", "attempt", ok.alias("ok"))
    order = F.struct("attempt", "capture_id")
    chosen = (slim.groupBy(*within, "url")
              .agg(F.min_by("capture_id", F.when(F.col("ok"), order)).alias("first_ok"),
                   F.max_by("capture_id", F.when(~F.col("ok"), order)).alias("last_failed"))
              .select(*within, "url", F.coalesce("first_ok", "last_failed").alias("capture_id")))
    rows = tried.dropDuplicates([*within, "capture_id"])
    picked = rows.join(chosen, [*within, "url", "capture_id"], "left_semi")
    return picked.select(
        *within, *[F.when(ok, F.lit(None).cast("string")).otherwise(F.col("error")).alias(c) if c == "error"
          else F.when(ok, F.col("html")).alias(c) if c == "html" else F.col(c)
          for c in PAGE_COLUMNS])
