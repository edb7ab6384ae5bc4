"""Ready-to-run jobs: each takes ``(spark, folder)``, reads the tables stored as
``<folder>/<name>.parquet`` and returns its result as a DataFrame.

Next to the job modules lie ``.sql`` files: the same results stated in plain
SQL over views named like the tables. They are used as independent checks
of the DataFrame jobs. A ``{{name}}`` inside a file stands for the statement
of ``name.sql``, inlined as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL statement of ``<name>.sql`` in this package, placeholders inlined."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)).strip().rstrip(";"), text)
