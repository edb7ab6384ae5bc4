"""ledgerlens: Spark jobs for curated newsletter archives.

Captured newsletter pages become a story table, which is merged
incrementally, enriched from the articles it cites, indexed by the named
entities it mentions and explored through facet, trend and search queries.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
