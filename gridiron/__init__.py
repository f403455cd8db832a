"""gridiron: fantasy-football statistics as Spark DataFrame jobs.

The package turns fetched web pages, ranking sheets and a queue of work items
into player, game-log, advanced-stat, fantasy and situational-split tables,
scores every game under configurable league rules, keeps a season-partitioned
warehouse current with replay-safe loads, and writes season, weekly and
per-position reports.

Layout:

* ``functions``  column expressions (cell text, counts, teams, dates, names)
* ``sources``    readers: stored tables, fetched pages, profiles, rosters,
                 ranking sheets and queue messages
* ``operators``  DataFrame -> DataFrame transforms: extraction, conforming,
                 scoring, identity joins, aggregates and reports
* ``plans``      multi-step jobs: work planning, warehouse writes, exports,
                 batch ingest
* ``streaming``  the work queue as a Structured Streaming source and sink
* ``jobs``       one function per named job, taking ``(spark, folder)``
"""

__all__ = ["session", "schemas", "jobs"]
