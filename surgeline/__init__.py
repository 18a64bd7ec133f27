"""surgeline: growth analytics on cumulative daily counts, on PySpark.

Modules:

- ``surgeline.jobs``: one function per query, taking a session and a folder of
  input tables and returning a DataFrame.
- ``surgeline.operators``: DataFrame transforms (area roll-ups, summary
  tables, growth series, quality reports, published views).
- ``surgeline.sources``: table readers, the report-file ingest, sinks.
- ``surgeline.plans``: the full rebuild and the day-level merge.
- ``surgeline.streaming``: Structured Streaming ingest and refresh.
- ``surgeline.functions``: Column helpers shared by the above.
"""

__version__ = "0.1.0"
