"""tidemark: market and operational analytics as Spark DataFrame jobs.

The library is a set of DataFrame-to-DataFrame functions with reading and
writing kept at the edges:

- ``tidemark.sources``   scans and sinks (text, CSV, Parquet, JSON payloads,
  partitioned and versioned table writes)
- ``tidemark.functions`` Column-level helpers (parsing, dates, safe arithmetic)
- ``tidemark.operators`` reusable table operators (latest row per key, as-of
  and range joins, moving averages, keyed merges, relational division)
- ``tidemark.plans``     the workloads built from them (trades and quotes,
  dividend event study, price bars, operational reports, relational suites)
- ``tidemark.streaming`` the payment routing stream
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
