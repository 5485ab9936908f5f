"""eventlens: event analytics as composable PySpark DataFrame functions.

The library is organised in layers:

* ``eventlens.sources``   - readers for the raw event tables, text, CSV and compressed files,
  and replay of a table as a Structured Streaming source.
* ``eventlens.functions`` - column expressions (parsing, time, text rendering, hashing).
* ``eventlens.operators`` - reusable DataFrame operators: sliding windows, top-k, arrival-order
  lateness, ordered per-key sequences, band joins.
* ``eventlens.plans``     - the analytics jobs (traffic, marketing, security, payments, sensors,
  web logs, basics); each is a ``DataFrame -> DataFrame`` transform plus a ``*_job(spark, folder)``
  entry that reads the tables from a folder.
* ``eventlens.streaming`` - streaming forms of the jobs (watermarks, state, checkpoints).
* ``eventlens.sinks``     - file, JDBC, key-value, search-index and topic writers.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "sinks"]
