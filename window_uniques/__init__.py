"""Exact distinct-user counts per event-time window over JSON log frames, on Spark.

The library reads log frames from a message topic export or from archived
JSON-lines files, sets aside every message that is not a countable frame with
the reason, and counts distinct users (or distinct (uid, second) frames) per
tumbling window or calendar period.  The same DataFrame functions serve batch
backfills and Structured Streaming jobs.

Layout:

* ``sources``   -- table, line and message readers and writers
* ``functions`` -- column expressions (JSON frame decoding, time, labels)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- ready-made batch jobs over a folder of tables
* ``streaming`` -- Structured Streaming jobs with checkpoints and sinks
"""

__version__ = "0.1.0"
