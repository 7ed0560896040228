"""tidepool: keyed record streams and database change events on Spark.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code runs on batch frames and on Structured
Streaming frames.  Subpackages:

* ``sources``   -- table readers with explicit schemas, Kafka option builders,
                   file-stream stand-ins for a topic.
* ``functions`` -- column expressions: UTF-8 decoding, change-event JSON
                   access, text rendering, archive path parsing.
* ``operators`` -- row filters and projections, keyed and ordered
                   aggregates that stay correct under hot keys, event-time
                   windows, change-event analyses, consumer offsets, archive
                   listings.
* ``streaming`` -- stateful per-row running sums, checkpointed sinks (text
                   archive, relay topic, idempotent batch tables).
* ``plans``     -- whole jobs and named analyses over table folders.
"""

__all__ = ["runtime"]
