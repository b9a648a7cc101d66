"""tidemark: change-data-capture and table synchronisation on Apache Spark.

The package keeps two keyed mirror tables (projects and tasks) current from
task-board snapshots, chat-channel listings, a signed webhook delivery log and
manual correction commands.  Every operator is a function over DataFrames, so
it runs the same in batch, inside ``foreachBatch`` and on any cluster size.

Layout:

* ``functions`` - column rules (status mapping, timestamps, truncation,
  id lists, JSON, HMAC signatures).
* ``sources``   - readers and writers with explicit schemas.
* ``operators`` - joins, aggregations, windows and merges.
* ``plans``     - end-to-end jobs built from the operators, plus one callable
  per job taking ``(spark, root)`` where ``root`` holds the input tables.
* ``streaming`` - Structured Streaming versions of the event, snapshot and
  change-suppression jobs.
"""

__version__ = "0.1.0"
