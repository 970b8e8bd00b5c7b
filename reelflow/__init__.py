"""reelflow: record extraction, cleaning, validation and delivery on Spark.

The library turns fetched chart pages, topic messages and snapshot tables of
film records into validated, indexed and measured data.  Every transform is a
plain ``DataFrame -> DataFrame`` function, so the same code runs as a batch
job, inside a Structured Streaming ``foreachBatch`` or as an ad-hoc query.

Sub-packages:

* ``functions`` - column expressions: decade, defaults, film keys, JSON codecs.
* ``operators`` - data-quality rules, reports, profiling, ordered-neighbour
  scans, top-k, connected components, near-duplicate search, imputation.
* ``sources``   - the input tables, the record topic, chart pages, the
  snapshot table.
* ``sinks``     - search index, record topic, JSON snapshot, stage files,
  metrics table.
* ``streaming`` - the streaming validation job (micro-batch sinks, restarts).
* ``plans``     - the named queries and the three end-to-end jobs.
"""

__version__ = "0.1.0"
