"""feedframe: feed ingestion, reshaping, table maintenance and ordered analytics on Spark.

Every operator is a plain function that takes and returns DataFrames, so operators chain with
``DataFrame.transform``. The caller owns the SparkSession; no operator changes its settings.

Subpackages:

- ``feedframe.functions``: Column-level helpers (text cleaning, safe number parsing, UTF-8 repair).
- ``feedframe.sources``: readers and writers (lines with file positions, CSV, JSON, Avro, partitioned trees).
- ``feedframe.operators``: table operators (layouts, routing, reshaping, joins, upserts, ordered windows).
- ``feedframe.plans``: complete jobs over landed tables, each a function of ``(spark, tables_dir)``.
- ``feedframe.streaming``: Structured Streaming jobs with idempotent per-batch sinks.
"""

__version__ = "0.1.0"
