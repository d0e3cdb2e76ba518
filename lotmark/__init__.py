"""lotmark: lot-level portfolio valuation on Apache Spark.

The package turns an inventory of purchased market items, market quotes and
exchange rates into append-only history tables, reduces that history to the
latest lot version, price and rate, and values every lot in exact decimal
arithmetic.  Everything runs as Spark DataFrame plans:

* ``sources``    explicit schemas, table readers and idempotent sinks
* ``functions``  reusable ``Column -> Column`` expressions (casing, money text,
                 base64/JSON decoding, exact rounding, URL encoding)
* ``operators``  ``DataFrame -> DataFrame`` building blocks (staging, latest
                 row per key, marts, data tests, alarms, ingest checks, ...)
* ``plans``      whole jobs over a table folder: the producer snapshot run,
                 the mart refresh, backfills, incremental merges, reports
* ``streaming``  Structured Streaming jobs (ingest, alarms, monitors, upserts)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
