"""plantpulse: factory-telemetry analytics on Spark.

The package turns raw HTTP poll responses from machines and a site-wide
environment sensor into keyed tables, alarms with trailing averages,
minute-aligned correlation inputs and per-type linear current models.

Layout:
  functions/  column-expression helpers (time parsing, URLs, CSV fields, statistics)
  sources/    table readers, declared schemas and the HTTP polling data source
  operators/  DataFrame -> DataFrame building blocks (decode, alarms, alignment, models)
  plans/      end-to-end batch jobs that read tables from a folder and return a DataFrame
  streaming/  Structured Streaming jobs (collection, relay, alarms, live alignment)
"""

__all__ = ["session"]
