"""troutline: Spark jobs for road-stream crossing and fish-habitat survey data.

The package turns raw field forms, network-model exports, reader logs, gauge
downloads and photo manifests into clean tables, scores and submission sheets.
Every job is a lazy DataFrame plan, so the same code runs on a laptop and on a
cluster.

Layout:
  functions/  Column -> Column helpers (text, site keys, rounding, time, UTM)
  operators/  DataFrame -> DataFrame building blocks (dedup, numbering,
              network doubling, grid joins, as-of joins, versioned tables)
  sources/    table readers with declared schemas, CSV/GeoJSON sinks,
              the job workspace
  plans/      the survey jobs themselves, one function per job taking
              (spark, tables_dir)
  streaming/  incremental ingest jobs built on Structured Streaming
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
