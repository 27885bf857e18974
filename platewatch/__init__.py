"""platewatch: restaurant inspection-risk analytics on Apache Spark.

The package turns public health-inspection records and review-site data into
per-establishment inspection rates, quality bands, entity links, review tone
profiles, feature vectors, risk models and searchable reports.  Every job is a
composition of DataFrame operations so that Catalyst plans it and the cluster
runs it; nothing is collected to the driver except fitted models and small,
size-checked lookup tables.

Layout:
  sources/    declared schemas, readers, writers and schema discovery
  functions/  Column-level scalar functions (dates, bands, text, tones, labels)
  operators/  DataFrame -> DataFrame building blocks (rates, linkage, reviews, ...)
  plans/      end-to-end jobs over a folder of input tables
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
