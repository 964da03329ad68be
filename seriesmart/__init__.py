"""seriesmart: turn delivered wide indicator files into a star schema and reports, on Spark.

Layout:
  functions/  column expressions (label grammar, cell parsing, keys, name normal forms)
  sources/    table and file readers, JDBC and catalog stores
  operators/  DataFrame -> DataFrame building blocks (staging, star, revisions, analysis)
  plans/      jobs of (spark, source_dir) that read the input tables, write outputs, return a DataFrame
  streaming/  Structured Streaming jobs (delivery ingest with restart, revision counts)
  models/     MLlib-based jobs (forecast, clustering, imputation, similarity, topic prediction)
"""

__version__ = "0.1.0"
