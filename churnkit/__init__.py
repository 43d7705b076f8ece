"""churnkit: subscriber-churn data preparation and small neural classifiers on Spark.

The package is organised by role:

* ``sources``   reading landed tables, raw CSV export lines, and writing sinks;
* ``functions`` column expressions and the NumPy network kernel used inside tasks;
* ``operators`` DataFrame -> DataFrame building blocks (records, profiling,
  outliers, splits, features, models, scoring, metrics, training);
* ``plans``     the named jobs a data team runs, each ``(spark, tables_dir) -> DataFrame``;
* ``streaming`` Structured Streaming ingestion and scoring.
"""

__all__ = ["schema"]
