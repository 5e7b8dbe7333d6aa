"""churnscope: subscriber churn and retention analytics on Apache Spark.

The package turns a raw subscriber billing export into a cleaned and
feature-enriched subscriber table, then answers churn questions over it:
breakdowns, KPIs, survival curves, segments, cohorts, churn drivers,
forecasts, campaign sizing and churn classifiers.  Every operator is a
lazy ``DataFrame -> DataFrame`` transformation built from native Spark
expressions, so the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   - reading the input tables, writing and reading result files.
* ``functions`` - column-level helpers: rounding, bands, rule predicates,
                  statistical distribution functions.
* ``operators`` - the analytic operators, grouped by topic.
* ``plans``     - named jobs taking ``(spark, data_dir)``: they read the
                  input tables, apply operators and return one DataFrame.
* ``streaming`` - the incremental subscriber-state table (batch upsert and
                  Structured Streaming).
"""

__version__ = "0.1.0"
