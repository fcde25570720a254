"""cartwise: clickstream analytics and purchase prediction on Spark.

The package turns a raw e-commerce event log into per-user tables
(a 20-column user table and a 46-column event feature table), runs
conversion analyses and data-quality audits over them, prepares model
input, trains linear, tree and neural models as distributed Spark jobs
and evaluates exported scores with metrics suited to a rare label.

Layout:

* ``sources``   readers and writers: the raw event log, the CSV export,
                score exports, Parquet/CSV tables, saved models.
* ``functions`` Column-level helpers (time parsing, guarded division,
                seeded hashing, category levels).
* ``operators`` DataFrame -> DataFrame building blocks (cleaning, user
                table, event features, analyses, audits, preparation,
                metrics).
* ``models``    model fitting on Spark (least squares, MLlib wrappers,
                data-parallel neural network).
* ``plans``     the named jobs: ``(spark, data_dir) -> DataFrame``.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
