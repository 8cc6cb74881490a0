"""reelkit: Spark-native analytics for a media recommender, its logs and abuse models.

The library is a set of plain functions that take and return Spark DataFrames:

* ``reelkit.sources``   -- table loading, delimited/LIBSVM text, Parquet and catalog sinks
* ``reelkit.functions`` -- reusable column expressions (strict time parsing, tokenizing, URLs)
* ``reelkit.operators`` -- the data work: logs, text and keywords, profiles and recall,
                           features, models, evaluation and graph ranking
* ``reelkit.plans``     -- whole jobs composed from operators, each taking ``(spark, base_dir)``
* ``reelkit.streaming`` -- Structured Streaming jobs that reuse the batch transforms
"""

__version__ = "0.1.0"
