"""encore: batch and streaming analytics of music listening data on Apache Spark.

The package turns raw listening triplets, match reports, track metadata, audio
feature tables and genre labels into clean tables, profiles, genre classifiers
and song recommendations.  Every step is a DataFrame (or Spark ML) job, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
