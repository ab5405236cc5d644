"""matchflow: live and historical football match analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function over all matches at once,
keyed by ``match_id``. Batch jobs and Structured Streaming share the same operators.
"""

__version__ = "0.1.0"
