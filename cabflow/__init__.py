"""cabflow: taxi-trip ingestion, cleaning, storage and analytics on Spark.

Every operator is a plain function over Spark DataFrames, so the same code
serves batch jobs, Structured Streaming micro-batches and ad-hoc queries.
"""

__version__ = "0.1.0"
