"""tessel: feature engineering, model scoring, evaluation and drift monitoring on Spark.

Every operator takes and returns DataFrames and keeps its core work distributed:
built-in Spark SQL expressions first, MLlib estimators for model fits, and
Arrow-batched pandas functions only for model maths Spark has no operator for.
"""

__all__ = ["session"]
