"""Operators: DataFrame to DataFrame functions over Spark's built-ins."""
