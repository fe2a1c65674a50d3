"""Operators that prepare text and vectors for language-model training.

Each module holds one operator: functions from DataFrame to DataFrame with their own
parameters, and one job ``(spark, input_folder) -> DataFrame`` that applies the operator to
a whole table. Nothing else in the library imports this package.
"""
