"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it runs inside whole-stage code generation with no Python in the plan.
"""
