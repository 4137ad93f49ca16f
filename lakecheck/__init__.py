"""lakecheck: reconcile a Hive-style data lake on Spark.

Every operator takes DataFrames that cover all tables at once and returns a
DataFrame of findings; a mismatch is a row, never an exception.
"""

__version__ = "0.1.0"
