"""liveplex: Spark-native processing of live-stream chat and gift logs.

The library turns raw tab-separated chat and gift ("balloon") logs into typed
events, salted time-keyed wide-column cell tables, map-typed and single-column
SQL views, a nickname index, and answers nickname and time-proximity questions
with distributed joins. Everything is expressed with DataFrames and Spark SQL.
"""

__all__ = ["session"]
