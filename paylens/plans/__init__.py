"""Report queries: each function takes (spark, folder of Parquet tables) and returns a DataFrame.

Beside each query whose result can be stated exactly is DuckDB SQL saying
independently what it returns; the test suite runs both over the same
tables and compares the results.  The others (sketches, iterative trimming,
models, streams) are checked against plain-Python versions.
"""
