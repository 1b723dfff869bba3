"""DataFrame operators for panel data.

Each operator takes DataFrames and column names and returns a lazy DataFrame.
"""
