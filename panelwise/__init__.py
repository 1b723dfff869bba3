"""panelwise: distributed panel-data analytics on Apache Spark.

A panel follows many entities (countries, regions, customers) over periods
(years, quarters).  The library turns raw, multi-release indicator deliveries
into a clean entity-period panel and runs the usual study on it: group splits,
descriptive tables, missing-value and outlier diagnostics, indexed
trajectories, LOESS trends, nearest-period matching of sparse measures, and
Welch, Shapiro-Wilk and least-squares inference for many groups at once.

Every operator is a plain function from DataFrames to a DataFrame, so it
composes with ``DataFrame.transform`` and stays lazy until an action runs.
"""

__version__ = "0.1.0"
