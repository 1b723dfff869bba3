"""Declared schemas of the landed raw tables.

Reading with a declared schema keeps a job from silently changing when a
landed file changes its inferred types, and lets Spark skip schema inference.
"""

from pyspark.sql import types as T

INDICATOR_RAW = T.StructType(
    [
        T.StructField("entity_code", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("release_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("footnote", T.StringType()),
    ]
)

INDUSTRY_RAW = T.StructType(
    [
        T.StructField("geocode", T.StringType()),
        T.StructField("geoname", T.StringType()),
        T.StructField("anio", T.IntegerType()),
        T.StructField("gdp_indust_pc", T.DoubleType()),
        T.StructField("gdp_indust_pc_idx", T.DoubleType()),
    ]
)

COUNTRY_META = T.StructType(
    [
        T.StructField("entity_code", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("income_level", T.StringType()),
        T.StructField("lending", T.StringType()),
        T.StructField("capital", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

RELEASE_LOG = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("released_at", T.TimestampNTZType()),
        T.StructField("label", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

COHORT_MEMBERS = T.StructType(
    [
        T.StructField("entity_code", T.StringType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("display_name", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "indicator_raw": INDICATOR_RAW,
    "industry_raw": INDUSTRY_RAW,
    "country_meta": COUNTRY_META,
    "release_log": RELEASE_LOG,
    "cohort_members": COHORT_MEMBERS,
}

# The current indicator store: one row per (entity_code, indicator_code, period).
STORE = T.StructType(
    [
        T.StructField("entity_code", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("release_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("n_deliveries", T.LongType()),
    ]
)

# The country-year study panel.
PANEL = T.StructType(
    [
        T.StructField("entity_code", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("gdp_pc", T.DoubleType()),
        T.StructField("gini", T.DoubleType()),
        T.StructField("population", T.LongType()),
        T.StructField("svc_exports", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("income_level", T.StringType()),
        T.StructField("ind_pc", T.DoubleType()),
        T.StructField("ind_pc_idx", T.DoubleType()),
    ]
)
