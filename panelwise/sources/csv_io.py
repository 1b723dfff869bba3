"""CSV sink and source that round-trip a table without loss.

Fields holding commas or quotes are quoted with doubled inner quotes, missing
values are written as ``NA`` and read back as NULL, and leading or trailing
blanks are kept (Spark trims them on write by default).  Doubles are written
in their shortest exact decimal form, so they read back bit for bit.  A text that
reads ``NA`` could not be told from a missing value and stops the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from panelwise.sources.tables import new_version, remove_own_folder, saved

# Where this session has last exported to each path.
_exported: dict[str, str] = {}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as CSV, in place of any earlier export at ``path``.

    An export counts once it is whole, so a stopped one leaves the one before it
    readable.  What this session exported to ``path`` before is removed then;
    exports of other sessions are left to the retention rules of the folder.
    """
    missing = CSV_OPTIONS["nullValue"]
    clash = F.raise_error(F.lit(f"a text reads {missing}, as missing values do")).cast("string")
    texts = {f.name: F.when(F.col(f.name) == missing, clash).otherwise(F.col(f.name)) for f in df.schema if isinstance(f.dataType, StringType)}
    folder = new_version(df.sparkSession, path)
    df.withColumns(texts).write.options(**CSV_OPTIONS).csv(folder)
    if path in _exported:
        remove_own_folder(df.sparkSession, _exported[path])
    _exported[path] = folder


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the newest whole export of ``write_csv`` to ``path`` with its declared schema."""
    folder = saved(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete export at {path}")
    return spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(folder)
