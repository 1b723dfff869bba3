"""Table sink and source on a shared file system.

A table is a Parquet folder.  Spark's file commit protocol moves task output
into place only when the whole job commits and then writes ``_SUCCESS``, so a
folder without that marker is an incomplete write: ``read_table`` refuses it
and ``table_complete`` reports it, which lets a rerun rewrite exactly the
tables a stopped run did not finish.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed table."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this job created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a committed table; fail on a missing or incomplete one."""
    if not table_complete(spark, path):
        raise FileNotFoundError(f"no complete table at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name[2:]) for name in list_subfolders(spark, path) if name.startswith("n="))


def saved(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of a saved table, or None."""
    complete = (f"{path.rstrip('/')}/n={n}" for n in reversed(_versions(spark, path)))
    return next((folder for folder in complete if table_complete(spark, folder)), None)


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version of the table at ``path``."""
    return f"{path.rstrip('/')}/n={max(_versions(spark, path), default=0) + 1}"


def save_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the new version of the table at ``path``.

    Every version has a folder of its own and counts once it is complete, so a
    stopped rewrite leaves the version before it in place, and results that were
    read earlier stay readable.  Superseded versions are left to the retention
    rules of the shared folder.
    """
    df.write.parquet(new_version(df.sparkSession, path))


def read_saved(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the newest complete version of a saved table; fail where there is none."""
    folder = saved(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return read_table(spark, folder, schema)


def _steps(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name[5:]) for name in list_subfolders(spark, root) if name.startswith("step="))


def last_step(spark: SparkSession, root: str) -> int | None:
    """The newest step that has been saved whole under ``root``."""
    return next((n for n in reversed(_steps(spark, root)) if saved(spark, step_path(root, n))), None)


def saved_since(spark: SparkSession, root: str, step: int | None) -> list[str]:
    """The folders of all steps that have been saved whole under ``root`` after ``step``, or of all there are."""
    later = (saved(spark, step_path(root, n)) for n in _steps(spark, root) if step is None or n > step)
    return [folder for folder in later if folder is not None]


def step_path(root: str, step: int) -> str:
    """Where the table stands as it was after ``step`` of a job that updates it step by step."""
    return f"{root.rstrip('/')}/step={step}"


def save_step(df: DataFrame, root: str, step: int, made: list[int], schema=None) -> DataFrame:
    """Write the table as it is after ``step`` and read it back.

    ``made`` lists the steps that this run has written before; they are
    replaced by this one and removed.
    """
    spark, path = df.sparkSession, step_path(root, step)
    save_table(df, path)
    while made:
        remove_own_folder(spark, step_path(root, made.pop()))
    made.append(step)
    return read_saved(spark, path, schema)


FILE_COLUMNS = ["path", "size", "modified"]


def files_in(spark: SparkSession, *paths: str) -> DataFrame:
    """The files under ``paths`` with their sizes and modification times; none of them is opened."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return listed.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def files_fingerprint(files: DataFrame) -> str:
    """A digest of a list of files.

    Derived tables are stored under this digest, so a changed input gets a
    fresh derived table instead of a stale one.
    """
    sums = files.agg(F.count("*"), F.sum(F.xxhash64(*FILE_COLUMNS).cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr(tuple(sums)).encode()).hexdigest()[:20]
