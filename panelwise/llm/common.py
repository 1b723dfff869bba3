"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs a reread of shared files, and a
    result used twice is computed once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_place(df: DataFrame) -> DataFrame:
    """Each row as a struct ``row``, and its ``place``: file and number within it, the same whenever it is read.

    A table that is not read straight from Parquet is stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias("place")
    try:
        return df.select(F.struct(*df.columns).alias("row"), place)
    except AnalysisException:
        return stored(df, "placed-rows").select(F.struct(*df.columns).alias("row"), place)


def remainder(id_column: Column | str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``; -1 for a null id."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % divisor, F.lit(-1))


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of every text in turn; null counts as empty."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, fold: Column, per_class: int
) -> tuple[list[str], list[int]]:
    """Whole texts and labels of at most ``per_class`` documents of either class.

    Documents are chosen by a hash of their id, among labelled ids for which
    ``fold`` holds; ids labelled both ways are left out, equal texts count once.
    The chosen ids (twice ``per_class`` at most) are broadcast, so the texts of
    the corpus are not shuffled.
    """
    ids = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & fold)
        .groupBy("doc_id")
        .agg(F.min(label).alias("y"), F.max(label).alias("other"))
        .where("y = other")
        .select("doc_id", "y")
    )
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = None
    for y in (0, 1):
        part = ids.where(F.col("y") == y).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y").collect()
    seen: dict[str, int] = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.text or "")):
        seen.setdefault(row.text or "", row.y)
    return list(seen), list(seen.values())


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The landed tables ``<root>/<name>.parquet``."""
    return [spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in names]
