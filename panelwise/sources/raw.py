"""Read the landed raw tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelwise.sources.schemas import RAW_SCHEMAS
from panelwise.sources.tables import files_in


@dataclass(frozen=True)
class RawTables:
    """The landing area: a folder holding ``<name>.parquet`` per raw table."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str, paths: Sequence[str] = ()) -> DataFrame:
        """A raw table, or only those of its files that ``paths`` names."""
        schema = RAW_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*(paths or [self.path(name)]))

    def files(self, *names: str) -> DataFrame:
        """The files of some raw tables."""
        return files_in(self.spark, *map(self.path, names))

    @property
    def indicator_raw(self) -> DataFrame:
        return self.read("indicator_raw")

    @property
    def industry_raw(self) -> DataFrame:
        return self.read("industry_raw")

    @property
    def country_meta(self) -> DataFrame:
        return self.read("country_meta")

    @property
    def release_log(self) -> DataFrame:
        return self.read("release_log")

    @property
    def cohort_members(self) -> DataFrame:
        return self.read("cohort_members")
