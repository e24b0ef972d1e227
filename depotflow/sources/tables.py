"""Loading the domain tables with their declared schemas.

``Tables`` is a lazy set of DataFrames: a table is read the first time an
operator asks for it, with its declared schema, so a query only scans the
tables (and, through Catalyst's pruning, the columns) it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.sources.schemas import DOMAIN_TABLES, FURTHER_TABLES

READABLE_TABLES = DOMAIN_TABLES | FURTHER_TABLES


class SchemaMismatch(ValueError):
    """A stored table does not carry the columns and types it is declared with."""


class Tables:
    """The domain tables of one location, read on first use."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Tables held in memory; tables not given are empty with their schema."""
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.location is None:
            raise ValueError("these tables were built in memory and have no location")
        return f"{self.location}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = READABLE_TABLES[name]
            if self.location is None:
                self._frames[name] = self.spark.createDataFrame([], schema)
            else:
                self._frames[name] = self.spark.read.schema(schema).parquet(self.path(name))
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy where the given tables are replaced, e.g. by a newer snapshot."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.location, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in READABLE_TABLES:
            return self.get(name)
        raise AttributeError(name)


def load_tables(spark: SparkSession, location: str) -> Tables:
    """The domain tables stored as ``<location>/<table>.parquet``."""
    return Tables(spark, location)


def check_stored_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the stored file's columns or types differ from the declaration.

    Reading with a declared schema alone would turn a missing column into
    NULLs; this compares the file footer's schema first.
    """
    declared = DOMAIN_TABLES[name]
    stored = spark.read.parquet(path).schema
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    if want != got:
        raise SchemaMismatch(f"{name}: stored {got} but declared {want}")
