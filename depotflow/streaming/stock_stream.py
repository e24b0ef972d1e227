"""Expected stock kept current while barcode scans stream in.

Scan counts commute, so late scans (older timestamps) need no special
handling: a streaming aggregate keeps inward and outward counts per
(godown, product) in the state store, and each micro-batch upserts the keys it
changed into the published balance table, whose other rows stay as they are. Names and categories are
joined when the balance is read, so renaming a product splits no count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.domain import count_where
from depotflow.operators.inventory import (
    INWARD, OUTWARD, categorised_products, direction, expected_count, validated_scans,
)
from depotflow.session import scratch_root
from depotflow.sources.schemas import STOCK_MOVEMENT
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.tables import load_tables
from depotflow.streaming import file_stream, start_stream


def balance_updates(scans: DataFrame) -> DataFrame:
    """Running inward and outward counts per godown and product code (streaming aggregate)."""
    counted = (validated_scans(scans).filter(F.col("missing_field").isNull())
               .withColumn("direction", direction())
               .filter(F.col("direction").isin(INWARD, OUTWARD)))
    d = F.col("direction")
    return (counted.groupBy("godown_id", "product_code")
            .agg(count_where(d == INWARD).alias("inward"), count_where(d == OUTWARD).alias("outward")))


def start_stock_balance_stream(spark: SparkSession, scans_folder: str, output: str,
                               checkpoint: str, pattern: str | None = None,
                               files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream; returns the StreamingQuery."""
    scans = file_stream(spark, scans_folder, STOCK_MOVEMENT, pattern, files_per_batch)
    updates = balance_updates(scans)

    balance = published_balance(spark, output)
    # The counts are running totals, so a batch that runs twice leaves the same rows.
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: balance.upsert(batch)))
    return start_stream(spark, writer, available_now)


def published_balance(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, "stock_balance", ["godown_id", "product_code"])


def read_stock_balance(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """The published balance of products with a category, in the columns of the expected stock report."""
    current = published_balance(spark, output).read().join(categorised_products(load_tables(spark, tables)), "product_code")
    return current.select("godown_id", "category_id", "product_code", "product_name",
                          expected_count(F.col("inward"), F.col("outward")).cast("bigint").alias("product_count"))


def stock_balance_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the scan stream over ``location`` to completion and return the published balance."""
    root = scratch_root(spark, "stock_balance_stream")
    query = start_stock_balance_stream(spark, location, f"{root}/out", f"{root}/checkpoint",
                                       pattern="stock_movement.parquet")
    query.awaitTermination()
    return read_stock_balance(spark, location, f"{root}/out")
