"""What the stock is there for: orders that can ship, recalls of production lots, and levels over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.domain import ACCEPTED, PARTIAL
from depotflow.functions.prefix import rank_by_range, running_total
from depotflow.operators.inventory import INWARD, barcode_current_location_from, counted_scans
from depotflow.sources.tables import Tables, load_tables

PLACE = ["godown_id", "product_code"]


def order_stock_allocation_from(t: Tables) -> DataFrame:
    """The units in stock shared out to the open lines of accepted orders, oldest order first, within each godown.

    A line gets what it still needs or, if that is less, what earlier lines
    have left. An order ships in full if all of its open lines do.
    """
    orders = (t.order_headers.filter(F.col("order_status").isin(ACCEPTED, PARTIAL)).select("order_id", "customer_id", "created_at")
              .join(t.customers.select("customer_id", "godown_id"), "customer_id"))
    needed = F.col("quantity") - F.coalesce("fulfilled", F.lit(0))
    lines = (t.order_items.select("order_item_id", "order_id", "product_code", needed.alias("outstanding_units")).filter("outstanding_units > 0")
             .join(orders, "order_id").drop("customer_id"))
    queued = running_total(rank_by_range(lines, ["created_at", "order_id", "order_item_id"], "turn"), PLACE, "turn",
                           F.col("outstanding_units"), "wanted")
    stock = (barcode_current_location_from(t).filter("in_stock").groupBy(F.col("current_godown").alias("godown_id"), "product_code")
             .agg(F.count(F.lit(1)).alias("stock")))
    left = F.coalesce("stock", F.lit(0)) - (F.col("wanted") - F.col("outstanding_units"))
    shared = queued.join(stock, PLACE, "left").withColumn("allocated_units", F.greatest(F.lit(0), F.least("outstanding_units", left)).cast("long"))
    whole = shared.groupBy("order_id").agg(F.bool_and(F.col("allocated_units") == F.col("outstanding_units")).alias("ships_in_full"))
    return shared.join(whole, "order_id").select("order_item_id", "order_id", *PLACE, "outstanding_units", "allocated_units", "ships_in_full")


def lot_recall_trace_from(t: Tables) -> DataFrame:
    """Per production lot: where its units are, how many have left and how many were never scanned.

    A unit registered under several lots belongs to each.
    """
    made = F.col("date_of_manufacture")
    units = (t.stock_units.filter(F.col("lot_code").isNotNull()).groupBy("lot_code", "barcode_id")
             .agg(F.min(made).alias("first_made"), F.max(made).alias("last_made")))
    located = units.join(barcode_current_location_from(t).select("barcode_id", "in_stock", "current_godown"), "barcode_id", "left")
    by_godown = located.groupBy("lot_code", "in_stock", F.when(F.col("in_stock"), F.col("current_godown")).alias("godown_id")).agg(
        F.count(F.lit(1)).alias("units"), F.min("first_made").alias("first_made"), F.max("last_made").alias("last_made"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("units"))), F.lit(0)).cast("long")
    held = F.collect_list(F.when(F.col("in_stock"), F.struct("godown_id", "units")))
    return by_godown.groupBy("lot_code").agg(
        F.sum("units").alias("units"), total(F.col("in_stock")).alias("units_in_stock"), total(~F.col("in_stock")).alias("units_gone"),
        total(F.col("in_stock").isNull()).alias("units_unseen"), F.min("first_made").alias("first_manufactured"),
        F.max("last_made").alias("last_manufactured"), F.array_sort(held).alias("holdings"))


def stock_level_history_from(t: Tables) -> DataFrame:
    """How many units of each product every godown held at the end of each day on which that changed.

    A unit counts where its last scan of the day left it. So a unit scanned
    into another godown leaves its old one without an outward scan.
    """
    last = F.max(F.struct("datetime_timestamp", "record_id", *PLACE, "direction")).alias("last")
    days = counted_scans(t).groupBy("barcode_id", F.to_date("datetime_timestamp").alias("stock_date")).agg(last)
    where = F.when(F.col("last.direction") == INWARD, F.struct(*[F.col(f"last.{name}").alias(name) for name in PLACE]))
    days = days.select("barcode_id", "stock_date", where.alias("now"))
    # A unit has one row a day here, so no partition is long.
    days = days.withColumn("before", F.lag("now").over(Window.partitionBy("barcode_id").orderBy("stock_date")))
    moves = days.select("stock_date", F.explode(F.array(F.struct(F.col("now").alias("place"), F.lit(1).alias("units")),
                                                        F.struct(F.col("before").alias("place"), F.lit(-1).alias("units")))).alias("move"))
    changes = (moves.filter(F.col("move.place").isNotNull()).groupBy(*[F.col(f"move.place.{name}").alias(name) for name in PLACE], "stock_date")
               .agg(F.sum("move.units").alias("change")).filter("change <> 0").withColumn("day", F.unix_date("stock_date")))
    return running_total(changes, PLACE, "day", F.col("change"), "closing_units").select(*PLACE, "stock_date", "closing_units", "change")


# Entry points over stored tables.

def order_stock_allocation(spark: SparkSession, location: str) -> DataFrame:
    return order_stock_allocation_from(load_tables(spark, location))


def lot_recall_trace(spark: SparkSession, location: str) -> DataFrame:
    return lot_recall_trace_from(load_tables(spark, location))


def stock_level_history(spark: SparkSession, location: str) -> DataFrame:
    return stock_level_history_from(load_tables(spark, location))
