"""Checks that explain stock differences: submitted counts, broken scan sequences, stock against open orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.prefix import previous_in_order
from depotflow.operators.inventory import INWARD, OUTWARD, barcode_current_location_from, counted_scans, signed_text
from depotflow.session import scratch_root
from depotflow.sources.snapshots import latest_per_key, read_current, upsert_latest, write_snapshot
from depotflow.sources.tables import Tables, load_tables

#: A whole number with an optional sign, white space around it ignored.
COUNT_PATTERN = r"\A[ \t\r\n]*([+-]?[0-9]{1,18})[ \t\r\n]*\z"
OPEN_STATUSES = ("Pending", "Accepted", "Partial")
DAYS_30 = 30 * 86_400


def whole_number(column: str) -> Column:
    """The number that a typed-in text states, or NULL if it states none."""
    digits = F.regexp_extract(column, COUNT_PATTERN, 1)
    return F.when(digits != "", digits).cast("bigint")


def submitted_counts(t: Tables) -> DataFrame:
    """Every submitted stock count with its numbers and ``reason``, set where it can't be used."""
    counts = t.requests.filter(F.col("request_type") == "count").select(
        "product_code", "request_id", whole_number("expected_product_count").alias("expected_count"),
        whole_number("actual_product_count").alias("actual_count"), F.col("requested_at").alias("datetime_timestamp"))
    reason = (F.when(F.col("product_code").isNull(), "product")
              .when(F.col("expected_count").isNull(), "expected").when(F.col("actual_count").isNull(), "actual"))
    return counts.withColumn("reason", reason)


def submitted_variance_from(t: Tables, existing: DataFrame | None = None) -> DataFrame:
    """Each product's latest usable count and its variance, as signed text.

    ``existing`` holds the result of earlier submissions. Products without a
    newer count keep their row, so counts may arrive in any number of batches,
    and a repeated batch changes nothing.
    """
    more = F.col("actual_count") - F.col("expected_count")
    found = submitted_counts(t).filter(F.col("reason").isNull()).select(
        "product_code", "request_id", "expected_count", "actual_count",
        signed_text(more).alias("variance"), "datetime_timestamp")
    if existing is not None:
        found = existing.unionByName(found)
    return latest_per_key(found, ["product_code"], ["request_id"])


def submitted_variance_job(spark: SparkSession, location: str, root: str) -> DataFrame:
    """Update the published variances from the submitted counts and add the unusable counts, with reasons, to the published list of them."""
    t = load_tables(spark, location)
    table = "submitted_stock_variance"
    write_snapshot(submitted_variance_from(t, read_current(spark, root, table)), root, table)
    skipped, earlier = submitted_counts(t).filter(F.col("reason").isNotNull()), read_current(spark, root, "skipped_stock_counts")
    write_snapshot(skipped if earlier is None else upsert_latest(earlier, skipped, ["request_id"]), root, "skipped_stock_counts")
    return read_current(spark, root, table)


def scan_sequence_breaks_from(t: Tables) -> DataFrame:
    """Scans that don't fit the one before them of the same unit, with what is wrong.

    A unit should be scanned inward, then outward from the same godown, and so
    on. A scan that breaks this still counts as the one before the next.
    """
    scans = counted_scans(t).select("record_id", "barcode_id", "product_code", "godown_id", "direction", "datetime_timestamp",
                                    F.struct("record_id", "godown_id", "direction").alias("scan"))
    scans = previous_in_order(scans, ["barcode_id"], "datetime_timestamp", "record_id", "scan", "before", DAYS_30)
    inward, outward = F.col("direction") == INWARD, F.col("direction") == OUTWARD
    was_inward = F.coalesce(F.col("before.direction") == INWARD, F.lit(False))
    same_godown = F.col("before.godown_id") == F.col("godown_id")
    problem = (F.when(inward & was_inward & same_godown, "repeated inward")
               .when(inward & was_inward, "moved without outward")
               .when(outward & ~was_inward, "outward not in stock")
               .when(outward & ~same_godown, "outward elsewhere"))
    return scans.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "record_id", "barcode_id", "product_code", "godown_id", "direction", "problem",
        F.col("before.record_id").alias("previous_record_id"), F.col("before.godown_id").alias("previous_godown"),
        "datetime_timestamp")


def backlog_stock_coverage_from(t: Tables) -> DataFrame:
    """Units owed on open orders against units in stock, per godown and product.

    What was shipped beyond one line's quantity doesn't offset another line.
    """
    owed = F.col("quantity") - F.coalesce("fulfilled", F.lit(0))
    orders = (t.order_headers.filter(F.col("order_status").isin(*OPEN_STATUSES)).select("order_id", "customer_id")
              .join(t.customers.select("customer_id", "godown_id"), "customer_id"))
    # Per order first, so that counting orders needs no distinct.
    backlog = (t.order_items.select("order_id", "product_code", owed.alias("owed")).filter("owed > 0")
               .groupBy("order_id", "product_code").agg(F.sum("owed").alias("owed"))
               .join(orders, "order_id").groupBy("godown_id", "product_code")
               .agg(F.count(F.lit(1)).alias("open_orders"), F.sum("owed").alias("outstanding_units")))
    stock = (barcode_current_location_from(t).filter("in_stock")
             .groupBy("product_code", F.col("current_godown").alias("godown_id")).agg(F.count(F.lit(1)).alias("here")))
    everywhere = stock.groupBy("product_code").agg(F.sum("here").alias("everywhere"))
    here = F.coalesce("here", F.lit(0))
    return (backlog.join(stock, ["godown_id", "product_code"], "left").join(everywhere, "product_code", "left")
            .select("godown_id", "product_code", "open_orders", "outstanding_units", here.alias("units_in_stock"),
                    (F.coalesce("everywhere", F.lit(0)) - here).alias("units_elsewhere"),
                    F.greatest(F.col("outstanding_units") - here, F.lit(0)).cast("bigint").alias("shortage")))


# Entry points over stored tables.

def submitted_stock_variance(spark: SparkSession, location: str) -> DataFrame:
    """Publish the variances of all submitted counts to a new folder and return them."""
    return submitted_variance_job(spark, location, scratch_root(spark, "submitted_stock_variance"))


def scan_sequence_breaks(spark: SparkSession, location: str) -> DataFrame:
    return scan_sequence_breaks_from(load_tables(spark, location))


def backlog_stock_coverage(spark: SparkSession, location: str) -> DataFrame:
    return backlog_stock_coverage_from(load_tables(spark, location))
