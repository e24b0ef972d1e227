"""How long orders wait for their decision and their completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.prefix import exact_median
from depotflow.sources.tables import Tables, load_tables

HOUR = 3_600_000_000
KEYS = ["godown_id", "order_month"]


def micros(column: str) -> Column:
    """A naive time as microseconds, each day with 24 hours in any session time zone."""
    day = F.unix_date(F.to_date(column)).cast("bigint") * 86_400
    second = F.hour(column) * 3600 + F.minute(column) * 60
    return ((day + second) * 1_000_000 + F.expr(f"extract(SECOND FROM {column})") * 1_000_000).cast("bigint")


def order_lead_times_from(t: Tables) -> DataFrame:
    """Per godown and month of booking: orders, how many were decided and completed, and the median hours to each.

    The first decision and the first completion in an order's timeline count,
    whatever its status is now.
    """
    action = F.col("action_type")
    steps = t.order_timeline.filter(action.isin("Accepted", "Rejected", "Completed")).groupBy("order_id").agg(
        F.min(F.when(action != "Completed", F.col("created_at"))).alias("decided_at"),
        F.min(F.when(action == "Completed", F.col("created_at"))).alias("completed_at"))
    orders = (t.order_headers.select("order_id", "customer_id", "created_at")
              .join(t.customers.select("customer_id", "godown_id"), "customer_id").join(steps, "order_id", "left")
              .select("godown_id", F.trunc("created_at", "month").alias("order_month"),
                      (micros("decided_at") - micros("created_at")).alias("decision"),
                      (micros("completed_at") - micros("created_at")).alias("completion")))
    result = orders.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("orders"), F.count("decision").alias("decided_orders"),
                                       F.count("completion").alias("completed_orders"))
    for step in ("decision", "completion"):
        median = exact_median(orders, KEYS, step, "median", chunk=24 * HOUR)
        result = result.join(median.select(*KEYS, (F.col("median") / HOUR).alias(f"median_{step}_hours")), KEYS, "left")
    return result


def order_lead_times(spark: SparkSession, location: str) -> DataFrame:
    return order_lead_times_from(load_tables(spark, location))
