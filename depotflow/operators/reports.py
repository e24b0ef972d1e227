"""Sales, backlog, aging and warehouse reports, and the per-role dashboards.

Every report answers for all keys at once (all products, agents, customers or
managers); callers filter the result for one key. Aggregations run before
joins wherever the join would otherwise multiply fact rows, and fact tables
are only ever shuffled on their own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.domain import (
    ACCEPTED, COMPLETED, OPEN_FOR_AGING, PARTIAL, PENDING, SALES_AGENT, WAREHOUSE_MANAGER,
    count_where, is_active_status, sum_or_zero,
)
from depotflow.sources.schemas import MONEY_SUM
from depotflow.sources.tables import Tables, load_tables

DEFAULT_AS_OF = "2027-01-01 00:00:00"


def users_of_role(t: Tables, role: str) -> DataFrame:
    """Users whose stored role is exactly ``role``."""
    return t.users.filter(F.col("user_type") == role)


def pending_items_summary_from(t: Tables) -> DataFrame:
    """Per product: units on Pending and Accepted orders and units shipped on Partial ones.

    ``partial`` sums what was shipped, not what is outstanding. Lines of
    unknown orders or products are left out, and a product is listed only when
    one of the three figures is positive.
    """
    orders = (t.order_headers.select("order_id", "order_status")
              .filter(F.col("order_status").isin(PENDING, ACCEPTED, PARTIAL)))
    lines = t.order_items.select("order_id", "product_code", "quantity", "fulfilled")
    status = F.col("order_status")
    per_product = (lines.join(orders, "order_id")
                   .groupBy("product_code")
                   .agg(sum_or_zero(F.when(status == PENDING, F.col("quantity"))).alias("pending"),
                        sum_or_zero(F.when(status == ACCEPTED, F.col("quantity"))).alias("accepted"),
                        sum_or_zero(F.when(status == PARTIAL, F.col("fulfilled"))).alias("partial")))
    products = t.products.select("product_code", "product_name")
    return (per_product.join(products, "product_code")
            .filter((F.col("pending") > 0) | (F.col("accepted") > 0) | (F.col("partial") > 0))
            .select("product_code", "product_name", "pending", "accepted", "partial"))


def sales_agent_performance_from(t: Tables) -> DataFrame:
    """Per sales agent and customer region: active and total orders and revenue.

    Revenue counts every status, Rejected included. An agent without orders
    keeps one row with a NULL region and zeros.
    """
    agents = users_of_role(t, SALES_AGENT).select(
        F.col("mobile_number"), F.col("user_name"))
    # Reduce orders to one row per (agent, customer) before meeting customers.
    per_customer = (t.order_headers
                    .groupBy("sales_agent_mobile", "customer_id")
                    .agg(count_where(is_active_status(F.col("order_status"))).alias("active_orders"),
                         F.count(F.lit(1)).alias("total_orders"),
                         F.sum("total_amount").alias("total_revenue")))
    regions = t.customers.select("customer_id", "region_id")
    per_region = (per_customer.join(regions, "customer_id", "left")
                  .groupBy("sales_agent_mobile", "region_id")
                  .agg(F.sum("active_orders").alias("active_orders"),
                       F.sum("total_orders").alias("total_orders"),
                       F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue")))
    joined = agents.join(per_region, agents.mobile_number == per_region.sales_agent_mobile, "left")
    return joined.select(
        "mobile_number", "user_name", "region_id",
        F.coalesce("active_orders", F.lit(0)).cast("bigint").alias("active_orders"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_revenue", F.lit(0).cast(MONEY_SUM)).alias("total_revenue"))


def customer_aging_from(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers with Pending or Partial orders and how long the oldest has waited.

    ``waiting_hours`` counts whole hours from the oldest open order to
    ``as_of``; ``waiting_days`` writes it as ``<days>d <hours>h``. Accepted
    orders are not open here. Sorted by waiting time, longest first.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    open_orders = (t.order_headers.filter(F.col("order_status").isin(*OPEN_FOR_AGING))
                   .groupBy("customer_id")
                   .agg(F.count(F.lit(1)).alias("open_orders"),
                        F.min("created_at").alias("oldest")))
    customers = t.customers.select("customer_id", "business_name", "region_id")
    hours = F.timestamp_diff("HOUR", F.col("oldest"), as_of_ts)
    return (open_orders.join(customers, "customer_id")
            .withColumn("waiting_hours", hours.cast("bigint"))
            .withColumn("waiting_days", F.format_string(
                "%dd %dh", F.floor(F.col("waiting_hours") / 24), F.pmod(F.col("waiting_hours"), F.lit(24))))
            .select("customer_id", "business_name", "region_id", "open_orders",
                    "waiting_hours", "waiting_days")
            .orderBy(F.col("waiting_hours").desc(), F.col("customer_id").asc()))


def warehouse_performance_from(t: Tables) -> DataFrame:
    """Per warehouse manager and assigned godown: orders handled and now completed.

    An order is handled by a manager who logged an Accepted or Partial timeline
    entry on it. The manager's totals repeat on each of their godowns; an
    assignment to an unknown godown shows as a NULL godown, and a manager with
    no assignment keeps one row.
    """
    managers = users_of_role(t, WAREHOUSE_MANAGER).select("mobile_number", "user_name")
    handled = (t.order_timeline.filter(F.col("action_type").isin(ACCEPTED, PARTIAL))
               .select(F.col("action_by_mobile").alias("mobile_number"), "order_id")
               .join(managers.select("mobile_number"), "mobile_number", "left_semi")
               .distinct())
    statuses = t.order_headers.select("order_id", "order_status")
    totals = (handled.join(statuses, "order_id", "left")
              .groupBy("mobile_number")
              .agg(F.count(F.lit(1)).alias("handled_orders"),
                   count_where(F.col("order_status") == COMPLETED).alias("completed_orders")))
    godowns = t.godowns.select("godown_id", "godown_name")
    assigned = (t.user_godowns.select("mobile_number", F.col("godown_id").alias("assigned_id"))
                .join(managers.select("mobile_number"), "mobile_number", "left_semi")
                .join(godowns, F.col("assigned_id") == godowns.godown_id, "left")
                .select("mobile_number", "godown_name", "godown_id")
                .distinct())
    handled_n = F.coalesce(F.col("handled_orders"), F.lit(0)).cast("bigint")
    completed_n = F.coalesce(F.col("completed_orders"), F.lit(0)).cast("bigint")
    # round(100 * completed / handled, 2), half up, in exact integer arithmetic.
    hundredths = F.expr("(20000 * completed_orders + handled_orders) div (2 * handled_orders)")
    rate = F.when(handled_n == 0, F.lit(0).cast("decimal(5,2)")).otherwise(
        (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))
    return (managers.join(assigned, "mobile_number", "left")
            .join(totals, "mobile_number", "left")
            .select("mobile_number", "user_name", "godown_name", "godown_id",
                    handled_n.alias("handled_orders"), completed_n.alias("completed_orders"),
                    rate.alias("completion_rate")))


def tagged(df: DataFrame, tag: str, **columns) -> DataFrame:
    """Rows of ``df`` reduced to the named columns and a source tag, for one combined aggregate."""
    return df.select(F.lit(tag).alias("source"), *[c.alias(n) for n, c in columns.items()])


def dashboard_admin_from(t: Tables) -> DataFrame:
    """One row: number of users and products, revenue over all orders, and no alerts.

    The three tables are counted in one global aggregate over their union,
    with partial aggregation per scan task, rather than joined.
    """
    none = F.lit(None).cast("decimal(10,2)")
    rows = (tagged(t.users, "user", amount=none)
            .unionByName(tagged(t.products, "product", amount=none))
            .unionByName(tagged(t.order_headers, "order", amount=F.col("total_amount"))))
    source = F.col("source")
    return rows.agg(count_where(source == "user").alias("total_users"),
                    count_where(source == "product").alias("total_products"),
                    sum_or_zero(F.when(source == "order", F.col("amount")), "decimal(20,2)").alias("total_revenue"),
                    F.lit(0).cast("bigint").alias("pending_alerts"))


def dashboard_sales_agent_from(t: Tables) -> DataFrame:
    """Per sales agent: orders they booked, pending ones, revenue, and active customers they created."""
    agents = users_of_role(t, SALES_AGENT).select("mobile_number")
    orders = (t.order_headers.groupBy(F.col("sales_agent_mobile").alias("mobile_number"))
              .agg(F.count(F.lit(1)).alias("orders"),
                   count_where(F.col("order_status") == PENDING).alias("pending_orders"),
                   F.sum("total_amount").cast(MONEY_SUM).alias("revenue")))
    clients = (t.customers.filter(F.col("is_active") == F.lit(True))
               .groupBy(F.col("sales_agent_mobile").alias("mobile_number"))
               .agg(F.count(F.lit(1)).alias("active_clients")))
    return (agents.join(orders, "mobile_number", "left").join(clients, "mobile_number", "left")
            .select("mobile_number",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("pending_orders", F.lit(0)).cast("bigint").alias("pending_orders"),
                    F.coalesce("revenue", F.lit(0).cast(MONEY_SUM)).alias("revenue"),
                    F.coalesce("active_clients", F.lit(0)).cast("bigint").alias("active_clients")))


def orders_per_godown(t: Tables) -> DataFrame:
    """Order counts by stage per customer godown, pre-aggregated per customer first."""
    status = F.col("order_status")
    per_customer = (t.order_headers.groupBy("customer_id")
                    .agg(count_where(status == PENDING).alias("pending_acceptance"),
                         count_where(status == PARTIAL).alias("partial_fulfilled"),
                         count_where(is_active_status(status)).alias("in_progress"),
                         count_where(status == COMPLETED).alias("completed")))
    return (per_customer.join(t.customers.select("customer_id", "godown_id"), "customer_id")
            .groupBy("godown_id")
            .agg(*[F.sum(c).alias(c) for c in
                   ("pending_acceptance", "partial_fulfilled", "in_progress", "completed")]))


def dashboard_warehouse_from(t: Tables) -> DataFrame:
    """Per warehouse manager: order counts by stage among customers of their godowns."""
    managers = users_of_role(t, WAREHOUSE_MANAGER).select("mobile_number")
    served = (t.user_godowns.select("mobile_number", "godown_id").distinct()
              .join(managers, "mobile_number", "left_semi"))
    counts = ("pending_acceptance", "partial_fulfilled", "in_progress", "completed")
    per_manager = (served.join(orders_per_godown(t), "godown_id")
                   .groupBy("mobile_number").agg(*[F.sum(c).alias(c) for c in counts]))
    return managers.join(per_manager, "mobile_number", "left").select(
        "mobile_number", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def dashboard_contributor_from(t: Tables) -> DataFrame:
    """One row: number of orders, revenue over all orders and active customers."""
    none = F.lit(None).cast("decimal(10,2)")
    rows = (tagged(t.order_headers, "order", amount=F.col("total_amount"), active=F.lit(None).cast("boolean"))
            .unionByName(tagged(t.customers, "customer", amount=none, active=F.col("is_active"))))
    source = F.col("source")
    return rows.agg(count_where(source == "order").alias("total_orders"),
                    sum_or_zero(F.when(source == "order", F.col("amount")), "decimal(20,2)").alias("total_revenue"),
                    count_where((source == "customer") & (F.col("active") == F.lit(True))).alias("active_customers"))


def master_counts_from(t: Tables) -> DataFrame:
    """One row: users, distinct stored roles, products and distinct customer regions."""
    rows = (tagged(t.users, "user", role=F.col("user_type"), region=F.lit(None).cast("bigint"))
            .unionByName(tagged(t.products, "product", role=F.lit(None).cast("string"),
                                region=F.lit(None).cast("bigint")))
            .unionByName(tagged(t.customers.select("region_id").filter(F.col("region_id").isNotNull()).distinct(),
                                "region", role=F.lit(None).cast("string"), region=F.col("region_id"))))
    source = F.col("source")
    return rows.agg(count_where(source == "user").alias("users"),
                    F.count_distinct(F.when(source == "user", F.col("role"))).alias("roles"),
                    count_where(source == "product").alias("products"),
                    count_where(source == "region").alias("regions"))


# Entry points over stored tables.

def pending_items_summary(spark: SparkSession, location: str) -> DataFrame:
    return pending_items_summary_from(load_tables(spark, location))


def sales_agent_performance(spark: SparkSession, location: str) -> DataFrame:
    return sales_agent_performance_from(load_tables(spark, location))


def customer_aging(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return customer_aging_from(load_tables(spark, location), as_of)


def warehouse_performance(spark: SparkSession, location: str) -> DataFrame:
    return warehouse_performance_from(load_tables(spark, location))


def dashboard_admin(spark: SparkSession, location: str) -> DataFrame:
    return dashboard_admin_from(load_tables(spark, location))


def dashboard_sales_agent(spark: SparkSession, location: str) -> DataFrame:
    return dashboard_sales_agent_from(load_tables(spark, location))


def dashboard_warehouse(spark: SparkSession, location: str) -> DataFrame:
    return dashboard_warehouse_from(load_tables(spark, location))


def dashboard_contributor(spark: SparkSession, location: str) -> DataFrame:
    return dashboard_contributor_from(load_tables(spark, location))


def master_counts(spark: SparkSession, location: str) -> DataFrame:
    return master_counts_from(load_tables(spark, location))
