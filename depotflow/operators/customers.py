"""Customer lists, profiles, order statistics and order histories.

Order counts are aggregated per customer (or per customer and booking agent)
before they meet the customer table, so the order fact table is shuffled once
on its own keys and never multiplied by a bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.domain import ADMINISTRATOR, count_where, is_active_status
from depotflow.sources.schemas import MONEY_SUM
from depotflow.sources.tables import Tables, load_tables

LIST_COLUMNS = ("customer_id", "business_name", "phone_number", "city", "region_id",
                "warehouse_name", "total_orders")


def godown_names(t: Tables) -> DataFrame:
    return t.godowns.select("godown_id", F.col("godown_name").alias("warehouse_name"))


def active_customers(t: Tables) -> DataFrame:
    return t.customers.filter(F.col("is_active") == F.lit(True))


def customer_list_all_from(t: Tables) -> DataFrame:
    """Active customers with their godown name and order count, zero included."""
    counts = t.order_headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders"))
    return (active_customers(t)
            .join(godown_names(t), "godown_id", "left")
            .join(counts, "customer_id", "left")
            .withColumn("total_orders", F.coalesce("total_orders", F.lit(0)).cast("bigint"))
            .select(*LIST_COLUMNS))


def customer_list_by_agent_from(t: Tables) -> DataFrame:
    """Each non-administrator's assigned active customers, counting only orders they booked.

    The count is taken over (assignment row, order) pairs, so an assignment
    stored twice counts each of the viewer's orders twice.
    """
    viewers = (t.users.filter(F.col("user_type") != ADMINISTRATOR)
               .select(F.col("mobile_number").alias("viewer_mobile")))
    assignments = (t.customer_sales_agents
                   .select("customer_id", F.col("sales_agent_mobile").alias("viewer_mobile"))
                   .join(viewers, "viewer_mobile", "left_semi")
                   .groupBy("viewer_mobile", "customer_id")
                   .agg(F.count(F.lit(1)).alias("assignment_rows")))
    booked = (t.order_headers
              .groupBy(F.col("sales_agent_mobile").alias("viewer_mobile"), "customer_id")
              .agg(F.count(F.lit(1)).alias("booked_orders")))
    customers = active_customers(t).join(godown_names(t), "godown_id", "left")
    total = (F.col("assignment_rows") * F.coalesce(F.col("booked_orders"), F.lit(0))).cast("bigint")
    return (assignments.join(customers, "customer_id")
            .join(booked, ["viewer_mobile", "customer_id"], "left")
            .select("viewer_mobile", "customer_id", "business_name", "phone_number", "city",
                    "region_id", "warehouse_name", total.alias("total_orders")))


def viewer_role(t: Tables, viewer: str) -> str | None:
    row = t.users.filter(F.col("mobile_number") == viewer).select("user_type").first()
    return row["user_type"] if row else None


def customer_profile_from(t: Tables, viewer: str | None = None) -> DataFrame:
    """Every customer, active or not, of a known godown, with the godown's name.

    With ``viewer``, a non-administrator sees only customers assigned to them.
    """
    columns = [f.name for f in t.customers.schema.fields]
    customers = t.customers
    if viewer and viewer_role(t, viewer) != ADMINISTRATOR:
        assigned = t.customer_sales_agents.filter(F.col("sales_agent_mobile") == viewer).select("customer_id")
        customers = customers.join(assigned, "customer_id", "left_semi")
    return customers.join(godown_names(t), "godown_id").select(*columns, "warehouse_name")


def order_stats(t: Tables, viewer: str | None = None) -> DataFrame:
    """Per customer with orders: order count, revenue over every status, active orders.

    With a non-administrator ``viewer``, only the orders that viewer booked count.
    """
    orders = t.order_headers
    if viewer and viewer_role(t, viewer) != ADMINISTRATOR:
        orders = orders.filter(F.col("sales_agent_mobile") == viewer)
    return (orders.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"),
                 count_where(is_active_status(F.col("order_status"))).alias("active_orders")))


def with_zero_stats(df: DataFrame) -> DataFrame:
    return (df.withColumn("total_orders", F.coalesce("total_orders", F.lit(0)).cast("bigint"))
            .withColumn("total_revenue", F.coalesce("total_revenue", F.lit(0).cast(MONEY_SUM)))
            .withColumn("active_orders", F.coalesce("active_orders", F.lit(0)).cast("bigint")))


def customer_order_stats_from(t: Tables, viewer: str | None = None) -> DataFrame:
    """Per customer, active or not: orders, revenue and active orders; zeros when none."""
    return with_zero_stats(t.customers.select("customer_id").join(order_stats(t, viewer), "customer_id", "left")
                           ).select("customer_id", "total_orders", "total_revenue", "active_orders")


ORDER_FIELDS = ("order_id", "order_number", "order_status", "invoice_status", "created_at", "total_amount")
ORDER_ARRAY_TYPE = ("array<struct<order_id:bigint,order_number:string,order_status:string,"
                    "invoice_status:string,created_at:timestamp_ntz,total_amount:string>>")


def customer_order_history_from(t: Tables, viewer: str | None = None) -> DataFrame:
    """Per customer profile: order statistics and every order, newest first, as one record.

    Amounts are written as text with two decimals and no grouping. With a
    non-administrator ``viewer``, only customers assigned to them appear and
    the statistics count only orders the viewer booked, while the order list
    still shows every order of the customer.
    """
    packed = F.struct(F.col("created_at").alias("sort_at"), F.col("order_id").alias("sort_id"),
                      "order_id", "order_number", "order_status", "invoice_status", "created_at",
                      F.col("total_amount").cast("string").alias("total_amount"))
    newest_first = F.array_sort(
        F.collect_list(packed),
        lambda a, b: F.when((a["sort_at"] > b["sort_at"]) |
                            ((a["sort_at"] == b["sort_at"]) & (a["sort_id"] > b["sort_id"])), -1)
        .when((a["sort_at"] == b["sort_at"]) & (a["sort_id"] == b["sort_id"]), 0).otherwise(1))
    history = (t.order_headers.groupBy("customer_id")
               .agg(F.transform(newest_first, lambda o: F.struct(*[o[c].alias(c) for c in ORDER_FIELDS]))
                    .alias("orders")))
    profile = customer_profile_from(t, viewer).select("customer_id", "business_name", "warehouse_name")
    return (with_zero_stats(profile.join(order_stats(t, viewer), "customer_id", "left")
                            .join(history, "customer_id", "left"))
            .withColumn("orders", F.coalesce("orders", F.array().cast(ORDER_ARRAY_TYPE)))
            .select("customer_id", "business_name", "warehouse_name", "total_orders", "total_revenue",
                    "active_orders", "orders"))


# Entry points over stored tables.

def customer_list_all(spark: SparkSession, location: str) -> DataFrame:
    return customer_list_all_from(load_tables(spark, location))


def customer_list_by_agent(spark: SparkSession, location: str) -> DataFrame:
    return customer_list_by_agent_from(load_tables(spark, location))


def customer_profile(spark: SparkSession, location: str) -> DataFrame:
    return customer_profile_from(load_tables(spark, location))


def customer_order_stats(spark: SparkSession, location: str) -> DataFrame:
    return customer_order_stats_from(load_tables(spark, location))


def customer_order_history(spark: SparkSession, location: str) -> DataFrame:
    return customer_order_history_from(load_tables(spark, location))


# Creating customers from requests.

CUSTOMER_REQUEST_FIELDS = ("business_name", "contact_person_name", "godown_id", "phone_number", "city",
                           "region_id", "gstin", "address", "email", "pin_code", "whatsapp_number",
                           "alternate_phone")


def assign_sales_agents_from(created: DataFrame) -> DataFrame:
    """Agent assignments of newly created customers.

    An administrator's listed agents are assigned as given (unchecked, nulls left out); anyone
    else is assigned themself and any list is ignored. ``assigned_by`` is the
    creator.
    """
    agents = F.when(F.col("actor_role") == ADMINISTRATOR, F.array_compact("sales_agents")).otherwise(
        F.array(F.col("sales_agent_mobile")))
    return created.select("customer_id", F.explode(agents).alias("sales_agent_mobile"),
                           F.col("sales_agent_mobile").alias("assigned_by"))
