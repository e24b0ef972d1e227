"""Order lists, headers, lines, nested order documents and timelines.

The order lists are role scoped: administrators and contributors see every
order, warehouse managers the orders of customers in godowns they serve, and
sales agents and sales managers the orders of customers assigned to them. Here
each list is computed for every viewer at once and keyed by the viewer.

Fan-out bridges (user_godowns, customer_sales_agents) are reduced before they
meet the order fact table, and nested documents are built with one grouped
aggregation per order instead of one lookup per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.domain import ADMINISTRATOR, CONTRIBUTOR, SALES_AGENT, SALES_MANAGER, WAREHOUSE_MANAGER
from depotflow.sources.schemas import MONEY_SUM
from depotflow.sources.tables import Tables, load_tables

LIST_COLUMNS = ("order_id", "order_number", "total_items", "total_quantity", "total_fulfilled",
                "order_status", "invoice_status", "total_amount", "created_at", "business_name")
VIEWER_LIST_COLUMNS = ("viewer_mobile", "order_id", "order_number", "order_status", "invoice_status",
                       "total_amount", "created_at", "business_name")


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("created_at").desc(), F.col("order_id").desc())


def orders_with_customer(t: Tables, *customer_columns: str) -> DataFrame:
    """Orders whose customer exists, with the named customer columns."""
    customers = t.customers.select("customer_id", *customer_columns)
    return t.order_headers.join(customers, "customer_id")


def orders_list_all_from(t: Tables) -> DataFrame:
    """Every order of a known customer with the customer's business name, newest first."""
    return newest_first(orders_with_customer(t, "business_name").select(*LIST_COLUMNS))


def manager_godowns(t: Tables) -> DataFrame:
    """Distinct (manager mobile, godown id) pairs of warehouse managers."""
    managers = t.users.filter(F.col("user_type") == WAREHOUSE_MANAGER).select("mobile_number")
    return (t.user_godowns.select("mobile_number", "godown_id")
            .join(managers, "mobile_number", "left_semi").distinct())


def orders_list_by_warehouse_from(t: Tables) -> DataFrame:
    """Per warehouse manager, the orders of customers whose godown they serve, each once."""
    served = manager_godowns(t).withColumnRenamed("mobile_number", "viewer_mobile")
    orders = orders_with_customer(t, "business_name", "godown_id")
    return orders.join(served, "godown_id").select(*VIEWER_LIST_COLUMNS)


def sales_assignments(t: Tables) -> DataFrame:
    """customer_sales_agents rows of users who are sales agents or sales managers (repeats kept)."""
    viewers = (t.users.filter(F.col("user_type").isin(SALES_AGENT, SALES_MANAGER))
               .select(F.col("mobile_number").alias("sales_agent_mobile")))
    return (t.customer_sales_agents.select("customer_id", "sales_agent_mobile")
            .join(viewers, "sales_agent_mobile", "left_semi"))


def orders_list_by_agent_from(t: Tables) -> DataFrame:
    """Per sales agent or sales manager, the orders of customers assigned to them.

    Whoever booked the order, it is listed; an assignment stored twice lists
    its orders twice, as the bridge join does.
    """
    assigned = sales_assignments(t).withColumnRenamed("sales_agent_mobile", "viewer_mobile")
    orders = orders_with_customer(t, "business_name")
    return orders.join(assigned, "customer_id").select(*VIEWER_LIST_COLUMNS)


def agents_shown(t: Tables, viewer: str | None) -> DataFrame:
    """Customers whose orders a viewer may open, with the assigned agent to show for each.

    Without a viewer, and for three roles, these are all customers with an
    agent, and the smallest mobile is shown. Anyone else opens those assigned
    to them and is shown as the agent; an unknown viewer opens none.
    """
    agents = t.customer_sales_agents
    if viewer:
        role = t.users.filter(F.col("mobile_number") == viewer).select("user_type").first()
        if role is None:
            agents = agents.filter(F.lit(False))
        elif role["user_type"] not in (ADMINISTRATOR, CONTRIBUTOR, WAREHOUSE_MANAGER):
            agents = agents.filter(F.col("sales_agent_mobile") == viewer)
    return agents.groupBy("customer_id").agg(F.min("sales_agent_mobile").alias("assigned_mobile"))


def order_header_from(t: Tables, viewer: str | None = None) -> DataFrame:
    """Order header with customer, booking agent, display agent and processor.

    Orders of customers with no assigned agent are left out. The agent's name
    is that of the smallest assigned mobile of the customer; the mobile shown is
    whoever booked the order. The processor's fields are NULL when processed_by
    names no user. With ``viewer``, only what that user may open is listed
    (``agents_shown``).
    """
    users = t.users.select("mobile_number", "user_name")
    agent = users.select(F.col("mobile_number").alias("assigned_mobile"),
                         F.col("user_name").alias("sales_agent_name"))
    processor = users.select(F.col("mobile_number").alias("processed_by_mobile"),
                             F.col("user_name").alias("processed_by_name"))
    orders = orders_with_customer(t, "business_name", "godown_id", "region_id")
    return (orders.join(agents_shown(t, viewer), "customer_id")
            .join(agent, "assigned_mobile", "left")
            .join(processor, F.col("processed_by") == F.col("processed_by_mobile"), "left")
            .select("order_id", "order_number", "order_status", "invoice_status", "total_items",
                    "total_quantity", "total_fulfilled", "total_amount", "created_at", "customer_id",
                    "business_name", "godown_id", "region_id", "sales_agent_mobile", "sales_agent_name",
                    "processed_by_mobile", "processed_by_name"))


def order_lines_from(t: Tables) -> DataFrame:
    """Lines of known products with today's product name and category and the stored price."""
    products = t.products.select("product_code", "product_name",
                                 F.col("product_category").alias("category"))
    return (t.order_items.join(products, "product_code")
            .select("order_item_id", "order_id", "product_code", "product_name", "category",
                    "quantity", "fulfilled", "price_per_unit", "total_price"))


LINE_FIELDS = ("product_code", "product_name", "category", "quantity", "fulfilled",
               "price_per_unit", "total_price")


def nested_lines(lines: DataFrame) -> DataFrame:
    """One row per order with its lines as an array ordered by order_item_id."""
    packed = F.struct(F.col("order_item_id"), *[F.col(c) for c in LINE_FIELDS])
    ordered = F.array_sort(F.collect_list(packed))
    items = F.transform(ordered, lambda x: F.struct(*[x[c].alias(c) for c in LINE_FIELDS]))
    return lines.groupBy("order_id").agg(items.alias("items"))


def order_detail_from(t: Tables, viewer: str | None = None) -> DataFrame:
    """The nested order document: header fields, parties, summary and lines (scoped as order_header)."""
    header = order_header_from(t, viewer)
    items = nested_lines(order_lines_from(t))
    empty = F.array().cast("array<struct<product_code:string,product_name:string,category:string,"
                           "quantity:bigint,fulfilled:bigint,price_per_unit:decimal(10,2),"
                           "total_price:decimal(10,2)>>")
    return (header.join(items, "order_id", "left")
            .select("order_id", "order_number", "order_status", "invoice_status", "created_at",
                    F.struct("customer_id", "business_name", "godown_id", "region_id").alias("customer"),
                    F.struct(F.col("sales_agent_name").alias("name"),
                             F.col("sales_agent_mobile").alias("mobile")).alias("sales_agent"),
                    F.struct(F.col("processed_by_name").alias("name"),
                             F.col("processed_by_mobile").alias("mobile")).alias("processed_by"),
                    F.struct("total_items", "total_quantity", "total_fulfilled",
                             "total_amount").alias("summary"),
                    F.coalesce(F.col("items"), empty).alias("items")))


TIMELINE_FIELDS = ("timeline_id", "action_type", "message", "note", "action_by_name", "created_at")


def order_timeline_history_from(t: Tables) -> DataFrame:
    """Each order's timeline entries, oldest first, ties by timeline id."""
    packed = F.struct(F.col("created_at").alias("sort_at"), F.col("timeline_id").alias("sort_id"),
                      *[F.col(c) for c in TIMELINE_FIELDS])
    entries = F.transform(F.array_sort(F.collect_list(packed)),
                          lambda x: F.struct(*[x[c].alias(c) for c in TIMELINE_FIELDS]))
    return (t.order_timeline.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("entry_count"), entries.alias("entries")))


def differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def order_totals_consistency_from(t: Tables) -> DataFrame:
    """Orders whose stored totals disagree with the sums of their lines."""
    sums = (t.order_items.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("quantity").alias("quantity_sum"),
                 F.sum("fulfilled").alias("fulfilled_sum"),
                 F.sum("total_price").cast(MONEY_SUM).alias("amount_sum")))
    zero = F.lit(0).cast("bigint")
    checked = (t.order_headers.select("order_id", "total_items", "total_quantity", "total_fulfilled",
                                      "total_amount")
               .join(sums, "order_id", "left")
               .select("order_id", "total_items",
                       F.coalesce("line_count", zero).alias("line_count"), "total_quantity",
                       F.coalesce("quantity_sum", zero).alias("quantity_sum"), "total_fulfilled",
                       F.coalesce("fulfilled_sum", zero).alias("fulfilled_sum"), "total_amount",
                       F.coalesce("amount_sum", F.lit(0).cast(MONEY_SUM)).alias("amount_sum")))
    return checked.filter(differs(F.col("total_items"), F.col("line_count"))
                          | differs(F.col("total_quantity"), F.col("quantity_sum"))
                          | differs(F.col("total_fulfilled"), F.col("fulfilled_sum"))
                          | differs(F.col("total_amount").cast(MONEY_SUM), F.col("amount_sum")))


def order_visibility_by_viewer_from(t: Tables) -> DataFrame:
    """For every scoped viewer, the distinct orders their order list shows."""
    customers = t.customers.select("customer_id", "godown_id")
    orders = t.order_headers.select("order_id", "customer_id").join(customers, "customer_id")
    by_godown = (orders.join(manager_godowns(t), "godown_id")
                 .select("mobile_number", "order_id"))
    by_customer = (orders.join(sales_assignments(t).distinct(), "customer_id")
                   .select(F.col("sales_agent_mobile").alias("mobile_number"), "order_id")
                   .distinct())
    roles = t.users.select("mobile_number", "user_type")
    return by_godown.unionByName(by_customer).join(roles, "mobile_number").select(
        "mobile_number", "order_id", "user_type")


# Entry points over stored tables.

def orders_list_all(spark: SparkSession, location: str) -> DataFrame:
    return orders_list_all_from(load_tables(spark, location))


def orders_list_by_warehouse(spark: SparkSession, location: str) -> DataFrame:
    return orders_list_by_warehouse_from(load_tables(spark, location))


def orders_list_by_agent(spark: SparkSession, location: str) -> DataFrame:
    return orders_list_by_agent_from(load_tables(spark, location))


def order_header(spark: SparkSession, location: str) -> DataFrame:
    return order_header_from(load_tables(spark, location))


def order_lines(spark: SparkSession, location: str) -> DataFrame:
    return order_lines_from(load_tables(spark, location))


def order_detail(spark: SparkSession, location: str) -> DataFrame:
    return order_detail_from(load_tables(spark, location))


def order_timeline_history(spark: SparkSession, location: str) -> DataFrame:
    return order_timeline_history_from(load_tables(spark, location))


def order_totals_consistency(spark: SparkSession, location: str) -> DataFrame:
    return order_totals_consistency_from(load_tables(spark, location))


def order_visibility_by_viewer(spark: SparkSession, location: str) -> DataFrame:
    return order_visibility_by_viewer_from(load_tables(spark, location))
