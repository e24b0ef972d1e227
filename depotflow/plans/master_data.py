"""Intake of requests for new customers, regions and users.

Every judged request goes to a ledger with its outcome and the id it was given.
The published tables are the stored ones plus what the ledger accepted. A run
that stops half way is therefore completed by the next one, and a request that
the ledger holds is never judged or added again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.domain import ADMINISTRATOR
from depotflow.functions.prefix import gapless_rank
from depotflow.operators.catalog import region_label, region_list_from
from depotflow.operators.customers import CUSTOMER_REQUEST_FIELDS, assign_sales_agents_from
from depotflow.session import materialize, scratch_root
from depotflow.sources.snapshots import read_current, write_snapshot
from depotflow.sources.tables import Tables, load_tables

CUSTOMER, REGION, USER = "customer", "region", "user"
PUBLISHED = ("customers", "customer_sales_agents", "users", "master_lists")


def _is(kind: str) -> Column:
    return F.col("request_type") == kind


def judge_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """The requests with actor_role and reason: why each is rejected, or null.

    'actor': an unknown user asks; 'role': only administrators create regions
    and users; 'agents': an administrator's customer needs an agent; 'mobile':
    a user needs a mobile number; 'exists': it is taken, or an earlier accepted
    request has it. Nothing else is checked.
    """
    roles = t.users.select(F.col("mobile_number").alias("actor_mobile"), F.col("user_type").alias("actor_role"))
    taken = t.users.select("mobile_number", F.lit(True).alias("taken"))
    by_administrator = F.col("actor_role") == ADMINISTRATOR
    names_agent = F.coalesce(F.exists("sales_agents", lambda agent: agent.isNotNull()), F.lit(False))
    reason = (F.when(F.col("actor_role").isNull(), "actor")
              .when(~_is(CUSTOMER) & ~by_administrator, "role")
              .when(_is(CUSTOMER) & by_administrator & ~names_agent, "agents")
              .when(_is(USER) & F.col("mobile_number").isNull(), "mobile")
              .when(_is(USER) & F.col("taken"), "exists"))
    judged = (requests.join(roles, "actor_mobile", "left").join(taken, "mobile_number", "left")
              .withColumn("reason", reason).drop("taken"))
    first = (judged.filter(_is(USER) & F.col("reason").isNull()).groupBy("mobile_number")
             .agg(F.min("request_id").alias("request_id")).select("request_id", F.lit(True).alias("first")))
    late = _is(USER) & F.col("reason").isNull() & F.col("first").isNull()
    return judged.join(first, "request_id", "left").withColumn("reason", F.when(late, "exists").otherwise(F.col("reason"))).drop("first")


def number_accepted(t: Tables, judged: DataFrame) -> DataFrame:
    """The judged requests with new_id: ids for accepted customers and regions, after the highest in use."""
    top = t.customers.agg(F.max("customer_id").alias("customer"), F.max("region_id").alias("region")).first()
    top_region = t.master_lists.agg(F.max("region_id")).first()[0]
    start = F.when(_is(CUSTOMER), F.lit(top["customer"] or 0)).otherwise(F.lit(max(top["region"] or 0, top_region or 0)))
    ranked = gapless_rank(judged.filter(F.col("reason").isNull() & ~_is(USER)).select("request_id", "request_type"),
                          "request_id", "place", ["request_type"])
    return judged.join(ranked.select("request_id", (start + F.col("place")).alias("new_id")), "request_id", "left")


def judged_requests(t: Tables, *kinds: str) -> DataFrame:
    """The stored requests of these kinds with their outcome, judged against the stored tables."""
    requests = t.requests.filter(F.col("request_type").isin(*kinds)).dropDuplicates(["request_id"])
    return number_accepted(t, materialize(judge_requests(t, requests), "judged_requests"))


def outcome() -> list[str | Column]:
    """The columns that say what became of a request."""
    return ["request_id", F.col("reason").isNull().alias("accepted"), "reason"]


def create_customers(spark: SparkSession, location: str) -> DataFrame:
    """Each request for a new customer with its outcome, and for accepted ones the new id and the region's label.

    Whoever asks becomes the customer's agent on record. A region that isn't in
    the list has no label.
    """
    t = load_tables(spark, location)
    regions = region_list_from(t).select("region_id", F.col("region_name").alias("region_label"))
    return judged_requests(t, CUSTOMER).join(regions, "region_id", "left").select(
        *outcome(), F.col("new_id").alias("customer_id"), *CUSTOMER_REQUEST_FIELDS, F.col("region_label").alias("region_name"),
        F.col("actor_mobile").alias("sales_agent_mobile"), F.col("requested_at").alias("created_at"))


def assign_sales_agents(spark: SparkSession, location: str) -> DataFrame:
    """The agents of the new customers: those an administrator lists, anyone else only themself."""
    return assign_sales_agents_from(accepted_customers(judged_requests(load_tables(spark, location), CUSTOMER)))


def create_regions(spark: SparkSession, location: str) -> DataFrame:
    """Each request for a new region with its outcome; only administrators create regions."""
    judged = judged_requests(load_tables(spark, location), REGION)
    return judged.select(*outcome(), F.col("new_id").alias("region_id"), "region_name", "state",
                         F.when(F.col("reason").isNull(), region_label("region_name")).alias("label"))


def create_users(spark: SparkSession, location: str) -> DataFrame:
    """Each request for a new user with its outcome. Only administrators create users, whose role text is stored unchecked."""
    return judged_requests(load_tables(spark, location), USER).select(
        *outcome(), "mobile_number", "user_name", "user_type", F.col("requested_at").alias("created_at"))


def accepted_customers(judged: DataFrame) -> DataFrame:
    """The new customers, with the role of whoever asked and the agents that the request lists."""
    return judged.filter(F.col("reason").isNull() & _is(CUSTOMER)).select(
        F.col("new_id").alias("customer_id"), *CUSTOMER_REQUEST_FIELDS, F.col("actor_mobile").alias("sales_agent_mobile"),
        F.lit(True).alias("is_active"), F.col("requested_at").alias("created_at"), "actor_role", "sales_agents")


def with_accepted(t: Tables, ledger: DataFrame) -> Tables:
    """The tables plus the customers, agent assignments, users and regions that the ledger accepted."""
    accepted = ledger.filter(F.col("reason").isNull())
    active, created_at = F.lit(True).alias("is_active"), F.col("requested_at").alias("created_at")
    customers = accepted_customers(ledger)
    users = accepted.filter(_is(USER)).select("mobile_number", "user_name", "user_type", active, created_at)
    regions = accepted.filter(_is(REGION)).select(
        F.format_string("REG-%02d", "new_id").alias("entry_id"), F.lit("region").alias("list_name"),
        F.col("region_name").alias("name"), F.col("new_id").alias("region_id"), "state", active)
    return t.with_frames(
        customers=t.customers.unionByName(customers.select(*t.customers.columns)),
        customer_sales_agents=t.customer_sales_agents.unionByName(assign_sales_agents_from(customers)),
        users=t.users.unionByName(users),
        master_lists=t.master_lists.unionByName(regions, allowMissingColumns=True))


def rows_added() -> Column:
    """Rows that a judged request adds to all tables: a customer comes with its agents."""
    agents = F.when(F.col("actor_role") == ADMINISTRATOR, F.size(F.array_compact("sales_agents"))).otherwise(1)
    return F.when(F.col("reason").isNotNull(), 0).when(_is(CUSTOMER), 1 + agents).otherwise(1).cast("long")


def master_data_intake(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Judge the requests at ``location`` that are new, publish the tables under ``root``, report every request's outcome."""
    root = root or scratch_root(spark, "master_data")
    stored = load_tables(spark, location)
    requests = stored.requests.filter(F.col("request_type").isin(CUSTOMER, REGION, USER)).dropDuplicates(["request_id"])
    ledger = read_current(spark, root, "request_ledger")
    known = stored
    if ledger is not None:
        known = with_accepted(stored, ledger)
        requests = requests.join(ledger.select("request_id"), "request_id", "left_anti")
    judged = number_accepted(known, materialize(judge_requests(known, requests), "judged_requests"))
    write_snapshot(judged if ledger is None else ledger.unionByName(judged), root, "request_ledger")
    ledger = read_current(spark, root, "request_ledger")
    published = with_accepted(stored, ledger)
    for name in PUBLISHED:
        write_snapshot(published.get(name), root, name)
    return ledger.select("request_type", "request_id", F.col("reason").isNull().alias("accepted"), "reason",
                         rows_added().alias("rows_added"))
