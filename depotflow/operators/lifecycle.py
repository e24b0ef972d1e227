"""The order lifecycle: judging and applying the order command log.

Commands arrive in ``seq`` order: create, decide, fulfil, complete, invoice
and note. Each is judged against the state left by every earlier accepted
command, as if commands were issued one at a time. States only move forward
(Pending -> Accepted/Rejected, Accepted/Partial -> Partial/Completed), so
the sequential outcome is computed for all orders at once:

1. Checks that need no state (kind, missing fields, role, decision value,
   unknown order or customer) reject commands outright.
2. For a Pending order the lowest remaining decide wins; later ones fail on
   state.
3. Fulfil and complete commands are candidates once the order is Accepted
   (from the start, or after an accepted decision).
4. A running total of shipped units, starting from the order's current line
   sums, finds the command that completes the order: the first complete, or
   the first fulfil reaching the stored total quantity. Later candidates fail
   on state.
5. Invoice flips follow from the parity of their rank.

The state is the pair (orders, lines) as of the last applied batch, so
applying a log in consecutive batches gives the same result as applying it
whole; the streaming job relies on that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.domain import (
    ACCEPTED, COMMAND_KINDS, COMPLETED, CONTRIBUTOR, DECIDERS, INVOICE_FLAGS, INVOICED, NOT_FLAGGED,
    NOT_INVOICED, PARTIAL, PENDING, REJECTED, WAREHOUSE_MANAGER,
)
from depotflow.functions.prefix import rank_by_range, running_totals
from depotflow.session import materialize
from depotflow.sources.schemas import MONEY
from depotflow.sources.tables import Tables, load_tables

AMOUNT_LIMIT = 100_000_000
NEW_ORDER_NUMBER_BASE = 1000
FIRST = -(1 << 62)

COMMAND_COLUMNS = ("seq", "ts", "actor_mobile", "kind", "order_id", "customer_id", "status", "items",
                   "notes", "image_names")


# 1. Intake -----------------------------------------------------------------

def intake_reason() -> Column:
    """'kind' for an unknown kind, 'missing' when a field the kind needs is NULL, else NULL."""
    kind = F.col("kind")
    items = F.col("items")
    order = F.col("order_id").isNull()
    bad_item = F.exists(items, lambda x: x.isNull() | x["product_code"].isNull() | x["quantity"].isNull())
    missing = (F.when(kind == "create", F.col("customer_id").isNull() | items.isNull())
               .when(kind == "decide", order | F.col("status").isNull())
               .when(kind == "fulfil", order | items.isNull() | (F.size(items) == 0) | bad_item)
               .otherwise(order))
    return (F.when(~kind.isin(*COMMAND_KINDS), F.lit("kind"))
            .when(F.coalesce(missing, F.lit(True)), F.lit("missing")))


def command_intake(commands: DataFrame) -> DataFrame:
    """Commands once per seq, with the intake ``reason`` (NULL when well formed)."""
    return (commands.select(*COMMAND_COLUMNS).dropDuplicates(["seq"])
            .withColumn("reason", intake_reason()))


def order_command_intake_from(t: Tables) -> DataFrame:
    """Per distinct seq: kind, order, whether the command is well formed, and why not."""
    return command_intake(t.order_commands).select(
        "seq", "kind", "order_id", F.col("reason").isNull().alias("valid"), "reason")


# 2. State ------------------------------------------------------------------

@dataclass
class OrderState:
    """Current orders and lines; the lifecycle reads and replaces both."""

    orders: DataFrame
    lines: DataFrame

    @classmethod
    def stored(cls, t: Tables) -> "OrderState":
        return cls(t.order_headers, t.order_items)


def order_facts(state: OrderState, with_lines: bool = True) -> DataFrame:
    """Per order: current status, invoice flag, stored total quantity and shipped line sum.

    ``with_lines=False`` skips the line sums (0) when no command will ship.
    """
    facts = state.orders.select("order_id", F.col("order_status").alias("status0"),
                                F.col("invoice_status").alias("invoice0"),
                                F.col("total_quantity").alias("total_quantity0"),
                                F.lit(True).alias("order_found"))
    if not with_lines:
        return facts.withColumn("shipped0", F.lit(0).cast("bigint"))
    shipped = state.lines.groupBy("order_id").agg(F.sum("fulfilled").alias("shipped0"))
    return (facts.join(shipped, "order_id", "left")
            .withColumn("shipped0", F.coalesce("shipped0", F.lit(0)).cast("bigint")))


def item_checks(cmds: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per create or fulfil command, from one pass over its items.

    create: ``unknown_products`` (items not in the catalogue) and ``amount``
    (price times quantity at catalogue price). fulfil: ``unshipped`` (items on
    none of the order's lines) and ``delta``, the units it adds over all lines:
    an item's quantity goes to every line of the order with that product, so
    it counts once per matching line. A line whose shipped count is NULL stays
    NULL (NULL plus a quantity) and adds nothing.
    """
    items = (cmds.filter(F.col("kind").isin("create", "fulfil"))
             .select("seq", "kind", "order_id", F.explode("items").alias("item"))
             .select("seq", "kind", "order_id", F.col("item.product_code").alias("product_code"),
                     F.col("item.quantity").alias("quantity")))
    per_product = lines.groupBy("order_id", "product_code").agg(
        F.count(F.lit(1)).alias("matching_lines"), F.count("fulfilled").alias("counted_lines"))
    prices = products.select("product_code", "price_per_unit")
    creates = items.filter(F.col("kind") == "create").join(prices, "product_code", "left")
    fulfils = items.filter(F.col("kind") == "fulfil").join(per_product, ["order_id", "product_code"], "left")
    create_checks = creates.groupBy("seq").agg(
        F.count_if(F.col("price_per_unit").isNull()).alias("unknown_products"),
        F.sum(F.col("price_per_unit").cast("decimal(38,2)") * F.col("quantity")).alias("amount"),
        F.lit(None).cast("bigint").alias("unshipped"), F.lit(None).cast("bigint").alias("delta"))
    fulfil_checks = fulfils.groupBy("seq").agg(
        F.lit(None).cast("bigint").alias("unknown_products"), F.lit(None).cast("decimal(38,2)").alias("amount"),
        F.count_if(F.col("matching_lines").isNull()).alias("unshipped"),
        F.coalesce(F.sum(F.col("quantity") * F.col("counted_lines")), F.lit(0)).cast("bigint").alias("delta"))
    return create_checks.unionByName(fulfil_checks)


# 3. Judging ----------------------------------------------------------------

def role_allows(kind: Column, role: Column) -> Column:
    return (F.when(kind.isin("decide", "fulfil", "complete"), role.isin(*DECIDERS))
            .when(kind == "invoice", role == CONTRIBUTOR)
            .otherwise(role.isNotNull()))


def order_free_reason() -> Column:
    """Why a command fails before any order is looked at: the first failed check of its form, its actor's role or its decision."""
    kind = F.col("kind")
    return F.coalesce(intake_reason(),
                      F.when(~F.coalesce(role_allows(kind, F.col("actor_role")), F.lit(False)), F.lit("role")),
                      F.when((kind == "decide") & ~F.col("status").isin(ACCEPTED, REJECTED), F.lit("value")))


def judge_commands(t: Tables, commands: DataFrame, state: OrderState,
                   kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Every command once per seq with ``accepted``, ``reason`` and what it does.

    Extra columns: ``actor_name``; ``delta`` (units a fulfil adds over all lines);
    ``closes`` (the command completes its order); ``new_invoice`` (flag after an
    invoice flip); ``amount`` for creates.

    ``kinds``, when the caller knows it, names the only kinds present; work no
    such command needs (item checks, line sums, the ordered pass) is skipped.

    The commands joined with their facts, and the judged result, are each
    written once to the checkpoint folder: several branches read them, and
    recomputing their joins per branch would multiply the plan.
    """
    present = set(kinds) if kinds is not None else set(COMMAND_KINDS)
    base = command_intake(commands)
    if present & {"create", "fulfil"}:
        checks = item_checks(base.filter(F.col("reason").isNull()), t.products, state.lines)
    else:
        checks = base.select("seq", F.lit(None).cast("bigint").alias("unknown_products"),
                             F.lit(None).cast("decimal(38,2)").alias("amount"),
                             F.lit(None).cast("bigint").alias("unshipped"),
                             F.lit(None).cast("bigint").alias("delta")).limit(0)
    users = t.users.select(F.col("mobile_number").alias("actor_mobile"),
                           F.col("user_type").alias("actor_role"), F.col("user_name").alias("actor_name"))
    customers = t.customers.select("customer_id", F.lit(True).alias("customer_found"))
    cmds = (base.join(checks, "seq", "left")
            .join(users, "actor_mobile", "left")
            .join(customers, "customer_id", "left")
            .join(order_facts(state, with_lines=bool(present & {"fulfil", "complete"})), "order_id", "left"))

    kind = F.col("kind")
    found = F.when(kind == "create", F.col("customer_found")).otherwise(F.col("order_found"))
    pre = F.coalesce(order_free_reason(), F.when(~F.coalesce(found, F.lit(False)), F.lit("order")))
    cmds = materialize(cmds.withColumn("pre_reason", pre), "commands_with_facts")

    # Decisions: the lowest eligible decide of a Pending order wins.
    eligible = F.col("pre_reason").isNull()
    decisions = (cmds.filter(eligible & (kind == "decide") & (F.col("status0") == PENDING))
                 .groupBy("order_id")
                 .agg(F.min_by(F.struct("seq", "status"), F.col("seq")).alias("d"))
                 .select("order_id", F.col("d.seq").alias("decided_seq"), F.col("d.status").alias("decision")))
    open_from = (F.when(F.col("status0").isin(ACCEPTED, PARTIAL), F.lit(FIRST))
                 .when((F.col("status0") == PENDING) & (F.col("decision") == ACCEPTED), F.col("decided_seq")))
    in_state = F.coalesce(F.col("seq") > open_from, F.lit(False))
    candidate = eligible & kind.isin("fulfil", "complete") & in_state
    shippable = F.coalesce(candidate & ((kind == "complete") | (F.col("unshipped") == 0)), F.lit(False))

    invoice_ok = eligible & (kind == "invoice") & F.col("invoice0").isin(*INVOICE_FLAGS)

    # One ordered pass per order: the shipped total over shippable candidates
    # (from the current line sums) and the number of accepted invoice flips.
    staged = cmds.join(decisions, "order_id", "left")
    if present & {"fulfil", "complete", "invoice"}:
        moving = (staged.filter(shippable | F.coalesce(invoice_ok, F.lit(False)))
                  .select("seq", "order_id", "kind", "delta", "shipped0", "total_quantity0", "invoice0",
                          shippable.alias("ships")))
        moving = running_totals(moving, ["order_id"], "seq", {
            "shipped_delta": F.when(F.col("ships") & (F.col("kind") == "fulfil"), F.col("delta")).otherwise(F.lit(0)),
            "flip_no": F.when(F.col("kind") == "invoice", F.lit(1)).otherwise(F.lit(0)),
        })
        odd = F.col("flip_no") % 2 == 1
        moving = (moving
                  .withColumn("closes_here", F.col("ships") & (
                      (F.col("kind") == "complete")
                      | (F.col("shipped0") + F.col("shipped_delta") >= F.col("total_quantity0"))))
                  .withColumn("new_invoice", F.when(F.col("kind") == "invoice", F.when(
                      F.col("invoice0") == INVOICED,
                      F.when(odd, F.lit(NOT_INVOICED)).otherwise(F.lit(INVOICED)))
                      .otherwise(F.when(odd, F.lit(INVOICED)).otherwise(F.lit(NOT_INVOICED))))))
        closing = moving.filter("closes_here").groupBy("order_id").agg(F.min("seq").alias("close_seq"))
        cmds = (staged.join(moving.select("seq", F.when(F.col("ships"), F.col("shipped_delta"))
                                          .alias("shipped_delta"), "new_invoice"), "seq", "left")
                .join(closing, "order_id", "left"))
    else:
        cmds = (staged.withColumn("shipped_delta", F.lit(None).cast("bigint"))
                .withColumn("new_invoice", F.lit(None).cast("string"))
                .withColumn("close_seq", F.lit(None).cast("bigint")))
    after_close = F.coalesce(F.col("seq") > F.col("close_seq"), F.lit(False))

    state_reason = (F.when(kind == "decide",
                           F.when(F.col("status0") != PENDING, F.lit("state"))
                           .when(F.col("seq") != F.col("decided_seq"), F.lit("state")))
                    .when(kind.isin("fulfil", "complete"),
                          F.when(~in_state | after_close, F.lit("state"))
                          .when((kind == "fulfil") & (F.col("unshipped") > 0), F.lit("product")))
                    .when(kind == "invoice", F.when(~F.coalesce(invoice_ok, F.lit(False)), F.lit("state")))
                    .when(kind == "create",
                          F.when(F.col("unknown_products") > 0, F.lit("product"))
                          .when(F.abs(F.coalesce(F.col("amount"), F.lit(0))) >= AMOUNT_LIMIT, F.lit("amount"))))
    cmds = cmds.withColumn("reason", F.coalesce(F.col("pre_reason"), state_reason))
    cmds = cmds.withColumn("accepted", F.col("reason").isNull())
    cmds = cmds.withColumn("closes", F.col("accepted") & F.coalesce(F.col("seq") == F.col("close_seq"), F.lit(False)))
    return materialize(cmds.select(
        *COMMAND_COLUMNS, "accepted", "reason", "actor_role", "actor_name", "delta", "shipped_delta",
        "shipped0", "closes", "new_invoice", "amount", "status0", "invoice0", "total_quantity0"), "judged_commands")


def order_command_outcomes_from(t: Tables) -> DataFrame:
    """Per distinct seq: whether the lifecycle accepts the command, and the first failed check."""
    judged = judge_commands(t, t.order_commands, OrderState.stored(t))
    return judged.select("seq", "kind", "order_id", "accepted", "reason")


# 4. Applying accepted commands ---------------------------------------------

def replay_orders(judged: DataFrame, state: OrderState) -> DataFrame:
    """Final order rows after the accepted commands (all stored columns kept)."""
    acc = judged.filter(F.col("accepted") & F.col("kind").isin("decide", "fulfil", "complete", "invoice"))
    kind = F.col("kind")
    acting = kind.isin("decide", "fulfil", "complete")
    per_order = acc.groupBy("order_id").agg(
        F.max_by(F.when(acting, F.col("actor_mobile")), F.when(acting, F.col("seq"))).alias("last_actor"),
        F.max(F.when(acting, F.col("seq"))).alias("last_acting_seq"),
        F.max_by(F.when(kind == "decide", F.col("status")), F.when(kind == "decide", F.col("seq")))
        .alias("decision"),
        F.max(F.when(kind == "fulfil", F.col("seq"))).alias("last_fulfil_seq"),
        F.max_by(F.when(kind == "fulfil", F.struct("notes", "shipped_delta", "shipped0")),
                 F.when(kind == "fulfil", F.col("seq"))).alias("last_fulfil"),
        F.max(F.when(F.col("closes"), kind)).alias("closed_by"),
        F.max_by(F.when(kind == "invoice", F.col("new_invoice")), F.when(kind == "invoice", F.col("seq")))
        .alias("final_invoice"))
    o = state.orders.join(per_order, "order_id", "left")
    fulfilled_any = F.col("last_fulfil_seq").isNotNull()
    status = (F.when(F.col("closed_by").isNotNull(), F.lit(COMPLETED))
              .when(fulfilled_any, F.lit(PARTIAL))
              .when(F.col("decision").isNotNull(), F.col("decision"))
              .otherwise(F.col("order_status")))
    total_fulfilled = (F.when(F.col("closed_by") == "complete", F.col("total_quantity"))
                       .when(fulfilled_any,
                             F.col("last_fulfil.shipped0") + F.col("last_fulfil.shipped_delta"))
                       .otherwise(F.col("total_fulfilled")))
    replaced = {
        "order_status": status,
        "invoice_status": F.coalesce(F.col("final_invoice"), F.col("invoice_status")),
        "total_fulfilled": total_fulfilled.cast("bigint"),
        "processed_by": F.when(F.col("last_acting_seq").isNotNull(), F.col("last_actor"))
        .otherwise(F.col("processed_by")),
        "notes": F.when(fulfilled_any, F.col("last_fulfil.notes")).otherwise(F.col("notes")),
    }
    return o.select(*[replaced.get(c, F.col(c)).alias(c) for c in state.orders.columns])


def replay_lines(judged: DataFrame, state: OrderState) -> DataFrame:
    """Final order lines: shipped units added per matching line, or full after a complete."""
    acc = judged.filter("accepted")
    shipped = (acc.filter(F.col("kind") == "fulfil")
               .select("order_id", F.explode("items").alias("item"))
               .groupBy("order_id", F.col("item.product_code").alias("product_code"))
               .agg(F.sum("item.quantity").alias("added")))
    completed = (acc.filter((F.col("kind") == "complete")).select("order_id")
                 .withColumn("completed", F.lit(True)))
    lines = (state.lines.join(shipped, ["order_id", "product_code"], "left")
             .join(completed, "order_id", "left"))
    fulfilled = (F.when(F.col("completed"), F.col("quantity"))
                 .otherwise(F.col("fulfilled") + F.coalesce(F.col("added"), F.lit(0))))
    return lines.select(*[(fulfilled.cast("bigint") if c == "fulfilled" else F.col(c)).alias(c)
                          for c in state.lines.columns])


def apply_commands(t: Tables, commands: DataFrame, state: OrderState) -> tuple[DataFrame, OrderState]:
    """Judge a batch of commands against ``state``; return the judged commands and the new state."""
    judged = judge_commands(t, commands, state)
    return judged, OrderState(replay_orders(judged, state), replay_lines(judged, state))


REPLAY_COLUMNS = ("order_id", "order_status", "invoice_status", "total_fulfilled", "processed_by", "notes")


def order_command_replay_from(t: Tables) -> DataFrame:
    """Final order headers after applying the whole command log to the stored orders."""
    _, final = apply_commands(t, t.order_commands, OrderState.stored(t))
    return final.orders.select(*REPLAY_COLUMNS)


def order_items_replay_from(t: Tables) -> DataFrame:
    """Final order lines after the accepted fulfil and complete commands."""
    _, final = apply_commands(t, t.order_commands, OrderState.stored(t))
    return final.lines.select("order_item_id", "order_id", "product_code", "quantity", "fulfilled")


# 5. New orders, timeline, shipments ------------------------------------------

def order_counts(orders: DataFrame) -> tuple[int, int]:
    """Number of orders and the highest order id (one small aggregate)."""
    row = orders.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max("order_id"), F.lit(0)).alias("m")).first()
    return row["n"], row["m"]


def new_orders(judged: DataFrame, counts: tuple[int, int], created_before: int = 0) -> DataFrame:
    """Priced new orders from accepted creates, numbered without gaps after existing orders.

    ``counts`` is (stored order count, highest stored order id);
    ``created_before`` counts orders created by earlier batches.
    """
    n_orders, max_order_id = counts
    creates = judged.filter(F.col("accepted") & (F.col("kind") == "create"))
    ranked = creates.join(rank_by_range(creates.select("seq"), ["seq"], "r"), "seq")
    number = F.lit(n_orders + created_before + NEW_ORDER_NUMBER_BASE) + F.col("r")
    return ranked.select(
        "seq",
        (F.lit(max_order_id + created_before) + F.col("r")).alias("order_id"),
        F.concat(F.lit("SB-"), number.cast("string")).alias("order_number"),
        "customer_id",
        F.lit(PENDING).alias("order_status"), F.lit(NOT_FLAGGED).alias("invoice_status"),
        F.size("items").cast("bigint").alias("total_items"),
        F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, x: acc + x["quantity"]).alias("total_quantity"),
        F.lit(0).cast("bigint").alias("total_fulfilled"),
        F.coalesce(F.col("amount"), F.lit(0)).try_cast(MONEY).alias("total_amount"),
        F.col("actor_mobile").alias("sales_agent_mobile"),
        F.lit(None).cast("string").alias("processed_by"),
        "notes", F.col("ts").alias("created_at"))


def order_intake_from(t: Tables) -> DataFrame:
    """New priced orders from accepted create commands, numbered SB-<1000 + N + r>."""
    state = OrderState.stored(t)
    judged = judge_commands(t, t.order_commands, state)
    return new_orders(judged, order_counts(state.orders))


def new_order_lines(judged: DataFrame, orders: DataFrame, products: DataFrame,
                    max_item_id: int = 0, lines_before: int = 0) -> DataFrame:
    """Priced lines of new orders, numbered without gaps after the existing line ids."""
    creates = judged.filter(F.col("accepted") & (F.col("kind") == "create")).select("seq", "items")
    lines = (creates.select("seq", F.posexplode("items").alias("pos", "item"))
             .join(orders.select("seq", "order_id"), "seq")
             .join(products.select(F.col("product_code").alias("pc"), "price_per_unit"),
                   F.col("item.product_code") == F.col("pc")))
    lines = rank_by_range(lines, ["seq", "pos"], "line_no")
    return lines.select(
        (F.lit(max_item_id + lines_before) + F.col("line_no")).alias("order_item_id"), "order_id",
        F.col("item.product_code").alias("product_code"), F.col("item.quantity").alias("quantity"),
        F.lit(0).cast("bigint").alias("fulfilled"), "price_per_unit",
        (F.col("price_per_unit") * F.col("item.quantity")).try_cast(MONEY).alias("total_price"))


def price_order_lines_from(t: Tables) -> DataFrame:
    """Create commands' lines at catalogue price; a command naming an unknown product gives no rows."""
    creates = (t.order_commands.filter((F.col("kind") == "create") & F.col("items").isNotNull())
               .select("seq", "items").dropDuplicates(["seq"]))
    items = creates.select("seq", F.posexplode("items").alias("pos", "item")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("item.product_code").alias("product_code"), F.col("item.quantity").alias("quantity"))
    priced = items.join(t.products.select("product_code", "price_per_unit"), "product_code", "left")
    unknown = priced.filter(F.col("price_per_unit").isNull()).select("seq").distinct()
    return (priced.join(unknown, "seq", "left_anti")
            .select("seq", "line_no", "product_code", "quantity", "price_per_unit",
                    (F.col("price_per_unit").cast("decimal(38,2)") * F.col("quantity")).try_cast("decimal(20,2)").alias("total_price")))


TIMELINE_EVENT_COLUMNS = ("seq", "order_id", "action_type", "message", "note", "action_by_mobile",
                          "action_by_name", "created_at")


def timeline_events(judged: DataFrame, created: DataFrame | None = None) -> DataFrame:
    """The timeline entry each accepted command writes."""
    acc = judged.filter("accepted")
    kind = F.col("kind")
    action = (F.when(kind == "create", F.lit("Created"))
              .when(kind == "decide", F.col("status"))
              .when(kind == "fulfil", F.lit(PARTIAL))
              .when(kind == "complete", F.lit(COMPLETED))
              .when(kind == "invoice", F.lit("Invoice Updated"))
              .otherwise(F.lit("Note Added")))
    message = (F.when(kind == "create", F.lit("Order created"))
               .when(kind == "decide", F.concat(F.lit("Order "), F.col("status")))
               .when(kind == "fulfil", F.lit("Partial fulfillment done"))
               .when(kind == "complete", F.lit("Order Completed"))
               .when(kind == "invoice", F.concat(F.lit("Order marked as "), F.col("new_invoice")))
               .otherwise(F.lit("Note Added")))
    if created is not None:
        acc = acc.join(created.select("seq", F.col("order_id").alias("new_order_id")), "seq", "left")
        order_id = F.coalesce(F.col("order_id"), F.col("new_order_id"))
    else:
        order_id = F.col("order_id")
    return acc.select("seq", order_id.alias("order_id"), action.alias("action_type"), message.alias("message"),
                      F.when(kind.isin("fulfil", "note"), F.col("notes")).alias("note"),
                      F.col("actor_mobile").alias("action_by_mobile"), F.col("actor_name").alias("action_by_name"),
                      F.col("ts").alias("created_at"))


def derive_timeline_events_from(t: Tables) -> DataFrame:
    state = OrderState.stored(t)
    judged = judge_commands(t, t.order_commands, state)
    return timeline_events(judged, new_orders(judged, order_counts(state.orders)))


def shipment_records(judged: DataFrame, products: DataFrame) -> DataFrame:
    """One shipment record per accepted fulfil command, with its lines in command order."""
    fulfils = judged.filter(F.col("accepted") & (F.col("kind") == "fulfil"))
    items = (fulfils.select("seq", F.posexplode("items").alias("pos", "item"))
             .join(products.select(F.col("product_code").alias("pc"), "product_name"),
                   F.col("item.product_code") == F.col("pc"), "left")
             .groupBy("seq")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "pos", F.col("item.product_code").alias("product_code"), "product_name",
                 F.col("item.quantity").alias("fulfilled_quantity")))).alias("lines")))
    done = F.col("closes")
    return (fulfils.join(items, "seq", "left").select(
        "seq", "order_id",
        F.when(done, F.lit("Final Completion")).otherwise(F.lit("Partial Fulfillment")).alias("fulfillment_type"),
        F.when(done, F.lit("#2c7d3a")).otherwise(F.lit("#b72b30")).alias("status_color"),
        F.col("notes").alias("note"), F.col("actor_mobile").alias("action_by_mobile"),
        F.col("actor_name").alias("action_by_name"), F.col("ts").alias("created_at"),
        F.transform("lines", lambda x: F.struct(x["product_code"].alias("product_code"),
                                                x["product_name"].alias("product_name"),
                                                x["fulfilled_quantity"].alias("fulfilled_quantity")))
        .alias("items")))


def fulfillment_records_from(t: Tables) -> DataFrame:
    judged = judge_commands(t, t.order_commands, OrderState.stored(t))
    return shipment_records(judged, t.products)


def shipment_history(records: DataFrame) -> DataFrame:
    """Per order, its shipment records oldest first (ties by seq), each with its lines."""
    packed = F.struct(F.col("created_at").alias("sort_at"), F.col("seq").alias("fulfillment_id"),
                      "fulfillment_type", "status_color", "note", "action_by_name", "created_at", "items")
    fields = ("fulfillment_id", "fulfillment_type", "status_color", "note", "action_by_name", "created_at", "items")
    return (records.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.transform(F.array_sort(F.collect_list(packed)),
                             lambda x: F.struct(*[x[c].alias(c) for c in fields])).alias("history")))


def fulfillment_history_from(t: Tables) -> DataFrame:
    """Each order's shipment history as its shipment page lists it."""
    return shipment_history(fulfillment_records_from(t))


# 6. Single-kind appliers against the stored orders ---------------------------

def commands_of_kind(t: Tables, kind: str) -> DataFrame:
    return t.order_commands.filter(F.col("kind") == kind)


def judge_kind(t: Tables, kind: str) -> DataFrame:
    """Commands of one kind judged alone against the stored orders."""
    return judge_commands(t, commands_of_kind(t, kind), OrderState.stored(t), kinds=(kind,))


def decide_orders_from(t: Tables) -> DataFrame:
    """Accept or reject Pending orders; per order the lowest valid decision applies."""
    judged = judge_kind(t, "decide")
    return (judged.filter("accepted")
            .select("order_id", F.col("status").alias("order_status"),
                    F.col("actor_mobile").alias("processed_by"), F.col("seq").alias("decided_seq")))


def apply_partial_fulfillment_from(t: Tables) -> DataFrame:
    """Apply shipment commands to Accepted or Partial orders; one row per order shipped to."""
    state = OrderState.stored(t)
    judged = judge_commands(t, commands_of_kind(t, "fulfil"), state, kinds=("fulfil",))
    applied = judged.filter("accepted").groupBy("order_id").agg(F.count(F.lit(1)).alias("applied_commands"))
    final = replay_orders(judged, state)
    return (final.join(applied, "order_id")
            .select("order_id", "order_status", "total_fulfilled", "notes", "processed_by", "applied_commands"))


def complete_orders_from(t: Tables) -> DataFrame:
    """Force Accepted or Partial orders to Completed; per order the lowest valid command applies."""
    judged = judge_kind(t, "complete")
    return (judged.filter("accepted")
            .select("order_id", F.lit(COMPLETED).alias("order_status"),
                    F.col("total_quantity0").alias("total_fulfilled"),
                    F.col("actor_mobile").alias("processed_by"), F.col("seq").alias("completed_seq")))


def toggle_invoice_status_from(t: Tables) -> DataFrame:
    """Per order with valid flips by contributors: the number of flips and the final flag."""
    judged = judge_kind(t, "invoice")
    return (judged.filter("accepted").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("flips"),
                 F.max_by("new_invoice", "seq").alias("invoice_status")))


def add_order_notes_from(t: Tables) -> DataFrame:
    """Timeline entries for note commands on existing orders by known users."""
    judged = judge_kind(t, "note")
    return judged.filter("accepted").select(
        "seq", "order_id", F.lit("Note Added").alias("action_type"), F.lit("Note Added").alias("message"),
        F.col("notes").alias("note"), F.col("actor_mobile").alias("action_by_mobile"),
        F.col("actor_name").alias("action_by_name"), F.col("ts").alias("created_at"),
        F.coalesce(F.size("image_names"), F.lit(0)).cast("int").alias("image_count"))


def attachment_links(notes: DataFrame) -> DataFrame:
    """Stored paths of images uploaded with accepted notes: uploads/timeline/<id>.<extension>.

    The id is a hash of (seq, position), so it is distinct per image and the
    same on every run. The extension is the text after the last dot, or the
    whole name when it has none.
    """
    images = notes.select("seq", F.posexplode("image_names").alias("pos", "image_name"))
    identifier = F.substring(F.sha2(F.concat_ws(":", F.col("seq").cast("string"),
                                                F.col("pos").cast("string")), 256), 1, 32)
    extension = F.substring_index(F.col("image_name"), ".", -1)
    return images.select("seq", (F.col("pos") + 1).cast("int").alias("position"), "image_name",
                         extension.alias("extension"),
                         F.concat(F.lit("uploads/timeline/"), identifier, F.lit("."), extension).alias("image_url"))


def ingest_attachments_from(t: Tables) -> DataFrame:
    judged = judge_kind(t, "note")
    return attachment_links(judged.filter("accepted"))


def notification_outbox(t: Tables, created: DataFrame, devices: DataFrame) -> DataFrame:
    """Push messages for new orders to devices of warehouse managers serving the customer's godown."""
    managers = (t.users.filter(F.col("user_type") == WAREHOUSE_MANAGER).select("mobile_number")
                .join(t.user_godowns.select("mobile_number", "godown_id").distinct(), "mobile_number"))
    orders = created.select("seq", "order_id", "order_number", "customer_id").join(
        t.customers.select("customer_id", "godown_id"), "customer_id")
    return (orders.join(managers, "godown_id").join(devices.select("mobile_number", "device_token"),
                                                    "mobile_number")
            .select("seq", "order_number", "mobile_number", "device_token",
                    F.lit("New Order").alias("title"),
                    F.format_string("New order placed for customer %s and the Order number is %s",
                                    F.col("customer_id").cast("string"), F.col("order_number")).alias("body"),
                    F.lit("Order Created").alias("kind"), F.col("order_id").cast("string").alias("order_ref")))


def order_notification_outbox_from(t: Tables) -> DataFrame:
    from depotflow.operators.audit import device_registry_from
    return notification_outbox(t, order_intake_from(t), device_registry_from(t))


# Entry points over stored tables.

def order_command_intake(spark: SparkSession, location: str) -> DataFrame:
    return order_command_intake_from(load_tables(spark, location))


def order_command_outcomes(spark: SparkSession, location: str) -> DataFrame:
    return order_command_outcomes_from(load_tables(spark, location))


def order_command_replay(spark: SparkSession, location: str) -> DataFrame:
    return order_command_replay_from(load_tables(spark, location))


def order_items_replay(spark: SparkSession, location: str) -> DataFrame:
    return order_items_replay_from(load_tables(spark, location))


def order_intake(spark: SparkSession, location: str) -> DataFrame:
    return order_intake_from(load_tables(spark, location))


def price_order_lines(spark: SparkSession, location: str) -> DataFrame:
    return price_order_lines_from(load_tables(spark, location))


def derive_timeline_events(spark: SparkSession, location: str) -> DataFrame:
    return derive_timeline_events_from(load_tables(spark, location))


def fulfillment_records(spark: SparkSession, location: str) -> DataFrame:
    return fulfillment_records_from(load_tables(spark, location))


def fulfillment_history(spark: SparkSession, location: str) -> DataFrame:
    return fulfillment_history_from(load_tables(spark, location))


def decide_orders(spark: SparkSession, location: str) -> DataFrame:
    return decide_orders_from(load_tables(spark, location))


def apply_partial_fulfillment(spark: SparkSession, location: str) -> DataFrame:
    return apply_partial_fulfillment_from(load_tables(spark, location))


def complete_orders(spark: SparkSession, location: str) -> DataFrame:
    return complete_orders_from(load_tables(spark, location))


def toggle_invoice_status(spark: SparkSession, location: str) -> DataFrame:
    return toggle_invoice_status_from(load_tables(spark, location))


def add_order_notes(spark: SparkSession, location: str) -> DataFrame:
    return add_order_notes_from(load_tables(spark, location))


def ingest_attachments(spark: SparkSession, location: str) -> DataFrame:
    return ingest_attachments_from(load_tables(spark, location))


def order_notification_outbox(spark: SparkSession, location: str) -> DataFrame:
    return order_notification_outbox_from(load_tables(spark, location))
