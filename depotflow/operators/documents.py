"""Printed order slips as text, and nested order documents exported as JSON.

The slip content is the data of the printed slip: a header block and a line
table closed by a TOTAL row. Rates and line totals are truncated to whole
numbers; the closing amount is rounded half to even and grouped by thousands.
Page layout, fonts and PDF rendering are not data work and are left to the
consumer of these documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.prefix import gapless_rank, rank_by_range
from depotflow.operators.orders import order_detail_from, order_header_from, order_lines_from
from depotflow.session import scratch_root
from depotflow.sources.tables import Tables, load_tables


def blank_to_null(column):
    return F.when(column == "", F.lit(None)).otherwise(column)


def order_slip_header_from(t: Tables) -> DataFrame:
    """Header fields of the printed slip for every order of the order header view."""
    godowns = t.godowns.select(F.col("godown_id").alias("g_id"), "godown_name")
    header = order_header_from(t)
    name = F.col("sales_agent_name")
    return (header.join(godowns, header.godown_id == godowns.g_id, "left")
            .select("order_id",
                    F.concat(F.lit("Order #"), F.col("order_number")).alias("title"),
                    F.concat(F.col("order_status"), F.lit(" / "), F.col("invoice_status")).alias("status_line"),
                    F.to_date("created_at").alias("order_date"),
                    F.col("business_name").alias("customer"),
                    "region_id",
                    F.coalesce(blank_to_null(F.col("godown_name")), blank_to_null(F.col("godown_id")),
                               F.lit("-")).alias("godown"),
                    F.when(name.isNull() | (name == ""), F.lit("-"))
                    .otherwise(F.substring(name, 1, 10)).alias("agent"),
                    F.col("sales_agent_mobile").alias("agent_mobile")))


def order_slip_lines_from(t: Tables) -> DataFrame:
    """The slip's line table per order, numbered by line id, closed by a TOTAL row (line 0)."""
    lines = gapless_rank(order_lines_from(t).join(t.order_headers, "order_id", "left_semi"), "order_item_id", "line_no", keys=["order_id"])
    numbered = lines.select(
        "order_id", F.col("line_no").cast("int").alias("line_no"),
        F.col("product_name").alias("product"),
        F.col("quantity").alias("qty"),
        F.col("fulfilled").alias("done"),
        F.col("price_per_unit").cast("bigint").cast("string").alias("rate"),
        F.col("total_price").cast("bigint").cast("string").alias("total"))
    totals = t.order_headers.select(
        "order_id", F.lit(0).alias("line_no"), F.lit("TOTAL").alias("product"),
        F.col("total_quantity").alias("qty"), F.col("total_fulfilled").alias("done"),
        F.lit("").alias("rate"),
        F.format_number(F.col("total_amount").cast("double"), 0).alias("total"))
    return numbered.unionByName(totals)


def slip_texts(t: Tables) -> DataFrame:
    """One rendered slip text per order of the order header view."""
    header = order_slip_header_from(t)
    row_text = F.concat_ws(" | ", F.col("product"), F.col("qty").cast("string"),
                           F.col("done").cast("string"), F.col("rate"), F.col("total"))
    # TOTAL (line 0) sorts after every line.
    rank = F.when(F.col("line_no") == 0, F.lit(2**31 - 1)).otherwise(F.col("line_no"))
    table = (order_slip_lines_from(t)
             .groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct(rank.alias("k"), row_text.alias("text"))))
                  .alias("rows")))
    head = F.concat_ws("\n",
                       F.col("title"),
                       F.concat(F.lit("Status / Invoice: "), F.col("status_line")),
                       F.concat(F.lit("Date: "), F.col("order_date").cast("string"),
                                F.lit("   Customer: "), F.coalesce(F.col("customer"), F.lit(""))),
                       F.concat(F.lit("Region: "), F.coalesce(F.col("region_id").cast("string"), F.lit("None")),
                                F.lit("   Godown: "), F.col("godown")),
                       F.concat(F.lit("Agent: "), F.col("agent"),
                                F.lit("   Mobile: "), F.coalesce(F.col("agent_mobile"), F.lit(""))),
                       F.lit("Product | Qty | Done | Rate | Total"))
    body = F.array_join(F.transform(F.col("rows"), lambda r: r["text"]), "\n")
    return (header.join(table, "order_id", "left")
            .select("order_id", F.concat_ws("\n", head, body).alias("slip_text")))


def order_slip_batch_from(t: Tables, requests: DataFrame) -> DataFrame:
    """The slips of orders that are printed together.

    ``requests`` holds ``request_id``, ``batch_id`` and ``order_id``, one row per
    slip asked for. A batch's slips are numbered in the order of the requests;
    orders asked for twice are printed twice, unknown ones not at all. Requests
    without a batch are printed together.
    """
    known = requests.select("batch_id", "request_id", "order_id").join(order_slip_header_from(t), "order_id", "left_semi")
    numbered = rank_by_range(known, ["request_id"], "position", keys=["batch_id"])
    return numbered.join(slip_texts(t), "order_id").select("batch_id", "position", "request_id", "order_id", "slip_text")


SLIP_END = "-" * 40


def write_slip_documents(slips: DataFrame, folder: str) -> None:
    """Write the slips as text under ``folder``, batch after batch and each in its order, a line of dashes after every slip.

    The files follow each other by name, and each holds as much as any other,
    whatever the size of a batch.
    """
    ordered = slips.repartitionByRange("batch_id", "position").sortWithinPartitions("batch_id", "position")
    ordered.select(F.concat_ws("\n", "slip_text", F.lit(SLIP_END)).alias("value")).write.mode("errorifexists").text(folder)


def export_order_documents_from(t: Tables, folder: str) -> DataFrame:
    """Write every order's nested detail as one JSON document per line under ``folder``.

    Returns the documents as written: ``order_id`` and the JSON text.
    """
    detail = order_detail_from(t)
    detail.write.mode("errorifexists").json(folder)
    written = t.spark.read.schema(detail.schema).json(folder)
    return written.select("order_id", F.to_json(F.struct(*written.columns)).alias("document"))


# Entry points over stored tables.

def order_slip_header(spark: SparkSession, location: str) -> DataFrame:
    return order_slip_header_from(load_tables(spark, location))


def order_slip_lines(spark: SparkSession, location: str) -> DataFrame:
    return order_slip_lines_from(load_tables(spark, location))


def export_order_documents(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    target = folder or scratch_root(spark, "order_documents")
    return export_order_documents_from(load_tables(spark, location), target)


def order_slip_batch(spark: SparkSession, location: str) -> DataFrame:
    """The slips that users asked to print."""
    t = load_tables(spark, location)
    return order_slip_batch_from(t, t.requests.filter(F.col("request_type") == "slip"))
