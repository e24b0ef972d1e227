"""References between the domain tables, and the rows whose reference points to nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.session import materialize, scratch_root
from depotflow.sources.tables import Tables, load_tables

#: Child table and column, then parent table and key. A key in master_lists names the list that holds it.
REFERENCES = (
    ("customers", "sales_agent_mobile", "users", "mobile_number"),
    ("customer_sales_agents", "sales_agent_mobile", "users", "mobile_number"),
    ("user_godowns", "mobile_number", "users", "mobile_number"),
    ("order_headers", "sales_agent_mobile", "users", "mobile_number"),
    ("order_headers", "processed_by", "users", "mobile_number"),
    ("order_timeline", "action_by_mobile", "users", "mobile_number"),
    ("customers", "godown_id", "godowns", "godown_id"),
    ("user_godowns", "godown_id", "godowns", "godown_id"),
    ("stock_movement", "godown_id", "godowns", "godown_id"),
    ("customer_sales_agents", "customer_id", "customers", "customer_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_timeline", "order_id", "order_headers", "order_id"),
    ("order_items", "product_code", "products", "product_code"),
    ("stock_movement", "product_code", "products", "product_code"),
    ("customers", "region_id", "master_lists", "region.region_id"),
    ("products", "product_category", "master_lists", "category.entry_id"),
)
CHILDREN = tuple(dict.fromkeys(reference[0] for reference in REFERENCES))


def parent_keys(t: Tables) -> DataFrame:
    """Every value that a reference may take, as text, by the ``parent`` and ``key`` it points to."""

    def values(parent: str, key: str) -> DataFrame:
        list_name, _, column = key.rpartition(".")
        entries = t.get(parent).filter(F.col("list_name") == list_name) if list_name else t.get(parent)
        return entries.select(F.lit(parent).alias("parent"), F.lit(key).alias("key"), F.col(column).cast("string").alias("value")).distinct()

    return reduce(DataFrame.unionByName, (values(*target) for target in dict.fromkeys(reference[2:] for reference in REFERENCES)))


def referring_values(t: Tables, child: str, *more: Column) -> DataFrame:
    """One row per row of ``child`` and reference: ``reference`` (its number), ``parent``, ``key`` and ``value``, all from one scan."""
    references = [F.struct(F.lit(at).alias("reference"), F.lit(parent).alias("parent"), F.lit(key).alias("key"),
                           F.col(column).cast("string").alias("value"))
                  for at, (table, column, parent, key) in enumerate(REFERENCES) if table == child]
    return t.get(child).select(*more, F.inline(F.array(*references)))


def checked_values(t: Tables) -> DataFrame:
    """How often each reference has each value, and whether that value is ``known``.

    Values are counted before the join, so a frequent one arrives there as one row.
    """
    counted = [referring_values(t, child).groupBy("reference", "parent", "key", "value").agg(F.count(F.lit(1)).alias("n")) for child in CHILDREN]
    known = parent_keys(t).withColumn("known", F.lit(True))
    return reduce(DataFrame.unionByName, counted).join(known, ["parent", "key", "value"], "left").select("reference", "value", "n", "known")


def integrity_report(values: DataFrame) -> DataFrame:
    """Per reference: rows, rows without a value, rows that point to nothing and their distinct values."""
    names = values.sparkSession.createDataFrame([(at, *reference[:3]) for at, reference in enumerate(REFERENCES)],
                                                "reference int, child_table string, child_column string, parent_table string")
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")
    unknown = F.col("value").isNotNull() & F.col("known").isNull()
    counts = names.join(values, "reference", "left").groupBy(*names.columns).agg(
        total(F.col("n")).alias("row_count"), total(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        total(F.when(unknown, F.col("n"))).alias("unknown_rows"), F.count_if(unknown).alias("unknown_values"))
    return counts.orderBy("reference").drop("reference")


def dangling_rows(t: Tables, values: DataFrame) -> DataFrame:
    """Every row that points to nothing, as JSON, with its reference and value."""
    unknown = values.filter("value IS NOT NULL AND known IS NULL").select("reference", "value")

    def found(child: str) -> DataFrame:
        column = F.element_at(F.array(*[F.lit(reference[1]) for reference in REFERENCES]), F.col("reference") + 1)
        rows = referring_values(t, child, F.struct("*").alias("row")).join(unknown, ["reference", "value"], "left_semi")
        return rows.select(F.lit(child).alias("child_table"), column.alias("child_column"), "value", F.to_json("row").alias("row"))

    return reduce(DataFrame.unionByName, map(found, CHILDREN))


def reference_integrity_job(spark: SparkSession, location: str, output: str) -> DataFrame:
    """Write the rows that point to nothing to the new folder ``output``, one subfolder per reference; return the report."""
    t = load_tables(spark, location)
    values = materialize(checked_values(t), "checked_values")
    dangling_rows(t, values).write.mode("errorifexists").partitionBy("child_table", "child_column").parquet(output)
    return integrity_report(values)


def reference_integrity_report(spark: SparkSession, location: str) -> DataFrame:
    return reference_integrity_job(spark, location, scratch_root(spark, "dangling_rows"))
