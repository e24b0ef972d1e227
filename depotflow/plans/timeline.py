"""Publishing of the order timeline with the entries and images that commands add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators import lifecycle
from depotflow.session import scratch_root
from depotflow.sources.snapshots import read_current, write_snapshot
from depotflow.sources.tables import Tables, load_tables

FILE_HOST = "https://files.example.test/"
ENTRY_COLUMNS = ("order_id", "order_number", "action_type", "message", "note", "action_by_mobile", "action_by_name", "created_at")


def stored_entries(t: Tables) -> DataFrame:
    """The stored timeline in the published form. Its entries have no images."""
    numbers = t.order_headers.select("order_id", "order_number")
    return t.order_timeline.join(numbers, "order_id", "left").select(
        F.lit("stored").alias("source"), F.col("timeline_id").alias("source_id"), "timeline_id", *ENTRY_COLUMNS,
        F.lit(0).alias("image_count"), F.array().cast("array<string>").alias("image_urls"))


def command_entries(t: Tables) -> DataFrame:
    """One entry per accepted command, by source_id (the command's seq), with a note's image addresses in order."""
    state = lifecycle.OrderState.stored(t)
    judged = lifecycle.judge_commands(t, t.order_commands, state)
    created = lifecycle.new_orders(judged, lifecycle.order_counts(state.orders))
    numbers = t.order_headers.select("order_id", "order_number").unionByName(created.select("order_id", "order_number"))
    links = lifecycle.attachment_links(judged.filter(F.col("accepted") & (F.col("kind") == "note")))
    images = links.groupBy("seq").agg(F.array_sort(F.collect_list(F.struct("position", "image_url"))).alias("images"))
    urls = F.transform("images", lambda image: F.concat(F.lit(FILE_HOST), image["image_url"]))
    return (lifecycle.timeline_events(judged, created).join(numbers, "order_id", "left").join(images, "seq", "left")
            .withColumn("image_urls", F.coalesce(urls, F.array().cast("array<string>")))
            .select(F.lit("command").alias("source"), F.col("seq").alias("source_id"), *ENTRY_COLUMNS,
                    F.size("image_urls").alias("image_count"), "image_urls"))


def order_timeline_publish(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Publish the stored timeline with the commands' entries under ``root`` and return all of it.

    Entries of commands that an earlier run published stay as they were then.
    Their ids are below zero and follow from the command's seq, so that they
    never meet an id that is stored later on.
    """
    root = root or scratch_root(spark, "timeline")
    t = load_tables(spark, location)
    entries = command_entries(t).withColumn("timeline_id", -1 - F.col("source_id"))
    earlier = read_current(spark, root, "order_timeline")
    if earlier is not None:
        earlier = earlier.filter("source = 'command'")
        entries = earlier.unionByName(entries.join(earlier.select("source_id"), "source_id", "left_anti"))
    write_snapshot(stored_entries(t).unionByName(entries), root, "order_timeline")
    return read_current(spark, root, "order_timeline")
