"""Running totals and gapless numbering that hold up under hot keys.

A window partitioned by a key puts all of that key's rows in one task, and a
window with no key puts the whole table in one task. These helpers split the
ordering column into fixed ranges ("chunks"): rows are summed within
(key, chunk), chunk totals are summed in order per key over a much smaller
table, and each row adds the totals of the chunks before its own. Results are
exact; no task ever holds more than one chunk of one key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.session import materialize

DEFAULT_CHUNK = 1 << 20


def running_totals(df: DataFrame, keys: list[str], order_col: str, values: dict[str, Column],
                   chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add one column per entry of ``values``: its inclusive running sum per ``keys`` in ``order_col`` order.

    ``order_col`` must be an integer, unique within each key.
    """
    names = list(values)
    staged = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)).cast("bigint"))
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", value)
    within = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    for name in names:
        staged = staged.withColumn(f"_w_{name}", F.sum(f"_v_{name}").over(within))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.groupBy(*keys, "_chunk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    for name in names:
        offsets = offsets.withColumn(f"_o_{name}", F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)))
    offsets = offsets.select(*keys, "_chunk", *[f"_o_{n}" for n in names])
    result = staged.join(offsets, [*keys, "_chunk"])
    for name in names:
        result = result.withColumn(name, F.col(f"_w_{name}") + F.col(f"_o_{name}"))
    return result.drop("_chunk", *[f"_{p}_{n}" for n in names for p in ("v", "w", "o")])


def running_total(df: DataFrame, keys: list[str], order_col: str, value: Column, out: str,
                  chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` per ``keys`` in ``order_col`` order."""
    return running_totals(df, keys, order_col, {out: value}, chunk)


def gapless_rank(df: DataFrame, order_col: str, out: str, keys: list[str] | None = None,
                 chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... in ``order_col`` order (per ``keys`` if given), without gaps."""
    return running_total(df, keys or [], order_col, F.lit(1).cast("bigint"), out, chunk)


def rank_by_range(df: DataFrame, order_by: list[str], out: str, keys: list[str] | None = None,
                  total: str | None = None) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... in the order of ``order_by`` (per ``keys`` if given), without gaps.

    The columns may be of any type and as sparse as they like: rows are sorted
    into ranges of equal size, wherever their values lie, and each row adds the
    rows in the ranges before its own. ``total`` names a further column for the
    number of rows per ``keys``. NULLs come first. Every row passes through one
    written table, so ``df`` should be narrow and cheap to compute twice (the
    ranges are found from a sample).
    """
    keys = keys or []
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(*keys, *order_by)
    # The id counts the rows of a partition in its lower 33 bits; the partition stands above them.
    placed = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()), "ranked_rows")
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    ranges = placed.groupBy(*keys, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    before = F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranges.select(*[F.col(key).alias(f"_k{at}") for at, key in enumerate(keys)], F.col("_range").alias("_of"),
                            (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_offset"),
                            F.sum("_n").over(group).alias("_total"))
    same = F.col("_range") == F.col("_of")
    for at, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_k{at}"))
    added = {out: F.col("_place") + F.col("_offset")} | ({total: F.col("_total")} if total else {})
    return placed.join(offsets, same).select(*df.columns, *[value.alias(name) for name, value in added.items()])


def next_in_order(df: DataFrame, keys: list[str], time_col: str, tie_col: str, value_col: str, out: str,
                  chunk_seconds: int = 86_400) -> DataFrame:
    """Add ``out``: ``value_col`` of the next row per ``keys`` in (``time_col``, ``tie_col``) order."""
    return _neighbour(df, keys, time_col, tie_col, value_col, out, chunk_seconds, F.lead, F.min_by)


def previous_in_order(df: DataFrame, keys: list[str], time_col: str, tie_col: str, value_col: str, out: str,
                      chunk_seconds: int = 86_400) -> DataFrame:
    """Add ``out``: ``value_col`` of the row before per ``keys`` in (``time_col``, ``tie_col``) order."""
    return _neighbour(df, keys, time_col, tie_col, value_col, out, chunk_seconds, F.lag, F.max_by)


def _neighbour(df: DataFrame, keys: list[str], time_col: str, tie_col: str, value_col: str, out: str,
               chunk_seconds: int, shift: Callable, nearest: Callable) -> DataFrame:
    """The same two-level split as ``running_total``.

    ``shift`` runs within (key, time range). The row at a range's edge takes
    the ``nearest`` value of the key's adjoining non-empty range, found over a
    table of one row per range.
    """
    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    staged = df.withColumn("_chunk", F.floor(micros / F.lit(chunk_seconds * 1_000_000)).cast("bigint"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(time_col, tie_col)
    staged = staged.withColumn("_inside", shift(value_col).over(within))
    edges = (staged.groupBy(*keys, "_chunk")
             .agg(nearest(F.col(value_col), F.struct(time_col, tie_col)).alias("_edge")))
    edges = edges.withColumn("_outside", shift("_edge").over(Window.partitionBy(*keys).orderBy("_chunk"))).drop("_edge")
    return (staged.join(edges, [*keys, "_chunk"])
            .withColumn(out, F.coalesce(F.col("_inside"), F.col("_outside")))
            .drop("_chunk", "_inside", "_outside"))


def exact_median(df: DataFrame, keys: list[str], value_col: str, out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``keys`` and ``out``, the exact median of the integer ``value_col`` per ``keys``; NULL values don't count.

    Equal values are counted first, and running counts find the two middle
    ones, so no task holds all values of a large group.
    """
    counted = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n"))
    totals = counted.groupBy(*keys).agg(F.sum("_n").alias("_all"))
    ranked = running_total(counted, keys, value_col, F.col("_n"), "_upto", chunk).join(totals, keys)
    holds = lambda place: ((F.col("_upto") >= place) & (F.col("_upto") - F.col("_n") < place)).cast("int")
    middles = holds(F.floor((F.col("_all") + 1) / 2)) + holds(F.floor((F.col("_all") + 2) / 2))
    return ranked.groupBy(*keys).agg((F.sum(F.col(value_col) * middles) / 2).alias(out))
