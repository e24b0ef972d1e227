"""A Merkle manifest: one digest that stands for a dataset, and for each record the proof that it belongs.

Records are hashed to leaves. Within a group, every eight consecutive nodes
are hashed to their parent until one is left, the group's root; the groups'
roots are joined to the dataset's root in the same way. A record's proof is
the digests beside it on the way up: hashing them together with the record's
own leaf gives the dataset's root, and no other record does.

The tree is built level by level. Aggregates spread each parent's children
over one column per slot; hashing these columns gives the parent, and leaving
out a child's own slot gives its siblings. Proofs then come down from the top,
so that a parent's part is made once for all its children.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.prefix import rank_by_range
from depotflow.session import materialize

FANOUT = 8
#: What stands beside a node, from left to right, once for each level up to the root.
PATH = "array<struct<before:string,after:string>>"


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a record's fields, each with its length, so that no two records read the same."""
    values = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    sized = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*sized), 256)


def prove(records: DataFrame, group: str, order_by: list[str], digest: str, fanout: int = FANOUT) -> DataFrame:
    """The records with ``subroot``, ``root`` and ``path``, the siblings that ``folded_root`` and ``proof_digest`` take.

    ``records`` should be narrow: their ids, digests and what else is wanted,
    not their texts. Within a group they stand in the order of ``order_by``,
    and those with equal values in the order of their digests. A null group
    counts as a group and comes first. Repeated records are leaves of their
    own. An empty table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    order = {f"order{at}": F.col(name) for at, name in enumerate(order_by)}
    leaves = materialize(records.select(F.struct("*").alias("record"), named.alias("tree"), F.col(digest).alias("digest"),
                                        *[value.alias(name) for name, value in order.items()]), "merkle_leaves")
    leaves = _numbered(leaves, [*order, "digest"])
    levels, subroots = _climb(leaves, fanout)

    upper = _numbered(subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"), "level"), ["group"])
    upper_levels, root = _climb(upper, fanout)
    root = root.select("tree", "level", F.array().cast(PATH).alias("path"), F.struct(F.col("digest").alias("root")).alias("top"))
    tops = _descend(upper, upper_levels, root, fanout).select(
        F.col("group").alias("tree"), "level", "path", F.struct(F.col("digest").alias("subroot"), "top.root").alias("top"))
    return _descend(leaves, levels, materialize(tops, "merkle_tops"), fanout).select("record.*", "top.subroot", "top.root", "path")


def folded_root(digest: str | Column, path: str | Column = "path") -> Column:
    """The root that a record's digest leads to along ``path``; the dataset's own root only if the record is unchanged."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, digest, lambda found, beside: F.sha2(F.concat(beside["before"], found, beside["after"]), 256))


def proof_digest(path: str | Column = "path") -> Column:
    """SHA-256 of all siblings along ``path``, from the leaves up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def _numbered(nodes: DataFrame, order_by: list[str]) -> DataFrame:
    """Nodes with their ``place`` in the tree, from 0, and the tree's ``size``."""
    return rank_by_range(nodes, order_by, "place", ["tree"], total="size").withColumn("place", F.col("place") - 1)


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Each level's children, spread over slots by parent, and the last node of every tree with its level."""
    size = nodes.agg(F.max("size")).first()[0] or 0
    levels, tops = [], []
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest"))
        if size <= 1:
            return levels, reduce(DataFrame.unionByName, tops)
        slots = [F.max(F.when(F.col("place") % fanout == slot, F.col("digest"))).alias(f"slot{slot}") for slot in range(fanout)]
        parents = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / fanout).alias("parent"),
                                                  F.ceil(F.col("size") / fanout).alias("size")).agg(*slots)
        levels.append(materialize(parents, "merkle_level"))
        digest = F.sha2(F.concat_ws("", *[f"slot{slot}" for slot in range(fanout)]), 256)
        nodes = levels[-1].select("tree", F.col("parent").alias("place"), "size", digest.alias("digest"))
        size = -(-size // fanout)


def _siblings(slot: str, fanout: int) -> Column:
    """The digests of a parent's children without the one in ``slot``."""
    side = lambda taken: F.concat_ws("", *[F.when(taken(F.col(slot), other), F.col(f"slot{other}")) for other in range(fanout)])
    return F.struct(side(lambda own, other: own > other).alias("before"), side(lambda own, other: own < other).alias("after"))


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with the ``path`` to the root and the ``top`` of their tree, handed down from parent to child."""
    at_level = lambda level: tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("parent"), "path", "top")
    above = at_level(len(levels))
    slots = [f"slot{slot}" for slot in range(fanout)]
    for level in reversed(range(1, len(levels))):
        children = levels[level].join(above, ["tree", "parent"]).select(
            "tree", "parent", "path", "top", *slots, F.posexplode(F.array(*slots)).alias("slot", "digest")).where("digest is not null")
        above = children.select("tree", (F.col("parent") * fanout + F.col("slot")).alias("parent"),
                                F.concat(F.array(_siblings("slot", fanout)), "path").alias("path"), "top").unionByName(at_level(level))
    if not levels:
        return leaves.join(above.drop("parent"), "tree")
    # A tree of one leaf has no parents: its leaf is the top.
    alone = at_level(0).select("*", *[F.lit(None).cast("string").alias(slot) for slot in slots])
    parents = levels[0].join(above, ["tree", "parent"]).select(*alone.columns).unionByName(alone)
    placed = leaves.withColumn("parent", F.floor(F.col("place") / fanout)).withColumn("slot", F.col("place") % fanout)
    path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(_siblings("slot", fanout)), "path"))
    return placed.join(parents, ["tree", "parent"]).withColumn("path", path)
