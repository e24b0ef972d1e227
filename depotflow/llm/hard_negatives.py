"""Hard negatives for contrastive training: other labels' rows that are close to an anchor, but not as close as its positives.

Vectors become integers, so that scores are exact and equal ones are ties.
Several candidates share one wide number: their components, made non-negative
by a bias, stand in separate bit fields, so that one multiplication by an
anchor's component serves them all, and the fields of the sum hold one inner
product each. The numbers are doubles, which hold whole numbers of up to 53
bits exactly and which numpy multiplies fastest.

Anchors and candidates meet in blocks of bounded size, spread over the
cluster. Each pair of blocks keeps only an anchor's best rows, which Spark then
merges. The work is that of comparing every anchor with every row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.session import materialize

#: Rows and anchors that meet in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 4_096
#: Anchors whose scores are held at once.
CHUNK = 256
#: Bits of the whole numbers that a double holds exactly.
WORD_BITS = 53
LARGEST = 2**63 - 1
POSITIVES, NEGATIVES = 5, 10
#: A negative's score is between these percentages of the positive's.
PERCENT = (30, 90)


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner product of each anchor with each row; both hold integers, one vector a line."""
    size, low_anchor, low_row = anchors.shape[1], int(anchors.min(initial=0)), int(rows.min(initial=0))
    wide = [int(anchors.max(initial=0)) - low_anchor, int(rows.max(initial=0)) - low_row]
    bits = max(size * wide[0] * wide[1], 1).bit_length()
    fields = WORD_BITS // bits
    if not fields:  # too large for a double: Python's own integers have no limit
        return np.clip(anchors.astype(object) @ rows.T.astype(object), -LARGEST, LARGEST).astype(np.int64)
    biased, places = rows - low_row, -(-len(rows) // fields)
    packed = np.zeros((places, size))
    for field in range(fields):
        part = biased[field * places:(field + 1) * places]
        packed[:len(part)] += np.ldexp(part.astype(float), bits * field)
    sums = ((anchors - low_anchor).astype(float) @ packed.T).astype(np.int64)
    unpacked = np.concatenate([(sums >> (bits * field)) & ((1 << bits) - 1) for field in range(fields)], axis=1)[:, :len(rows)]
    return unpacked + low_row * anchors.sum(1)[:, None] + low_anchor * biased.sum(1)[None, :]


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest allowed scores stand, the highest first; of equal ones the first."""
    places = np.flatnonzero(allowed)
    if len(places) > count:
        found = scores[places]
        least = np.partition(found, len(found) - count)[len(found) - count]
        places = places[found >= least]
    return places[np.argsort(-scores[places], kind="stable")][:count]


def _vectors(rows: pd.DataFrame, size: int) -> np.ndarray:
    """The rows' vectors one below the other, short ones filled up with zeros."""
    found = np.zeros((len(rows), size), np.int64)
    for at, vector in enumerate(rows["vector"]):
        found[at, :len(vector)] = vector
    return found


def _meetings(anchors: pd.DataFrame, rows: pd.DataFrame):
    """Each anchor with its scores against the rows, which come in the order of their ids."""
    rows = rows.sort_values("id", kind="stable")
    size = max((len(vector) for part in (anchors, rows) for vector in part["vector"]), default=0)
    vectors, ids, labels = _vectors(rows, size), rows["id"].to_numpy(), rows["label"].to_numpy()
    for first in range(0, len(anchors), CHUNK):
        part = anchors.iloc[first:first + CHUNK]
        for anchor, scores in zip(part.itertuples(), products(_vectors(part, size), vectors)):
            yield anchor, scores, ids, labels


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    found = []
    for anchor, scores, ids, labels in _meetings(anchors, rows):
        places = best(scores, (labels == anchor.label) & (ids != anchor.id), POSITIVES)
        found += [(anchor.id, ids[at], int(scores[at])) for at in places]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    found = []
    for anchor, scores, ids, labels in _meetings(anchors, rows):
        other = labels != anchor.label
        for positive in anchor.positives:
            score = int(positive["positive_score"])
            # Whole bounds: 30 * score <= 100 * s <= 90 * score
            least, most = -(-PERCENT[0] * score // 100), PERCENT[1] * score // 100
            places = best(scores, other & (scores >= least) & (scores <= most), NEGATIVES)
            found += [(anchor.id, positive["positive_id"], score, ids[at], int(scores[at])) for at in places]
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _first(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
    """The ``count`` highest scores per ``keys``, ties by the smaller id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, is_anchor: Column, row_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    An anchor's positives are its five best other rows of the same label. The
    negatives of both are the ten best rows of other labels whose score is
    between 30 and 90 percent of the positive's. A score is the inner product
    of the components as floor(256 x); higher ones come first, ties by the
    smaller id.

    Rows with a null id, label, vector or component take no part, nor do those
    with a component that isn't finite. Short vectors count as filled up with
    zeros. Of rows that share an id, the smallest in label and vector is taken.
    Scores beyond 64 bits count as the largest number. An empty table gives no
    rows.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    usable = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    usable = usable.select(F.col(row_id).alias("id"), F.struct(F.col(label).alias("label"), whole.alias("vector"), is_anchor.alias("anchor")).alias("row"))
    usable = materialize(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "embeddings")
    n_rows, n_anchors = usable.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    slices, blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_anchors // BLOCK_ANCHORS) or 1

    def meet(anchors: DataFrame, work, schema: str) -> DataFrame:
        """Run ``work`` on every block of anchors with every slice of rows."""
        # Both sides need keys of one type: equal numbers of different types hash to different partitions.
        dealt = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        left = anchors.select("*", dealt(blocks).alias("block"), every(slices).alias("slice"))
        right = usable.select("id", "label", "vector", dealt(slices).alias("slice"), every(blocks).alias("block"))
        return left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice")).applyInPandas(work, schema)

    anchors = usable.where("anchor").select("id", "label", "vector")
    positives = _first(meet(anchors, _positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive", POSITIVES)
    positives = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = materialize(anchors.join(positives, "id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    return _first(meet(anchors, _negatives, schema), ["anchor_id", "positive_id"], "negative", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
