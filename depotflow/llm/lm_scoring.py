"""Text scoring with a hierarchical Pitman-Yor language model.

Every word has a restaurant with the words that follow it. The parent of these
is one restaurant for all words, whose own parent spells them: a hierarchy of
restaurants with bytes as dishes. So a word that no training text holds has the
probability of its own spelling. A spelling context is the class of the last
byte with a hash of the two before it, within the word; its parent is the class
alone, whose parent is the restaurant without context, and below all lies the
uniform distribution.

Spark counts all words and symbols of the training texts. The number of
spelling contexts is fixed, so that part of the model has the same bounded size
for any corpus; it is sampled on the driver and broadcast. Words and pairs of
words are unbounded; they stay in tables, are seated in parallel, and are
joined to the texts. A pair with a single customer always has one table, so such
pairs, most of all, are not stored: what the counts of the words leave over
stands for them. Tasks hold the values of the most frequent words and pairs, so
only the rest of a text's pairs need a join. A Gibbs sweep seats the customers of each dish anew, given
the tables of all other dishes and the parent's probabilities; tables are the
parent's customers. The results are averaged over the sweeps after the first
ones.

Beside the model's score stands that of a unigram model over words.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.hashing import mixed, word_bounds, word_hashes
from depotflow.session import materialize, scratch_root

SYMBOLS = 256
CLASSES = 128
HASH_BITS = 9
CONTEXTS = CLASSES << HASH_BITS
SPACE, END = b" ", b"\n"
DISCOUNT, STRENGTH = 0.5, 1.0
SWEEPS, FIRST_SWEEPS = 12, 4
WORD_SWEEPS, FIRST_WORD_SWEEPS = 3, 1
#: Bytes that are counted at a time.
COUNTED_BYTES = 1 << 24
#: Bytes of texts that are hashed together.
GROUP_BYTES = 1 << 18
#: The most frequent words and pairs of words, whose values every task holds.
FREQUENT_WORDS, FREQUENT_PAIRS = 1 << 20, 1 << 20
#: The bitmap of the other pairs has 2 to this power bits.
PAIR_BITS = 27
#: The sign bit, set in the codes of words that are not frequent.
NEGATIVE = np.int64(-2**63)
#: The least probability of a word's spelling.
SMALLEST = 1e-300
#: Stands for the end of a text among the word hashes, and before its first word.
END_WORD = 0


def _normal(text: str) -> bytes:
    """Lower-cased words, each with a space behind it, and an end mark."""
    return SPACE.join([*text.encode("utf-8", "surrogatepass").lower().split(), END])


def context_cells(data: bytes) -> np.ndarray:
    """For each symbol of normalised texts, context * 256 + symbol. Contexts don't reach into the word or text before."""
    codes = np.frombuffer(SPACE * 3 + data, np.uint8).astype(np.uint32)
    before = np.where(codes == END[0], np.uint32(32), codes)
    last = before[2:-1]
    second = np.where(last == 32, np.uint32(32), before[1:-2])
    third = np.where(second == 32, np.uint32(32), before[:-3])
    behind = ((second * np.uint32(0x9E3779B1) + third * np.uint32(0x85EBCA77)) >> np.uint32(7)) & np.uint32((1 << HASH_BITS) - 1)
    return (((last % CLASSES) << HASH_BITS | behind) << 8 | codes[3:]).astype(np.int64)


def groups(texts: list[str]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Normalised texts in groups of some ``GROUP_BYTES``: their bytes, and where each text ends."""
    parts, size = [], 0
    for text in texts:
        parts.append(_normal(text))
        size += len(parts[-1])
        if size > GROUP_BYTES:
            yield b"".join(parts), np.cumsum([len(part) for part in parts])
            parts, size = [], 0
    if parts:
        yield b"".join(parts), np.cumsum([len(part) for part in parts])


def word_ids(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a group of texts, the hash of each word and of the ends, where each starts, and how many each text has."""
    codes = np.frombuffer(data, np.uint8)
    starts, stops = word_bounds(codes)
    before = np.searchsorted(starts, ends)
    words = np.insert(word_hashes(codes, starts, stops).view(np.int64), before, END_WORD)
    return words, np.insert(starts, before, ends - 1), np.diff(before, prepend=0) + 1


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``values``, and where in it each distinct value begins."""
    order = np.argsort(values)
    ranked = values[order]
    return order, np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))


def symbol_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The cells that occur in ``texts`` (text) and their counts; at most ``CONTEXTS * SYMBOLS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
            counts = np.bincount(np.concatenate(parts), minlength=1)
            cells = np.flatnonzero(counts)
            return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "count"])

        parts, size = [], 0
        for batch in batches:
            for data, _ in groups(batch["text"].to_pylist()):
                parts.append(context_cells(data))
                size += len(parts[-1])
                if size > COUNTED_BYTES:
                    yield counted(parts)
                    parts, size = [], 0
        if parts:
            yield counted(parts)

    table = texts.mapInArrow(count, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).sort("cell").toArrow()
    return table["cell"].to_numpy(), table["count"].to_numpy()


def seat(customers: np.ndarray, tables_elsewhere: np.ndarray, parent: np.ndarray, random: np.random.Generator,
         discount: float = DISCOUNT) -> np.ndarray:
    """Draw how many tables the customers of each dish take.

    A customer opens a table with the restaurant's chance for it. Customers sit
    down in growing blocks, so a dish with a billion of them takes some ninety steps.
    """
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    while len(waiting := np.flatnonzero(seated < customers)):
        block = np.minimum(customers[waiting] - seated[waiting], np.maximum(seated[waiting] // 4, 1))
        new = (STRENGTH + discount * (tables_elsewhere[waiting] + tables[waiting])) * parent[waiting]
        old = seated[waiting] - discount * tables[waiting]
        tables[waiting] += random.binomial(block, new / (new + old))
        seated[waiting] += block
    return tables


class Restaurants:
    """The restaurants of one level; ``place`` is context * 256 + dish of each occupied dish."""

    def __init__(self, contexts: int, place: np.ndarray) -> None:
        self.contexts, self.place, self.context = contexts, place, place // SYMBOLS
        self.tables = np.ones(len(place), np.int64)

    def sample(self, customers: np.ndarray, parent: np.ndarray, random: np.random.Generator) -> None:
        """Seat the customers anew. ``parent`` has the parent's probability of each occupied dish."""
        self.customers = customers
        total = np.bincount(self.context, self.tables, self.contexts)
        self.tables = seat(customers, total[self.context] - self.tables, parent, random)

    def probabilities(self, parent: np.ndarray) -> np.ndarray:
        """Predictive probabilities by context and dish; ``parent`` has the parent's, a row for each context."""
        total = STRENGTH + np.bincount(self.context, self.customers, self.contexts)
        spare = STRENGTH + DISCOUNT * np.bincount(self.context, self.tables, self.contexts)
        found = (parent * (spare / total)[:, None]).astype(np.float32)
        found.reshape(-1)[self.place] += ((self.customers - DISCOUNT * self.tables) / total[self.context]).astype(np.float32)
        return found


def sample_model(cells: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """log10 of the averaged probability of each cell."""
    random = np.random.default_rng(seed)
    in_class = (cells // SYMBOLS >> HASH_BITS) * SYMBOLS + cells % SYMBOLS
    classes, to_class = np.unique(in_class, return_inverse=True)
    dishes, to_dish = np.unique(classes % SYMBOLS, return_inverse=True)
    leaf, middle, root = Restaurants(CONTEXTS, cells), Restaurants(CLASSES, classes), Restaurants(1, dishes)
    uniform = np.full((1, SYMBOLS), 1 / SYMBOLS, np.float32)
    class_probabilities = np.repeat(uniform, CLASSES, axis=0)
    average = np.zeros((CONTEXTS, SYMBOLS), np.float32)
    for sweep in range(SWEEPS):
        leaf.sample(counts, class_probabilities.reshape(-1)[in_class], random)
        root_probabilities = uniform if sweep == 0 else root.probabilities(uniform)
        middle.sample(np.bincount(to_class, leaf.tables, len(classes)).astype(np.int64), root_probabilities[0][classes % SYMBOLS], random)
        root.sample(np.bincount(to_dish, middle.tables, len(dishes)).astype(np.int64), uniform[0][dishes], random)
        class_probabilities = middle.probabilities(np.repeat(root.probabilities(uniform), CLASSES, axis=0))
        if sweep >= FIRST_SWEEPS:
            average += leaf.probabilities(np.repeat(class_probabilities, 1 << HASH_BITS, axis=0))
    average /= SWEEPS - FIRST_SWEEPS
    return np.log10(average, out=average).reshape(-1)


def word_counts(texts: DataFrame, model: Broadcast) -> DataFrame:
    """word (a hash), count and spelling (log10) over ``texts`` (held_out, text), with a row for the ends of texts.

    Held-out texts add none to the count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = []
                for data, ends in groups(batch["text"].to_pylist()):
                    words, starts, sizes = word_ids(data, ends)
                    found.append((words, np.add.reduceat(model.value[context_cells(data)].astype(np.float64), starts), sizes))
                words, spellings, sizes = map(np.concatenate, zip(*found))
                order, first = runs(words)
                counts = np.add.reduceat(learned_words(batch, sizes)[order], first, dtype=np.int64)
                words, spellings = words[order[first]], spellings[order[first]]
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts), pa.array(spellings)],
                                                 ["word", "count", "spelling"])

    return texts.select("held_out", "text").mapInArrow(count, "word long, count long, spelling double").groupBy("word").agg(
        F.sum("count").alias("count"), F.max("spelling").alias("spelling"))


def learned_words(batch: pa.RecordBatch, sizes: np.ndarray) -> np.ndarray:
    """For each word of a batch's texts, whether the model learns from it."""
    return np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool), sizes)


def in_turn(spark: SparkSession, purpose: str) -> Callable[[DataFrame], DataFrame]:
    """A function that materializes rows in two folders by turns, so that each call replaces what the one before last wrote."""
    folders = itertools.cycle([scratch_root(spark, purpose), scratch_root(spark, purpose)])
    return lambda rows: materialize(rows, compression="zstd", folder=next(folders), keep_shuffles=False)


def frequent(counts: DataFrame, most: int) -> Column:
    """Whether a row has one of the highest counts; that is so for at most ``most`` rows, and rows of equal count go together."""
    rows, least = 0, None
    for row in counts.groupBy("count").agg(F.count("*").alias("rows")).sort(F.desc("count")).collect():
        rows += row["rows"]
        if rows > most:
            break
        least = row["count"]
    return F.lit(False) if least is None else F.col("count") >= least


def coded(words: np.ndarray, known: pd.Index) -> np.ndarray:
    """The place of each word hash in ``known``; hashes that are not there become negative."""
    at = known.get_indexer(words)
    return np.where(at >= 0, at, words | NEGATIVE)


def coded_words(counts: DataFrame, known: Broadcast) -> DataFrame:
    """``counts`` with the code of each word in place of its hash."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(known.value)
        for batch in batches:
            yield batch.set_column(0, "word", pa.array(coded(batch["word"].to_numpy(), index)))

    return counts.mapInArrow(code, counts.schema)


def with_contexts(words: np.ndarray, known: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the words of whole texts, and of the word before each; an end stands before a text's first."""
    words = coded(words, known)
    return words, np.append(words[-1], words[:-1])


def word_pairs(texts: DataFrame, known: Broadcast) -> DataFrame:
    """context, word (codes) and count of the pairs in ``texts`` (held_out, text) that are found again.

    Held-out texts add none to the count. A pair that only one place of the
    training texts holds is left out: its one customer always has a table of
    its own. The counts of the words tell how many such pairs there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(known.value)
        for batch in batches:
            if batch.num_rows:
                words, _, sizes = map(np.concatenate, zip(*(word_ids(*group) for group in groups(batch["text"].to_pylist()))))
                words, contexts = with_contexts(words, index)
                order, first = runs(pair_hashes(contexts, words))
                learned = learned_words(batch, sizes)[order]
                counts = np.add.reduceat(learned, first, dtype=np.int64)
                tested = counts < np.diff(first, append=len(order))
                yield pa.RecordBatch.from_arrays([pa.array(one) for one in (contexts[order[first]], words[order[first]], counts, tested)],
                                                 ["context", "word", "count", "tested"])

    found = texts.select("held_out", "text").mapInArrow(count, "context long, word long, count long, tested boolean")
    return found.groupBy("context", "word").agg(F.sum("count").alias("count"), F.max("tested").alias("tested")).where(
        "count > 1 OR count = 1 AND tested").drop("tested")


def pair_hashes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash for each pair of codes."""
    return mixed(contexts.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words.view(np.uint64))


def usual_discount(once: int, twice: int) -> float:
    """The usual estimate of a discount, from the dishes that occur once and twice."""
    return min(0.95, (once + 1) / (once + 2 * twice + 2))


def seated(dishes: DataFrame, discount: float) -> DataFrame:
    """``dishes`` with new ``tables``, given customers, tables, parent (a probability) and all_tables of the restaurant."""
    at = dishes.columns.index("tables")

    def sit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                customers, tables, parent, total = (batch[name].to_numpy() for name in ("customers", "tables", "parent", "all_tables"))
                random = np.random.default_rng([abs(batch[0][0].as_py()), int(total.sum())])
                yield batch.set_column(at, "tables", pa.array(seat(customers, total - tables, parent, random, discount)))

    return dishes.mapInArrow(sit, dishes.schema)


def sample_words(words: DataFrame, pairs: DataFrame, store_words: Callable[[DataFrame], DataFrame],
                 store_pairs: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame, float]:
    """Seat the customers of words and pairs; the words, the pairs and the discount of the pairs.

    ``words`` has word, count and spelling (log10), ``pairs`` what ``word_pairs``
    returns. All that comes back is averaged over the sweeps that count: the
    words with ``spare``, the weight of the parent behind this word, and
    ``parent``, the parent's probability of it; the pairs with ``own``, the
    weight of their own customers. Spellings too long for a double count as the
    smallest one.
    """
    tokens, dishes = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    again, once, twice = pairs.agg(F.coalesce(F.sum("count"), F.lit(0)), *(F.count_if(F.col("count") == n) for n in (1, 2))).first()
    discount, word_discount = usual_discount(tokens - again + once, twice), None
    base = F.greatest(F.pow(F.lit(10.0), F.col("spelling")), F.lit(SMALLEST))
    words = words.select("word", "count", base.alias("base"), F.least("count", F.lit(1)).cast("long").alias("tables"),
                         F.lit(0.0).alias("spares"), F.lit(0.0).alias("parents"))
    pairs = pairs.select("context", "word", F.col("count").alias("customers"), F.lit(1).cast("long").alias("tables"),
                         F.lit(0).cast("long").alias("taken"))
    all_tables = dishes
    for sweep in range(WORD_SWEEPS + 1):
        counts = sweep > FIRST_WORD_SWEEPS
        # Each customer of a pair who shares a table is one table less behind the context and one customer less of the word.
        shared = F.col("customers") - F.col("tables")
        fewer = pairs.where(shared > 0).select(F.explode(F.array(
            F.struct(F.col("context").alias("word"), shared.alias("behind"), F.lit(0).cast("long").alias("before")),
            F.struct("word", F.lit(0).cast("long").alias("behind"), shared.alias("before")))).alias("one")).groupBy("one.word").agg(
            F.sum("one.behind").alias("behind"), F.sum("one.before").alias("before"))
        less = lambda name: F.col("count") - F.coalesce(name, F.lit(0))
        words = words.join(fewer, "word", "left").select(
            "word", "count", less("before").alias("customers"), "tables", F.col("base").alias("parent"), F.lit(all_tables).cast("long").alias("all_tables"),
            (STRENGTH + discount * less("behind")).alias("spare"), "spares", "parents")
        if word_discount is None:
            word_discount = usual_discount(*words.agg(*(F.count_if(F.col("customers") == n) for n in (1, 2))).first())
        words = store_words(seated(words, word_discount))
        all_tables, customers = words.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("tables", "customers"))).first()
        chance = (F.col("customers") - word_discount * F.col("tables") + (STRENGTH + word_discount * all_tables) * F.col("parent")) / (
            STRENGTH + customers)
        add = lambda name, value: (F.col(name) + value if counts else F.col(name)).alias(name)
        words = words.select("word", "count", F.col("parent").alias("base"), "tables", "spare", chance.alias("chance"),
                             add("spares", F.col("spare")), add("parents", chance))
        if counts:
            pairs = pairs.withColumn("taken", F.col("taken") + F.col("tables"))
        if sweep < WORD_SWEEPS:
            behind = words.select(F.col("word").alias("context"), F.round((F.col("spare") - STRENGTH) / discount).cast("long").alias("all_tables"))
            joined = pairs.join(behind, "context").join(words.select("word", F.col("chance").alias("parent")), "word")
            pairs = store_pairs(seated(joined, discount).select(*pairs.columns))
    sweeps = WORD_SWEEPS - FIRST_WORD_SWEEPS
    words = words.select("word", "count", (F.col("spares") / sweeps).alias("spare"), (F.col("parents") / sweeps).alias("parent"))
    own = F.col("customers") - discount / sweeps * F.col("taken")
    return words, pairs.select("context", "word", F.col("customers").alias("count"), own.alias("own")), discount


def pair_bits(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size, where the bit at ``bit_places`` is set for each of the ``pairs``."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(bit_places(batch["context"].to_numpy(), batch["word"].to_numpy()))], ["place"])

    part = 8 * 4096
    parts = pairs.select("context", "word").mapInArrow(places, "place long").groupBy(F.floor(F.col("place") / part).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % part).alias("bits")).toArrow()
    bits = np.zeros((1 << PAIR_BITS) // 8, np.uint8).reshape(-1, 4096)
    for at, found in zip(parts["part"].to_pylist(), parts["bits"]):
        bits[at] = np.frombuffer(found.as_buffer(), np.uint8)
    return bits.reshape(-1)


def bit_places(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (pair_hashes(contexts, words) >> np.uint64(64 - PAIR_BITS)).view(np.int64)


def score_texts(documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for every document.

    The models learn from documents where ``held_out`` is false. Both scores
    are log10 probabilities of the whole text with its end; a null text is
    empty. n_known counts tokens that occur in the training texts. Repeated
    rows are scored each. Without training texts every word is unknown.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), held_out.alias("held_out"), F.coalesce(text_column, F.lit("")).alias("text"))
    training = rows.where("NOT held_out").select("text")
    context = documents.sparkSession.sparkContext
    model = context.broadcast(sample_model(*symbol_counts(training)))
    store_words, store_pairs = (in_turn(documents.sparkSession, name) for name in ("words", "pairs"))
    counts = store_words(word_counts(rows, model))
    model.destroy()
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    known = context.broadcast(np.sort(counts.where(frequent(counts, FREQUENT_WORDS)).select("word").toArrow()["word"].to_numpy()))
    words, pairs, discount = sample_words(coded_words(counts, known), store_pairs(word_pairs(rows, known)), store_words, store_pairs)

    # The last row of each table stands for words and pairs that are not in it.
    top = words.where("word >= 0").toArrow().sort_by("word")
    of_words = context.broadcast(tuple(np.append(top[name].to_numpy(), last) for name, last in (("count", 0), ("spare", 1.0), ("parent", 1.0))))
    size = len(top) + 1
    common = F.expr("context >= 0 AND word >= 0")
    often = common & frequent(pairs, FREQUENT_PAIRS)
    held = pairs.where(often).select((F.col("context") * size + F.col("word")).alias("pair"), "own").toArrow()
    of_pairs = context.broadcast((held["pair"].to_numpy(), np.append(held["own"].to_numpy(), 0.0), pair_bits(pairs.where(common & ~often))))
    smoothed = np.log10(tokens + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (times, spare, parent), (held, weights, bits) = of_words.value, of_pairs.value
        gains, totals, index, held = np.log10(times + 1), np.log10(times + STRENGTH), pd.Index(known.value), pd.Index(held)
        for batch in batches:
            if not batch.num_rows:
                continue
            found, done = [], 0
            for data, ends in groups(batch["text"].to_pylist()):
                hashes, _, sizes = word_ids(data, ends)
                words, contexts = with_contexts(hashes, index)
                tested = np.repeat(batch["held_out"][done:done + len(ends)].to_numpy(zero_copy_only=False).astype(bool), sizes)
                done += len(ends)
                word, both = np.maximum(words, -1), (words >= 0) & (contexts >= 0)
                first, second = np.where(both, contexts, -1), np.where(both, words, -1)
                prior = spare[first] * parent[second]
                at = held.get_indexer(np.where(both, first * size + second, -1))
                own = np.where(at >= 0, weights[at], np.where(tested, 0.0, 1 - discount))
                place = bit_places(first, second)
                later = ~both | (at < 0) & (bits[place >> 3] >> (place & 7) & 1).astype(bool)
                chance = np.where(later, 0.0, np.log10(own + prior)) - np.where(both, totals[first], 0.0)
                by_text = lambda values: np.add.reduceat(values, np.cumsum(sizes) - sizes, dtype=np.result_type(values, np.int64))
                found.append((sizes, by_text(times[word] > 0), by_text(gains[word]) - smoothed * sizes, by_text(chance), by_text(later),
                              contexts[later], words[later], np.where(both, np.log10(prior), np.nan)[later].astype(np.float32)))
            *sums, left, contexts, words, priors = map(np.concatenate, zip(*found))
            starts = pa.array(np.append(0, np.cumsum(left)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], batch["text_key"], *map(pa.array, sums),
                 *(pa.ListArray.from_arrays(starts, pa.array(values)) for values in (contexts, words, priors))],
                ["doc_id", "held_out", "text_key", "n_tokens", "n_known", "base_score", "score", "contexts", "words", "priors"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = store_words(rows.withColumn("text_key", F.xxhash64("doc_id", "held_out", "text")).mapInArrow(
        score, f"doc_id {kind}, held_out boolean, text_key long, n_tokens long, n_known long, base_score double, score double, "
               "contexts array<long>, words array<long>, priors array<float>"))
    for values in (known, of_words, of_pairs):
        values.destroy()
    # The other pairs find their values by joins. Rows repeated whole share a text_key, so their sums are shared out again.
    others = scored.select("text_key", "held_out", F.explode(F.arrays_zip("contexts", "words", "priors")).alias("pair")).select(
        "text_key", "held_out", F.col("pair.contexts").alias("context"), F.col("pair.words").alias("word"), F.col("pair.priors").alias("prior"))
    own = F.coalesce("own", F.when(F.col("held_out"), 0.0).otherwise(1 - discount))
    with_own = lambda found, kept: found.join(pairs.where(kept).select("context", "word", "own"), ["context", "word"], "left")
    total = lambda name, value: F.sum(value).alias(name)
    again = with_own(others.where(common), common & ~often).groupBy("text_key").agg(
        total("known", F.lit(0.0)), total("gain", F.lit(0.0)), total("chance", F.log10(own + F.pow(F.lit(10.0), "prior"))))
    new = F.col("word") < 0
    behind = words.select(F.col("word").alias("context"), "spare", F.col("count").alias("customers"))
    rare = others.where(~common).drop("prior").join(words.select("word", "parent", "count"), "word").join(behind, "context").select(
        "text_key", "held_out", "context", "word", (F.col("spare") * F.col("parent")).alias("prior"), "customers", F.when(new, F.col("count")).alias("count"))
    rare = with_own(rare, ~common).groupBy("text_key").agg(
        total("known", F.when(F.col("count") > 0, 1.0).otherwise(0.0)), total("gain", F.coalesce(F.log10(F.col("count") + 1), F.lit(0.0))),
        total("chance", F.log10(own + F.col("prior")) - F.log10(F.col("customers") + STRENGTH)))
    sums = materialize(again, "sums", keep_shuffles=False).unionByName(materialize(rare, "sums", keep_shuffles=False)).groupBy("text_key").agg(
        *(total(name, F.col(name)) for name in ("known", "gain", "chance")))
    copies = scored.groupBy("text_key").agg(F.count("*").alias("copies"))
    more = copies.join(sums, "text_key").select("text_key", *((F.col(name) / F.col("copies")).alias(name) for name in ("known", "gain", "chance")))
    plus = lambda column, name: F.col(column) + F.coalesce(name, F.lit(0.0))
    return scored.drop("contexts", "words", "priors").join(more, "text_key", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), plus("base_score", "gain").alias("base_score"), plus("score", "chance").alias("score"))
