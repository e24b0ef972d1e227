"""Finds licence notices in texts, whole or with words changed, by votes along diagonals.

Each pair of neighbouring words in a document is joined to the places where the
licence texts have it. Pairs that belong to one copy of a text all have the
same distance between their places in the document and in the text: they vote
for one diagonal. A word put in or left out moves the rest to a neighbouring
diagonal, so neighbours with enough votes are merged, and a notice counts if
they cover enough of the text's pairs. Phrases have to stand word for word.

Only matching pairs are ever shuffled, counted per diagonal before that, so
frequent words cost little and no task depends on how common a pair is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.licenses import NOTICES, PHRASES, TEXTS
from depotflow.llm.text import ascii_lower

#: What stands between words, once A-Z are in lower case: ASCII characters but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A diagonal needs this many votes to count for a text.
LEAST_VOTES = 4
#: Diagonals this many words apart or fewer belong to one copy.
SLACK = 12
#: The share of a text's word pairs that a copy needs.
COVERAGE = 0.7
#: Word pairs per column of a bit map.
BITS = 60


def word_pairs(text: Column) -> Column:
    """Each word with the one after it, in order; the last stands alone. Of a null or wordless text: none."""
    words = F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN), lambda word: word != "")
    return F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda word, after: F.concat_ws(" ", word, after))


def license_places(spark: SparkSession, phrases=PHRASES, notices=NOTICES, texts=TEXTS) -> DataFrame:
    """Where each pair of words stands in the phrases (two words or more) and texts; a few hundred rows."""
    wanted = [("phrase", *row) for row in phrases] + [("notice", *row) for row in notices] + [("text", *row) for row in texts]
    rows = F.array(*[F.struct(F.lit(at).alias("license"), *[F.lit(value).alias(name) for name, value in zip(("kind", "label", "words"), row)])
                     for at, row in enumerate(wanted)])
    pairs = spark.range(1).select(F.inline(rows)).withColumn("pairs", word_pairs(F.col("words"))).withColumn("n_pairs", F.size("pairs") - 1)
    return pairs.select("license", "kind", "label", "n_pairs", F.posexplode("pairs").alias("place", "pair")).where("place < n_pairs")


def license_spans(documents: DataFrame, text: str = "text", places: DataFrame | None = None) -> DataFrame:
    """Where licences stand in each document, and an end mark per document.

    Gives ``row`` (a number for each document row, so that repeated ones stay
    apart), ``document`` (that row without its text, best kept narrow), ``kind``,
    ``label``, ``first`` and ``last`` (the first and the last word of the place,
    counted from 0) and ``coverage`` (the share of the licence's word pairs).
    The end mark has a null label, and its ``first`` is the number of words. A
    null text counts as empty. An empty table gives no rows.
    """
    spark = documents.sparkSession
    places = license_places(spark) if places is None else places
    longest = places.agg(F.max("n_pairs")).first()[0] or 1
    hashed = places.select("license", "kind", "label", "n_pairs", "place", F.col("pair").alias("same"))
    ends = spark.range(1).select(F.lit("").alias("same"))  # matches the end mark that every document emits
    hashed = hashed.unionByName(ends, allowMissingColumns=True).withColumn("hash", F.xxhash64("same"))
    rows = documents.select(F.monotonically_increasing_id().alias("row"),
                            F.struct(*[F.col(f"`{name}`") for name in documents.columns if name != text]).alias("document"),
                            F.concat(word_pairs(F.col(text)), F.array(F.lit(""))).alias("pairs"))
    pairs = rows.select("row", "document", F.posexplode("pairs").alias("at", "pair")).withColumn("hash", F.xxhash64("pair"))
    found = pairs.join(hashed, "hash").where("pair = same").withColumn("diagonal", F.col("at") - F.coalesce("place", F.lit(0)))

    # Bit maps of the licence's word pairs that were found, so that none counts twice.
    maps = [f"map{part}" for part in range(-(-longest // BITS))]
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % BITS).cast("int"))
    mapped = [F.coalesce(F.bit_or(F.when(F.floor(F.col("place") / BITS) == part, bit)), F.lit(0).cast("long")).alias(name)
              for part, name in enumerate(maps)]
    votes = sum((F.bit_count(name) for name in maps[1:]), F.bit_count(maps[0]))
    exact = F.col("kind") != "text"
    needed = F.when(exact, F.col("n_pairs")).otherwise(F.least("n_pairs", F.lit(LEAST_VOTES)))
    diagonals = found.groupBy("row", "document", "license", "kind", "label", "n_pairs", "diagonal").agg(
        F.min("at").alias("first"), (F.max("at") + 1).alias("last"), *mapped).where(F.col("license").isNull() | (votes >= needed))

    copies = Window.partitionBy("row", "license").orderBy("diagonal")
    apart = F.coalesce(exact | (F.col("diagonal") - F.lag("diagonal").over(copies) > SLACK), F.lit(True))
    merged = diagonals.withColumn("starts", apart.cast("int")).withColumn("copy", F.sum("starts").over(copies)).groupBy(
        "row", "document", "license", "kind", "label", "n_pairs", "copy").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *[F.bit_or(name).alias(name) for name in maps])
    merged = merged.withColumn("coverage", votes / F.col("n_pairs"))
    return merged.where(F.col("license").isNull() | exact | (F.col("coverage") >= COVERAGE)).select(
        "row", "document", "kind", "label", "first", "last", "coverage")


def scan_licenses(documents: DataFrame, text: str = "text", places: DataFrame | None = None) -> DataFrame:
    """The licences of each document, one row each.

    Beside ``document`` and ``n_words`` it gives ``n_base``, the number of
    places of a phrase that names a licence outright; ``first_word`` and
    ``last_word``, where the first and the last of them start; ``base_labels``,
    their labels; ``labels``, those of notices and licence texts too; and
    ``score``, the largest share of a licence's word pairs found in one place.
    """
    base = F.col("kind") == "phrase"
    start = F.when(base, F.col("first")).cast("long")
    labels = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    return license_spans(documents, text, places).groupBy("row", "document").agg(
        F.max(F.when(F.col("label").isNull(), F.col("first"))).cast("long").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        labels(F.when(base, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score")).drop("row")
