"""Mixing sources to target weights by words, in DataFrame functions only.

Each document gets a random key, a hash of its id. Within a source, documents
are taken in the order of their keys until the source's target is reached, over
several epochs if the target exceeds the source. Prefix sums are distributed:
key ranges are summed first, and only the range in which a source's target
falls is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ecglake.llm import files
from ecglake.llm import text as tx
from ecglake.session import cut_lineage

WEIGHTS = (5, 2, 1)
# Documents in one key range, on average.
_RANGE = 2_000


def targets(sized: DataFrame, source: str = "source", weights: tuple[int, ...] = WEIGHTS, max_epochs: int = 3) -> DataFrame:
    """Words to take from each source: its weight's part of all words, at most `max_epochs` times its own.

    Weights repeat over the sources in ascending name, null last. What capped
    sources leave is shared by weight among the others. One row per source:
    source, source_size, n, target.
    """
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col(source).asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        sized.groupBy(source).agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * max_epochs)
    )
    # Sources fill up in the order of cap per weight; "level" is what a unit of weight gets if all earlier ones are full.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = ranked.withColumn("level", left / open_weight)
    final = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    return levels.select(source, "source_size", "n", F.least(F.col("cap").cast("double"), F.col("weight") * final["level"]).alias("target"))


def _place(key: str, seed: int):
    """A row's place in its source's random order: its hash, then its id and size where hashes are equal."""
    return F.struct(F.xxhash64(F.col(key), F.lit(seed)).alias("hash"), F.col(key).alias("key"), F.col("size").alias("size"))


def cuts(sized: DataFrame, source: str = "source", key: str = "doc_id", seed: int = 0, **options) -> DataFrame:
    """Where the mix stops in each source: full epochs, the place of the last document taken once more, and its words.

    One row per source, written to the shared folder.
    """
    wanted = files.written(
        targets(sized, source, **options)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        .withColumnRenamed(source, "_source"), "mix-targets")
    placed = (
        sized.join(wanted.select("_source", "n", "rest"), sized[source].eqNullSafe(F.col("_source")))
        .select("_source", "rest", "size", _place(key, seed).alias("place"),
                F.floor((F.col("place.hash") / 2.0**64 + 0.5) * F.ceil(F.col("n") / _RANGE)).alias("range"))
    )
    in_source = Window.partitionBy("_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    crossing = (
        placed.groupBy("_source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("words").over(in_source), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .select(F.col("_source").alias("_s"), F.col("range").alias("_r"), "before")
    )
    in_range = Window.partitionBy("_source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        placed.join(crossing, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("range") == F.col("_r")))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(in_range), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
        .select(F.col("_source").alias("_s"), F.col("place").alias("cut"), (F.col("rest") - F.col("before")).alias("cut_words"))
    )
    found = wanted.join(last, F.col("_source").eqNullSafe(F.col("_s")), "left")
    return files.written(found.select("_source", "source_size", "target", *(F.col(c).alias(f"_{c}") for c in ("epochs", "cut", "cut_words"))), "mix-cuts")


def mix(docs: DataFrame, source: str = "source", key: str = "doc_id", seed: int = 0, **options) -> DataFrame:
    """Append source_size, target and taken, the words that the mix takes from each document, repeats counted.

    `docs` has a column size. The document at which a source's target is
    reached gives only its first words, so that targets are met to the word.
    The same rows give the same mix whatever their partitions. Rows that agree in id, size
    and source are taken alike; empty documents give nothing. Columns of these
    names are replaced.
    """
    plan = cuts(docs.select(source, key, "size"), source, key, seed, **options)
    place = _place(key, seed)
    once_more = F.when(place < F.col("_cut"), F.col("size")).when(place == F.col("_cut"), F.col("_cut_words")).otherwise(0)
    return (
        docs.drop("source_size", "target", "taken")
        .join(plan, docs[source].eqNullSafe(F.col("_source")))
        .withColumn("taken", (F.col("_epochs") * F.col("size") + F.coalesce(once_more, F.lit(0))).cast("long"))
        .drop("_source", "_epochs", "_cut", "_cut_words")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix as documents: each row as often as it is taken, a part of a document counting as the whole."""
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return mixed.where(F.col("taken") > 0).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("_copy")


def mix_documents(spark, folder: str) -> DataFrame:
    """What the mix of all documents takes from each of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = cut_lineage(docs.select("doc_id", "source", tx.word_count(F.col("text")).alias("size")))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken")
