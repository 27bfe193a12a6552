"""Quality rules judged per document and per host, in DataFrame functions only.

A document fails on its own when it is too short or repeats itself too much. A
host whose documents fail too often loses all of them. Hosts with few documents
say little, so their failure rates are shrunk towards the other hosts' by a
beta prior fitted to all hosts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.llm import files
from ecglake.llm import text as tx
from ecglake.session import cut_lineage

SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 3


def measure(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Append the measures of each whole text and whether it fails on its own.

    n_words; word_chars, the code points in words; n_symbols; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words, words inside
    three-word windows that occur at least twice in the text; base_failed. A null
    text has no words. Windows are compared by 64-bit hashes within one text.
    Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.col("_words")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(tx.SEPARATOR_CHARS)) != "")
    grams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WINDOW))).alias("hash"), i.alias("at")),
    )
    sorted_grams = F.col("_grams")
    twice = F.filter(sorted_grams, lambda gram, i: F.coalesce(
        (gram["hash"] == F.get(sorted_grams, i + 1)["hash"]) | ((i > 0) & (gram["hash"] == F.get(sorted_grams, F.greatest(i - 1, F.lit(0)))["hash"])),
        (i > 0) & (gram["hash"] == F.get(sorted_grams, F.greatest(i - 1, F.lit(0)))["hash"])))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda gram: gram["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, at: F.struct((done["n"] + at + WINDOW - F.greatest(done["end"], at)).alias("n"), (at + WINDOW).alias("end")),
        lambda done: done["n"].cast("long"),
    )
    return (
        docs.withColumn("_words", tx.words_of(F.col(text)))
        .withColumns({
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long"),
            "_lines": lines,
            "_grams": F.sort_array(grams),
        })
        .withColumns({"n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"), "n_repeat_words": covered})
        .withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
        .drop("_words", "_lines", "_grams")
    )


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """Documents, failures and shrunk failure rate of each host.

    The prior's mean is the share of all documents that fail. Its strength
    follows from how much the hosts' rates vary, weighted by documents, beyond
    what chance alone makes of so few documents (moments of the beta-binomial).
    Where they don't vary more than that, every host gets the common mean. Rows
    without host belong to none.
    """
    hosts = (
        measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    )
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("docs"), F.sum(n * n).alias("squares"),
                     F.sum(failed).alias("all_failed"), F.sum(failed * failed / n).alias("between"))
    mean = F.col("all_failed") / F.col("docs")
    spread = F.try_divide(F.col("between") - F.col("all_failed") * mean, mean * (1 - mean))
    # Correlation of two documents' failures within a host: 0 if hosts don't differ, 1 if each fails wholly or not at all.
    within = F.try_divide(spread - (F.col("hosts") - 1), F.col("docs") - F.col("hosts") + 1 - F.col("squares") / F.col("docs"))
    prior = sums.select(mean.alias("mean"), F.when(within > 0, F.greatest(1 / within - 1, F.lit(0.0))).alias("strength"))
    shrunk = F.coalesce((F.col("failed") + F.col("strength") * F.col("mean")) / (F.col("n") + F.col("strength")), F.col("mean"))
    return hosts.join(F.broadcast(prior)).select("host", "n", "failed", shrunk.alias("rate"))


def judge(measured: DataFrame, host: str, max_rate: float = 0.5) -> DataFrame:
    """Append kept: false for documents that fail on their own or whose host's shrunk failure rate is above `max_rate`.

    `measured` is read twice: write it to the shared folder first if it is narrow.
    With whole texts in it, measuring them again needs less room. Only rejected
    hosts are joined back. Spark broadcasts their list if it is small and
    otherwise splits a host that holds many documents.
    """
    rejected = files.written(
        host_rates(measured, host).where(F.col("rate") > max_rate).select(F.col("host").alias("_host")), "rejected-hosts")
    joined = measured.join(rejected, measured[host] == rejected["_host"], "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("_host").isNull()).drop("_host")


def judge_documents(spark, folder: str) -> DataFrame:
    """Measures and verdict of every document, with its source as host."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    measured = cut_lineage(measure(docs.select("doc_id", "source", "text")).drop("text"))
    return judge(measured, "source").drop("source")
