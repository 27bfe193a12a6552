"""From raw documents to training tokens: filter, remove copies, mix sources, encode.

Each stage takes (spark, docs, folder) and returns a table; all but the last
return the columns of `documents`, whatever they are called, with their values
unchanged. Null and empty texts are documents without words: the rules reject them. Of
equal rows one stays after the removal of copies. An empty table stays empty.
Run the stages one after the other with `run`, or write and reread each result
yourself to resume after a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecglake.llm import byte_pairs, host_rules, mixing, near_copies, quality
from ecglake.llm import text as tx
from ecglake.session import new_work_dir


def _shielded(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents under column names that no operator uses, and the new name of each column."""
    names = {column: f"own_{k}" for k, column in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _restored(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*(F.col(name).alias(column) for column, name in names.items()))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, doesn't reject."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    own, names = _shielded(docs)
    return _restored(quality.rate(own, model, text=names["text"]).where("predicted = 1"), names)


def good_hosts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules themselves and whose source does.

    They are measured once for the sources' rates and again while the result is read, so no second copy of the texts is stored.
    The row number keeps the filter behind the measures; Spark would otherwise move it before them and repeat each many times.
    """
    own, names = _shielded(docs)
    measured = host_rules.measure(own, text=names["text"])
    kept = F.when(F.monotonically_increasing_id() >= 0, F.col("kept"))
    return _restored(host_rules.judge(measured, names["source"]).where(kept), names)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    own, names = _shielded(docs)
    return _restored(near_copies.keep_one(own, names["doc_id"], names["text"]), names)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn to the sources' target weights; one that is taken again is repeated."""
    own, names = _shielded(docs)
    sized = own.withColumn("size", tx.word_count(F.col(names["text"])))
    return _restored(mixing.repeated(mixing.mix(sized, source=names["source"], key=names["doc_id"])), names)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, packed in the binary column `ids`, in place of its text. A column of that name is replaced."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    own, names = _shielded(docs)
    encoded = byte_pairs.encode(own, ranks, text=names["text"], drop_text=True)
    return _restored(encoded, {c: name for c, name in names.items() if c not in ("text", "ids")} | {"ids": "ids"})


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", good_hosts),
    ("n-gram Jaccard join", without_copies),
    ("source mix", mixed_sources),
    ("byte-pair encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is written to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
