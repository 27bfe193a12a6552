"""All stages from documents to token ids, over documents with columns that have the operators' names."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from ecglake import session
from ecglake.llm import byte_pairs
from ecglake.session import new_work_dir

EXTRA = ("score", "predicted", "n_words", "kept", "size", "target", "taken", "epochs", "cut", "key", "n.a")


def test_stages_keep_the_documents_own_columns(spark, data_dir):
    folder = new_work_dir(spark, "pipeline-test")
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    odd = given.limit(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) if f.name in ("text", "source", "lang") else F.lit(-1).cast(f.dataType).alias(f.name) for f in given.schema))
    docs = given.unionByName(odd).select("*", *(F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in EXTRA))
    docs.write.parquet(f"{folder}/documents.parquet")
    table, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []
    known = {r.doc_id: r for r in table.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = new_work_dir(spark, "stage")
        stage(spark, table, folder).write.parquet(path)
        table = spark.read.parquet(path)
        rows = table.collect()
        assert table.columns == docs.columns and all(r == known[r.doc_id] for r in rows), name
        sizes.append(len({r.doc_id for r in rows}))
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < len(known)
    last = corpus_pipeline.STAGES[-1][1](spark, table, folder)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for r in byte_pairs.decode(last.select("doc_id", "ids", "score"), ranks).collect():
        assert bytes(r.decoded).decode() == known[r.doc_id].text and r.score == known[r.doc_id].score


def test_stages_take_an_empty_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_quality_rules_store_no_copy_of_the_texts(spark, tmp_path, monkeypatch):
    chance = random.Random(5)
    # Made-up texts of random numbers, which no compression makes small.
    rows = [(k, "site", " ".join(str(chance.getrandbits(60)) for _ in range(80))) for k in range(500)]
    monkeypatch.setattr(session, "shared_dir", lambda _: str(tmp_path))
    kept = corpus_pipeline.good_hosts(spark, spark.createDataFrame(rows, "doc_id long, source string, text string"), "")
    assert kept.count() == len(rows)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < 50_000
