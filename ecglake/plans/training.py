"""Model jobs over an archive folder: fit, score, tune, cross-validate, explain, save.

`Modeling` wraps an `Archive` and fits the default forest once per job. The
trees of all fits for tuning and cross-validation grow side by side in one job;
training tables too large for a task are fitted by MLlib jobs that run
concurrently from a small thread pool. Fold and candidate scores are
unioned into one scored table and every metric is a grouped aggregate over
it, keyed by (candidate, fold, side), so a single pass yields all of them.
"""

from __future__ import annotations

import itertools
import json
import statistics
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecglake import session
from ecglake.operators import explain, forest, labels, metrics, sampling, trees
from ecglake.operators.metrics import NUM_CLASSES
from ecglake.operators.quantiles import exact_quantiles
from ecglake.plans.archive import Archive
from ecglake.schemas import FEATURES

VERSION = "ecglake-model/1"

# Tuning grid of the development job, in grid order (unlimited depth first).
GRID = {
    "n_estimators": (100, 200, 300),
    "max_depth": (None, 20, 30),
    "min_samples_split": (2, 5, 10),
    "class_weight": ("balanced", "balanced_subsample"),
}
TUNING_METRICS = ("balanced_accuracy", "macro_f1", "clinical_score")
CV_METRICS = ("accuracy", "macro_precision", "macro_recall", "macro_f1", "balanced_accuracy", "roc_auc_ovr")

# Concurrent fits during tuning and cross-validation.
FIT_THREADS = 8


def candidates(grid: dict = GRID) -> list[dict]:
    """Every grid combination in grid order."""
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*(grid[k] for k in keys))]


def forest_settings(candidate: dict) -> dict:
    """The MLlib-relevant part of a candidate; candidates with equal settings fit the same forest."""
    depth = candidate.get("max_depth")
    return {
        "n_estimators": candidate.get("n_estimators", forest.N_ESTIMATORS),
        "max_depth": None if depth is None or depth >= forest.DEEPEST else depth,
        "min_rows": forest.min_rows_per_child(candidate.get("min_samples_split", 2)),
    }


def _fit_args(settings: dict) -> dict:
    return {
        "n_estimators": settings["n_estimators"],
        "max_depth": settings["max_depth"],
        "min_samples_split": 2 * settings["min_rows"] - 1 if settings["min_rows"] > 1 else 2,
    }


def fit_threads(spark: SparkSession, fits: int, least: int = FIT_THREADS) -> int:
    """Fits to run at once: small ones take a core each."""
    return max(1, min(fits, max(least, spark.sparkContext.defaultParallelism)))


def fold_models(rows: DataFrame, features: Sequence[str], scaling: bool, weighted: bool, k: int = NUM_CLASSES, settings: int = 1):
    """Per training fold: its preprocessing stages and its ready training table.

    Every row is copied once into each fold it trains (all folds but its own);
    medians, scaling statistics and class weights of all folds then come from
    one grouped pass each, and the assembled training table is persisted to
    the checkpoint folder once for every fit to read, in as many partitions as
    `settings` fits per fold are worth.
    Returns (folds, {fold: [imputer, scaler?, assembler]}, training table).
    """
    spark = rows.sparkSession
    folds = sorted(r[0] for r in rows.select("fold").distinct().collect())
    ids = F.broadcast(spark.createDataFrame([(f,) for f in folds], "train_fold int"))
    expanded = rows.select("record_id", "label", "fold", *features).crossJoin(ids).where(F.col("fold") != F.col("train_fold"))
    long = expanded.select("train_fold", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])).alias("r"))
    med = {(r["train_fold"], r["feature"]): r["quantile"] for r in exact_quantiles(
        long.select("train_fold", "r.feature", "r.value"), ["train_fold", "feature"], "value", [0.5]).collect()}
    fills = {t: [float("nan") if med.get((t, c)) is None else med[(t, c)] for c in features] for t in folds}
    imputers = {t: forest.MedianImputerModel(inputCols=list(features), values=fills[t]) for t in folds}
    fill_table = F.broadcast(spark.createDataFrame(
        [(t, *[None if v != v else v for v in fills[t]]) for t in folds],
        ", ".join(["train_fold int"] + [f"_m_{c} double" for c in features])))
    imputed = expanded.join(fill_table, "train_fold").select(
        "train_fold", "record_id", "label", *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) for c in features])
    stages = {t: [imputers[t]] for t in folds}
    if scaling:
        st = {r["train_fold"]: r for r in imputed.groupBy("train_fold").agg(
            *[x for c in features for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).collect()}
        nan = float("nan")
        for t in folds:
            stages[t].append(forest.PopulationScalerModel(
                inputCols=list(features),
                values=[nan if st.get(t) is None or st[t][f"m_{c}"] is None else st[t][f"m_{c}"] for c in features],
                spreads=[nan if st.get(t) is None or st[t][f"s_{c}"] is None else st[t][f"s_{c}"] for c in features]))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    for t in folds:
        stages[t].append(assembler)
    parts = []
    for t in folds:
        part = imputed.where(F.col("train_fold") == t)
        for stage in stages[t][1:-1]:
            part = stage.transform(part)
        parts.append(part)
    table = reduce(DataFrame.unionByName, parts)
    if weighted:
        counts = table.groupBy("train_fold", "label").agg(F.count(F.lit(1)).alias("_n"))
        tot = counts.groupBy("train_fold").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_k"))
        w = counts.join(tot, "train_fold").select(
            "train_fold", "label", (F.col("_rows") / (F.col("_k") * F.col("_n"))).alias("weight"))
        table = table.join(F.broadcast(w), ["train_fold", "label"])
    table = forest.with_label_metadata(assembler.transform(table).select(
        "train_fold", "label", "features", *(["weight"] if weighted else [])), k)
    parts = forest.partitions_for(rows.count(), spark.sparkContext.defaultParallelism, settings * len(folds))
    return folds, stages, session.cut_lineage(forest.dealt(table, parts))


def voted_scores(
    rows: DataFrame, folds: Sequence[int], stages: dict, table: DataFrame, settings_list: Sequence[dict], features: Sequence[str], k: int
) -> DataFrame:
    """What `fold_scores` returns, from trees that grow side by side and vote on every row.

    Settings that differ in the number of trees alone share their first trees.
    """
    spark = rows.sparkSession
    rows = session.cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
    weight = F.col("weight") if "weight" in table.columns else F.lit(1.0).alias("weight")
    parts = [table.select(F.col("train_fold").alias("source"), "label", "features", weight, F.lit(None).cast("long").alias("row"))]
    for f in folds:
        parts.append(PipelineModel(stages=stages[f]).transform(rows).select(
            F.lit(f).alias("source"), "label", "features", F.lit(None).cast("double").alias("weight"), "row"))
    kinds: dict[tuple, list[int]] = {}
    for s, settings in enumerate(settings_list):
        rf = forest.forest(n_features=len(features), **_fit_args(settings))
        kinds.setdefault(tuple(forest.tree_settings(rf).items()), []).append(s)
    work, uses = [], []
    for f in folds:
        for kind, members in kinds.items():
            sizes = {s: settings_list[s]["n_estimators"] for s in members}
            for batch in trees.batches(f, list(sizes.values()), trees.BATCH * min(5, len(settings_list)), **dict(kind)):
                uses += [(len(work), s, f) for s in members if batch.last <= sizes[s]]
                work.append(batch)

    def result(grown, batch, number, x, row):
        votes = np.rint(trees.votes(grown, x) / trees.VOTE).astype(np.int64)
        bounds = pa.array(np.arange(len(row) + 1) * k, pa.int32())
        return pa.table({"batch": pa.array(np.full(len(row), number), pa.int32()), "row": pa.array(row, pa.int64()),
                         "votes": pa.ListArray.from_arrays(bounds, pa.array(votes.reshape(-1)))})

    votes = trees.over_batches(reduce(DataFrame.unionByName, parts), work, k, result, "batch int, row long, votes array<long>")
    used = F.broadcast(spark.createDataFrame(uses, "batch int, setting int, train_fold int"))
    sums = votes.join(used, "batch").groupBy("setting", "train_fold", "row").agg(
        F.array(*[F.sum(F.get("votes", F.lit(c))) for c in range(k)]).alias("votes"))
    total = F.aggregate("votes", F.lit(0).cast("long"), lambda a, v: a + v)
    scored = sums.withColumn("total", total).select(
        "setting", "train_fold", "row", F.transform("votes", lambda v: v / F.col("total")).alias("probability"))
    return session.cut_lineage(scored.join(rows.select("row", "record_id", "label", "fold"), "row").select(
        "setting", F.col("train_fold").alias("fold"), F.when(F.col("fold") == F.col("train_fold"), "test").otherwise("train").alias("side"),
        "record_id", F.col("label").cast("int").alias("label"), metrics.argmax(F.col("probability")).alias("prediction"), "probability"))


def fold_scores(
    rows: DataFrame,
    settings_list: Sequence[dict],
    features: Sequence[str] = FEATURES,
    scaling: bool = True,
    weighted: bool = True,
    threads: int = FIT_THREADS,
    k: int = NUM_CLASSES,
) -> DataFrame:
    """Scored rows (setting, fold, side, record_id, label, prediction, probability) of every fold fit.

    rows carry record_id, the features, label and fold. Each (setting, fold)
    fit sees only the other folds, with preprocessing learned on them; its
    model scores every row, tagged train or test by fold. MLlib fits of tables
    too large for a task run concurrently from a thread pool.
    """
    rows = session.cut_lineage(rows)
    count = rows.count()
    rows = rows.coalesce(forest.partitions_for(count))
    folds, stages, table = fold_models(rows, features, scaling, weighted, k, len(settings_list))
    if count <= trees.MOST_ROWS:
        return voted_scores(rows, folds, stages, table, settings_list, features, k)
    # The largest forests first, so that none is left alone at the end.
    jobs = sorted(((s, f) for s in range(len(settings_list)) for f in folds), key=lambda job: -settings_list[job[0]]["n_estimators"])
    out = session.new_work_dir(rows.sparkSession, "fold-scores")

    def run(job):
        s, f = job
        rf = forest.forest(n_features=len(features), weighted=weighted, **_fit_args(settings_list[s]))
        model = PipelineModel(stages=[*stages[f], rf.fit(table.where(F.col("train_fold") == f))])
        scored = forest.probabilities(model, rows, ("record_id", "label", "fold"))
        scored.select(
            F.when(F.col("fold") == f, "test").otherwise("train").alias("side"),
            "record_id", "label", "prediction", "probability",
        ).write.mode("overwrite").parquet(f"{out}/setting={s}/fold={f}")

    with ThreadPoolExecutor(max_workers=fit_threads(rows.sparkSession, len(jobs), threads)) as pool:
        list(pool.map(run, jobs))
    # Each fit's rows are a partition of one table; reading it back gives setting and fold columns.
    return rows.sparkSession.read.parquet(out).select(
        F.col("setting").cast("int"), F.col("fold").cast("int"), "side", "record_id", "label", "prediction", "probability")


def grouped_metrics(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """(groups..., metric, value) for accuracy, macro scores, clinical score and one-vs-rest AUC."""
    g = tuple(groups)
    acc = scored.groupBy(*g).agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    macro = metrics.macro_scores(scored, groups=g)
    auc = metrics.macro_auc(metrics.roc_curves(metrics.class_scores(scored, keep=g), g), g)
    wide = acc.join(macro, list(g)).join(auc, list(g), "left")
    names = ["accuracy", "macro_precision", "macro_recall", "macro_f1", "balanced_accuracy", "clinical_score", "roc_auc_ovr"]
    return wide.unpivot(list(g), names, "metric", "value")


class Modeling:
    """Model jobs of one archive folder, with the default fit shared across a job."""

    def __init__(self, spark: SparkSession, folder: str, archive: Archive | None = None):
        self.spark = spark
        self.folder = folder
        self.a = archive or Archive.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Modeling":
        """The session's shared model jobs of a folder (default model, tuning and bootstrap fitted once)."""
        return Archive.shared(spark, folder, "modeling", lambda: cls(spark, folder))

    # Split-level tables -------------------------------------------------------

    def imputed(self) -> DataFrame:
        return self.a.imputed_dataset.select("record_id", *FEATURES)

    def scaled(self) -> DataFrame:
        train = self.a.imputed_dataset.join(self.a.train_rows.select("record_id"), "record_id", "left_semi")
        stats = sampling.scale_stats(train, FEATURES)
        return sampling.apply_scale(self.imputed(), stats)

    @cached_property
    def folds(self) -> DataFrame:
        return session.cut_lineage(sampling.stratified_folds(self.a.train_rows.select("record_id", "label")))

    # The default model ---------------------------------------------------------

    @cached_property
    def model(self) -> PipelineModel:
        return forest.fit(self.a.train_rows, FEATURES, k=self.a.n_classes)

    def predict(self, model: PipelineModel | None = None) -> DataFrame:
        return forest.probabilities(model or self.model, self.a.test_rows)

    def feature_importance(self) -> DataFrame:
        return self.spark.createDataFrame(forest.importances(self.model), "feature string, importance double")

    def save(self, model: PipelineModel, path: str, settings: dict | None = None,
             features: Sequence[str] = FEATURES) -> str:
        """Pipeline plus settings, medians, feature list, taxonomy, label map and version stamp."""
        model.write().overwrite().save(f"{path}/pipeline")
        self.a.taxonomy.write.mode("overwrite").parquet(f"{path}/taxonomy")
        self.a.classes.write.mode("overwrite").parquet(f"{path}/label_map")
        meta = {
            "version": VERSION,
            "created_at": datetime.now(timezone.utc).isoformat(timespec="seconds"),
            "features": list(features),
            "medians": forest.fitted_medians(model),
            "settings": settings or {},
        }
        self.spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> tuple[PipelineModel, dict, DataFrame, DataFrame]:
        """(pipeline, metadata, taxonomy, label map) of a saved model."""
        model = PipelineModel.read().session(spark).load(f"{path}/pipeline")
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return model, meta, spark.read.parquet(f"{path}/taxonomy"), spark.read.parquet(f"{path}/label_map")

    # Selection -------------------------------------------------------------------

    def cross_validate(self, settings: dict | None = None) -> DataFrame:
        rows = self.a.train_rows.join(self.folds.select("record_id", "fold"), "record_id")
        scored = fold_scores(rows, [forest_settings(settings or {})], k=self.a.n_classes)
        out = grouped_metrics(scored, ["fold", "side"])
        return out.where(F.col("metric").isin(*CV_METRICS)).select(
            F.col("fold").cast("int"), "side", "metric", F.col("value").cast("double"))

    @cached_property
    def tuned_cv(self) -> DataFrame:
        """Five-fold scores of the tuned settings, kept for the session."""
        return session.cut_lineage(self.cross_validate(self.best))

    @cached_property
    def grid_scores(self) -> DataFrame:
        """(candidate, fold, metric, value) on test folds for every grid candidate."""
        cands = candidates()
        distinct = []
        for c in cands:
            s = forest_settings(c)
            if s not in distinct:
                distinct.append(s)
        rows = self.a.train_rows.join(self.folds.select("record_id", "fold"), "record_id")
        scored = fold_scores(rows, distinct, k=self.a.n_classes).where(F.col("side") == "test")
        per = grouped_metrics(scored, ["setting", "fold"]).where(F.col("metric").isin(*TUNING_METRICS))
        mapping = self.spark.createDataFrame(
            [(i, distinct.index(forest_settings(c))) for i, c in enumerate(cands)], "candidate int, setting int")
        return per.join(F.broadcast(mapping), "setting").select("candidate", "fold", "metric", "value")

    def grid_search(self) -> DataFrame:
        return self.grid_table

    @cached_property
    def grid_table(self) -> DataFrame:
        """Mean and population std of each tuning metric per candidate, persisted once."""
        cands = candidates()
        summary = self.grid_scores.groupBy("candidate", "metric").agg(
            F.avg("value").alias("mean_test"), F.stddev_pop("value").alias("std_test"))
        grid = self.spark.createDataFrame(
            [(i, c["n_estimators"], c["max_depth"], c["min_samples_split"], c["class_weight"]) for i, c in enumerate(cands)],
            "candidate int, n_estimators int, max_depth int, min_samples_split int, class_weight string")
        return session.cut_lineage(F.broadcast(grid).join(summary, "candidate").select(
            "candidate", "n_estimators", "max_depth", "min_samples_split", "class_weight", "metric",
            F.col("mean_test").cast("double"), F.col("std_test").cast("double")))

    @cached_property
    def best(self) -> dict:
        """The candidate with the greatest mean clinical score (ties: first in grid order)."""
        row = (self.grid_search().where(F.col("metric") == "clinical_score")
               .orderBy(F.col("mean_test").desc(), F.col("candidate")).limit(1).first())
        return {k: row[k] for k in ("candidate", "n_estimators", "max_depth", "min_samples_split", "class_weight",
                                    "mean_test", "std_test")}

    def refit_best(self) -> PipelineModel:
        return forest.fit(self.a.train_rows, FEATURES, k=self.a.n_classes, **_fit_args(forest_settings(self.best)))

    # Stability -------------------------------------------------------------------

    def bootstrap_sample(self) -> DataFrame:
        return sampling.bootstrap_sample(self.a.train_rows.select("record_id"))

    def bootstrap_importance(self, settings: dict | None = None, threads: int = FIT_THREADS) -> DataFrame:
        """Importances per replicate; the tuned-settings result is kept for the session."""
        if settings is None:
            return self.tuned_importance
        return self._bootstrap_importance(settings, threads)

    @cached_property
    def tuned_importance(self) -> DataFrame:
        return session.cut_lineage(self._bootstrap_importance(self.best))

    def _bootstrap_importance(self, settings: dict, threads: int = FIT_THREADS) -> DataFrame:
        """Impurity importances of one unweighted forest per replicate, on train-median-imputed features.

        The replicate draws are joined to the imputed features and assembled
        once; each forest reads its replicate's slice, repeats included.
        Scaling is left out: a per-feature affine map does not change which
        splits a forest can make, so importances are the same.
        """
        draws = self.bootstrap_sample()
        rows = draws.join(self.a.imputed_dataset.select("record_id", "label", *FEATURES), "record_id")
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
        count = self.a.train_rows.count()
        parts = forest.partitions_for(count, self.spark.sparkContext.defaultParallelism, sampling.REPLICATES)
        ready = forest.dealt(rows.select("replicate", "label", *FEATURES), parts)
        table = session.cut_lineage(forest.with_label_metadata(assembler.transform(ready).select("replicate", "label", "features"), self.a.n_classes))
        replicates = sorted(r[0] for r in table.select("replicate").distinct().collect())
        rf = forest.forest(weighted=False, **_fit_args(forest_settings(settings)))
        if count <= trees.MOST_ROWS:
            return self._grown_importance(table, replicates, rf)

        def run(r):
            model = rf.fit(table.where(F.col("replicate") == r))
            vec = model.featureImportances.toArray()
            return [(r, f, float(vec[i])) for i, f in enumerate(FEATURES)]

        with ThreadPoolExecutor(max_workers=fit_threads(self.spark, len(replicates), threads)) as pool:
            found = [x for part in pool.map(run, replicates) for x in part]
        return self.spark.createDataFrame(found, "replicate int, feature string, importance double")

    def _grown_importance(self, table: DataFrame, replicates: Sequence[int], rf) -> DataFrame:
        """Importances of every replicate's forest, whose trees grow side by side."""
        work = [b for r in replicates for b in trees.batches(r, [rf.getNumTrees()], 5 * trees.BATCH, **forest.tree_settings(rf))]

        def result(grown, batch, number, x, row):
            shares = trees.importances(grown, len(FEATURES)).tolist()
            return pa.table({"replicate": pa.array([batch.source], pa.int32()), "first": pa.array([batch.first], pa.int32()), "shares": [shares]})

        rows = table.select(F.col("replicate").alias("source"), "label", "features", F.lit(1.0).alias("weight"))
        sums = {r: np.zeros(len(FEATURES)) for r in replicates}
        for found in trees.over_batches(rows, work, self.a.n_classes, result, "replicate int, first int, shares array<double>").orderBy(
                "replicate", "first").collect():
            sums[found["replicate"]] += found["shares"]
        return self.spark.createDataFrame(
            [(r, f, float(v / (total.sum() or 1.0))) for r, total in sums.items() for f, v in zip(FEATURES, total)],
            "replicate int, feature string, importance double")

    # Explanation -------------------------------------------------------------------

    @cached_property
    def pca(self):
        return explain.pca_fit(self.imputed(), FEATURES)

    def pca_projection(self) -> DataFrame:
        means, comps, _, _ = self.pca
        rows = self.imputed().join(self.a.dataset.select("record_id", "diagnosis_label"), "record_id")
        return explain.pca_scores(rows, means, comps, FEATURES, ("record_id", "diagnosis_label"))

    def pca_loadings(self) -> DataFrame:
        _, comps, shares, _ = self.pca
        return explain.pca_loadings(self.spark, comps, shares, FEATURES)

    def decision_grid(self, model: PipelineModel | None = None) -> DataFrame:
        means, comps, _, _ = self.pca
        return explain.decision_grid(model or self.model, self.pca_projection(), means, comps, FEATURES)

    def background(self, n: int = explain.BACKGROUND_ROWS) -> DataFrame:
        """The n least record ids of the train side with their raw features."""
        ids = self.a.train_rows.select("record_id").orderBy("record_id").limit(n)
        return self.a.train_rows.join(ids, "record_id", "left_semi").select("record_id", *FEATURES)

    def shap_values(self, records: DataFrame | None = None, model: PipelineModel | None = None) -> DataFrame:
        recs = records if records is not None else self.a.test_rows.select("record_id", *FEATURES)
        return explain.shap_values(model or self.model, recs, self.background(), FEATURES)


def importance_stability(importance: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean, population std, cv and stability grade per feature, ranked by mean."""
    order = F.broadcast(importance.sparkSession.createDataFrame(list(enumerate(features)), "pos int, feature string"))
    stats = importance.groupBy("feature").agg(F.avg("importance").alias("mean"), F.stddev_pop("importance").alias("std"))
    cv = F.col("std") / (F.col("mean") + F.lit(1e-10))
    out = stats.join(order, "feature", "left").select(
        "feature", "mean", "std", cv.alias("cv"),
        F.when(cv < 0.25, "high").when(cv < 0.5, "medium").otherwise("low").alias("stability"),
        F.row_number().over(Window.orderBy(F.col("mean").desc(), F.col("pos"))).cast("int").alias("rank"),
    )
    return out


def _tau(x: Sequence[float], y: Sequence[float]) -> float:
    """Kendall tau-b of two equal-length sequences."""
    n = len(x)
    conc = disc = tx = ty = 0
    for i in range(n):
        for j in range(i + 1, n):
            a = (x[i] > x[j]) - (x[i] < x[j])
            b = (y[i] > y[j]) - (y[i] < y[j])
            if a == 0 and b == 0:
                continue
            if a == 0:
                tx += 1
            elif b == 0:
                ty += 1
            elif a == b:
                conc += 1
            else:
                disc += 1
    den = ((conc + disc + tx) * (conc + disc + ty)) ** 0.5
    return (conc - disc) / den if den else float("nan")


def rank_stability(importance: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean Kendall tau between replicate 0 and each later one, of argsort lists and of ranks.

    The input holds one row per replicate and feature (replicates x features
    values), gathered per replicate as a small array in fixed feature order.
    """
    pos = {f: i for i, f in enumerate(features)}
    per = importance.groupBy("replicate").agg(F.collect_list(F.struct("feature", "importance")).alias("v")).collect()
    vecs = {}
    for r in per:
        vec = [0.0] * len(features)
        for item in r["v"]:
            vec[pos[item["feature"]]] = item["importance"]
        vecs[r["replicate"]] = vec
    reps = sorted(vecs)
    spark = importance.sparkSession
    if len(reps) < 2:
        return spark.createDataFrame([(None, None, 0)], "argsort_tau double, rank_tau double, n_replicates int")

    def argsort(v):
        return sorted(range(len(v)), key=lambda i: (v[i], i))

    def ranks(v):
        out = [0.0] * len(v)
        for r, i in enumerate(argsort(v)):
            out[i] = float(r)
        return out

    first = vecs[reps[0]]
    a_t = [_tau(argsort(first), argsort(vecs[r])) for r in reps[1:]]
    r_t = [_tau(ranks(first), ranks(vecs[r])) for r in reps[1:]]
    return spark.createDataFrame([(statistics.fmean(a_t), statistics.fmean(r_t), len(reps))],
                                 "argsort_tau double, rank_tau double, n_replicates int")


def cv_summary(cv: DataFrame) -> DataFrame:
    """Mean and population std (4 places, half-even) and box statistics per side and metric."""
    return cv.groupBy("side", "metric").agg(
        F.bround(F.avg("value"), 4).alias("mean"), F.bround(F.stddev_pop("value"), 4).alias("std"),
        F.min("value").alias("min"), F.percentile("value", 0.25).alias("q1"),
        F.percentile("value", 0.5).alias("median"), F.percentile("value", 0.75).alias("q3"),
        F.max("value").alias("max"),
    )


def importance_ranking(importances: DataFrame) -> DataFrame:
    """Features by falling mean importance over all replicates; ties keep the model's feature order."""
    stats = importances.groupBy("feature").agg(F.avg("importance").alias("importance"), F.stddev_pop("importance").alias("std"))
    order = Window.orderBy(F.desc("importance"), F.array_position(F.array(*map(F.lit, FEATURES)), F.col("feature")))
    return stats.select(
        F.row_number().over(order).alias("rank"), "feature", "importance", "std", (F.col("std") / (F.col("importance") + 1e-10)).alias("cv")
    ).orderBy("rank")


def param_performance(grid: DataFrame) -> DataFrame:
    """Per tuning parameter and value: mean of candidate means and of candidate stds (clinical score).

    Parameters keep the grid's order; values ascend within each, 'None' first.
    """
    clinical = grid.where(F.col("metric") == "clinical_score")
    parts = []
    for p in GRID:
        value = F.coalesce(F.col(p).cast("string"), F.lit("None")) if p != "class_weight" else F.col(p)
        parts.append(clinical.groupBy(value.alias("value")).agg(
            F.avg("mean_test").alias("mean_score"), F.avg("std_test").alias("mean_std")
        ).select(F.lit(p).alias("parameter"), "value", "mean_score", "mean_std"))
    place = F.array_position(F.array(*map(F.lit, GRID)), F.col("parameter"))
    return reduce(DataFrame.unionByName, parts).orderBy(
        place, F.col("value") != "None", F.expr("try_cast(value AS double)"), "value")


def best_candidate(grid: DataFrame) -> DataFrame:
    return (grid.where(F.col("metric") == "clinical_score")
            .orderBy(F.col("mean_test").desc(), F.col("candidate")).limit(1)
            .select("n_estimators", "max_depth", "min_samples_split", "class_weight", "mean_test", "std_test"))


def text_rows(spark: SparkSession, rows: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "section string, name string, value string")


def model_summary(spark: SparkSession, settings: dict, features: Sequence[str], stability: DataFrame,
                  cv: DataFrame) -> DataFrame:
    """(section, name, value) report: settings, ranked importances, cv mean ± std, creation time."""
    config = [("config", k, "None" if v is None else str(v)) for k, v in settings.items()]
    config.append(("config", "features", ",".join(features)))
    meta = [("meta", "created_at", datetime.now(timezone.utc).isoformat(timespec="seconds"))]
    fixed = text_rows(spark, config + meta)
    imp = stability.select(
        F.lit("importance").alias("section"),
        F.format_string("%d. %s", F.col("rank"), F.col("feature")).alias("name"),
        F.format_string("%.4f ± %.4f", F.col("mean"), F.col("std")).alias("value"),
    )
    cvr = cv_summary(cv).where(F.col("side") == "test").select(
        F.lit("cv").alias("section"), F.col("metric").alias("name"),
        F.format_string("%.4f ± %.4f", F.col("mean"), F.col("std")).alias("value"),
    )
    return fixed.unionByName(imp).unionByName(cvr)


def validation_summary(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """(section, name, value) report of size, accuracy, per-class recall, critical errors and AUC."""
    acc = metrics.accuracy_summary(scored)
    overall = acc.where(F.col("label").isNull())
    size = overall.select(F.lit("size").alias("section"), F.lit("n").alias("name"), F.col("n").cast("string").alias("value"))
    accuracy = overall.select(F.lit("overall").alias("section"), F.lit("accuracy").alias("name"),
                              F.format_string("%.4f", "accuracy").alias("value"))
    names = F.broadcast(classes.select("label", "diagnosis_label"))
    per = acc.where(F.col("label").isNotNull()).join(names, "label").select(
        F.lit("class").alias("section"), F.col("diagnosis_label").alias("name"),
        F.format_string("%.4f (n=%d)", F.col("accuracy"), F.col("n")).alias("value"))
    crit = metrics.critical_error_rate(scored).select(
        F.lit("critical").alias("section"), F.lit("count").alias("name"),
        F.format_string("%d (%.1f%%)", F.col("n_critical"), 100 * F.col("share_all")).alias("value"))
    roc = metrics.roc_one_vs_rest(scored)
    auc = roc.groupBy("label").agg(F.first("auc").alias("auc")).where(F.col("auc").isNotNull()).join(names, "label").select(
        F.lit("auc").alias("section"), F.col("diagnosis_label").alias("name"), F.format_string("%.4f", "auc").alias("value"))
    return size.unionByName(accuracy).unionByName(per).unionByName(crit).unionByName(auc)


def check_taxonomy(archive: Archive) -> int:
    return labels.validate_taxonomy(archive.taxonomy)
