"""End-to-end model jobs: train, evaluate, score a cohort, develop and validate.

Each job builds its labelled dataset once (persisted to the shared checkpoint
folder), fits or loads one pipeline, persists one scored table and derives
every report from it. Outputs land in a fresh folder under the session's
checkpoint folder; each job returns its headline table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecglake import session
from ecglake.operators import beats, explain, features, forest, labels, metrics, morphology, profile, signals, tree_values
from ecglake.plans import ingest, training
from ecglake.plans.archive import Archive
from ecglake.operators.stages import WaveformFeatures
from ecglake.schemas import FEATURES, FS, HR_FEATURES
from ecglake.sources import cohorts as cohort_lists


def with_dataset(a: Archive, dataset: DataFrame) -> Archive:
    """The same archive with its labelled dataset replaced (for a cohort or a snapshot)."""
    a.dataset = session.cut_lineage(dataset)
    for name in ("split", "train_rows", "test_rows", "train_medians", "imputed_dataset"):
        a.__dict__.pop(name, None)
    return a


def cohort_dataset(a: Archive, cohort: str) -> DataFrame:
    ids = cohort_lists.cohort_members(a.cohorts, cohort).select("record_id")
    return a.dataset.join(ids, "record_id", "left_semi")


def snapshot_dataset(signals_table: DataFrame, patients: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The labelled feature dataset rebuilt from a snapshot's cleaned lead II and patient rows."""
    lead = signals_table.where(F.col("lead") == "II").select("record_id", "values")
    hr = beats.heart_rate_metrics(signals.detect_peaks(lead))
    ages = features.coerce_age(patients)
    lab = labels.severity_label(patients.select("record_id", "diagnosis_code"), taxonomy)
    return ages.join(hr, "record_id", "left").join(lab.select("record_id", "diagnosis_label", "label"), "record_id").select(
        "record_id", *HR_FEATURES, "age", "diagnosis_label", "label")


def scored_metrics(scored: DataFrame) -> DataFrame:
    """(metric, label, value): overall and per-class figures of one scored table."""
    acc = metrics.accuracy_summary(scored)
    overall = acc.where(F.col("label").isNull()).select(F.lit("accuracy").alias("metric"), "label", F.col("accuracy").alias("value"))
    recall = acc.where(F.col("label").isNotNull()).select(F.lit("recall").alias("metric"), "label", F.col("accuracy").alias("value"))
    macro = metrics.macro_scores(scored).unpivot([], ["balanced_accuracy", "macro_f1", "clinical_score"], "metric", "value")
    macro = macro.select("metric", F.lit(None).cast("int").alias("label"), "value")
    crit = metrics.critical_error_rate(scored).unpivot([], ["share_all", "share_severe"], "metric", "value")
    crit = crit.select(F.concat(F.lit("critical_"), "metric").alias("metric"), F.lit(None).cast("int").alias("label"), "value")
    auc = metrics.roc_one_vs_rest(scored).groupBy("label").agg(F.first("auc").alias("value")).select(
        F.lit("auc").alias("metric"), "label", "value")
    return reduce(DataFrame.unionByName, [overall, macro, crit, recall, auc]).select(
        "metric", F.col("label").cast("int"), F.col("value").cast("double"))


def write_evaluation(scored: DataFrame, out: str, grid: DataFrame | None = None) -> None:
    """Confusion matrix, class report, both ROC families and the decision grid as Parquet tables."""
    cm = metrics.confusion_matrix(scored)
    cm.write.mode("overwrite").parquet(f"{out}/confusion")
    metrics.class_report(cm, "none").unionByName(metrics.class_report(cm, "row")).write.mode("overwrite").parquet(
        f"{out}/class_report")
    metrics.roc_one_vs_rest(scored).write.mode("overwrite").parquet(f"{out}/roc_one_vs_rest")
    metrics.roc_one_vs_normal(scored).write.mode("overwrite").parquet(f"{out}/roc_one_vs_normal")
    if grid is not None:
        grid.write.mode("overwrite").parquet(f"{out}/decision_grid")


def snapshot_archive(spark: SparkSession, folder: str) -> Archive:
    """The folder's archive with its labelled dataset built from a fresh snapshot, made once per session.

    Heart rates come from the snapshot's cleaned leads; records without a stored waveform have none.
    """
    def make() -> Archive:
        a = Archive.open(spark, folder)
        base = session.new_work_dir(spark, "snapshots")
        ingest.write_snapshot(a, base)
        stored, _ = ingest.read_snapshot(spark, base)
        return with_dataset(Archive(spark, folder), snapshot_dataset(stored, a.metadata, a.taxonomy))
    return Archive.shared(spark, folder, "snapshot-archive", make)


def fit_and_save(m: training.Modeling, feature_list: Sequence[str] = FEATURES) -> str:
    """Fit the default forest on the train side; save the pipeline with its settings and explaining rows. Returns the path."""
    model = forest.fit(m.a.train_rows, feature_list, k=m.a.n_classes)
    path = m.save(model, session.new_work_dir(m.spark, "model"), {"n_estimators": forest.N_ESTIMATORS}, feature_list)
    m.background().write.parquet(f"{path}/background")
    return path


def saved_model(spark: SparkSession, folder: str, cohort: str | None = None) -> tuple[training.Modeling, str]:
    """The session's saved model of a folder, fitted on all records or on a cohort's, and what it was fitted with."""
    def make() -> tuple[training.Modeling, str]:
        a = snapshot_archive(spark, folder)
        if cohort is not None:
            a = with_dataset(Archive(spark, folder), cohort_dataset(a, cohort))
        m = training.Modeling(spark, folder, a)
        return m, fit_and_save(m)
    return Archive.shared(spark, folder, f"saved-model-{cohort}", make)


def train_model(spark: SparkSession, folder: str, feature_list: Sequence[str] = FEATURES) -> DataFrame:
    """Prepare, split, fit on the train side, save; every record with side and test-side scores."""
    if tuple(feature_list) == tuple(FEATURES):
        m, path = saved_model(spark, folder)
    else:
        m = training.Modeling(spark, folder, snapshot_archive(spark, folder))
        path = fit_and_save(m, feature_list)
    model = training.Modeling.load(spark, path)[0]
    scored = forest.probabilities(model, m.a.test_rows).select("record_id", "prediction", "probability")
    return m.a.split.join(scored, "record_id", "left").select(
        "record_id", "side", F.col("label").cast("int"), "prediction", "probability")


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score validation records with the saved development model; report and store every metric."""
    m, path = saved_model(spark, folder, "development")
    model = training.Modeling.load(spark, path)[0]
    val = cohort_dataset(snapshot_archive(spark, folder), "validation")
    scored = session.cut_lineage(forest.probabilities(model, val))
    out = session.new_work_dir(spark, "evaluation")
    write_evaluation(scored, out, m.decision_grid(model))
    return scored_metrics(scored)


def explain_cohort(spark: SparkSession, folder: str, cohort: str = "validation") -> DataFrame:
    """How strongly each feature drives each class over a whole cohort, without background data.

    The saved development model is explained record by record; the values are
    written to the shared folder and summed up per class and feature.
    """
    _, path = saved_model(spark, folder, "development")
    model, meta, _, _ = training.Modeling.load(spark, path)
    rows = cohort_dataset(snapshot_archive(spark, folder), cohort)
    out = session.new_work_dir(spark, "explanations")
    tree_values.shapley_values(model, rows, meta["features"]).write.parquet(out)
    chance = forest.probabilities(model, rows).select(F.posexplode("probability").alias("label", "p")).groupBy("label").agg(
        F.avg("p").alias("mean_probability"))
    return spark.read.parquet(out).groupBy("label", "feature").agg(
        F.count("*").alias("n_records"), F.avg("value").alias("mean_value"), F.avg(F.abs("value")).alias("mean_abs_value"),
        F.first("base_value").alias("base_value")).join(F.broadcast(chance), "label").select(
        "label", "feature", "n_records", "mean_value", "mean_abs_value", "base_value", "mean_probability")


def score_cohort(model: PipelineModel, rows: DataFrame, background: DataFrame, classes: DataFrame) -> DataFrame:
    """Prediction, group name, probabilities, severity band and the top explaining feature per record."""
    scored = session.cut_lineage(forest.probabilities(model, rows, ("record_id",)))
    shap = explain.shap_values(model, rows.select("record_id", *FEATURES), background, FEATURES)
    # Of equally strong features the first in the model's order is named.
    place = F.array_position(F.array(*map(F.lit, FEATURES)), F.col("feature"))
    top = shap.join(scored.select("record_id", F.col("prediction").alias("label")), ["record_id", "label"]).groupBy(
        "record_id").agg(F.max_by("feature", F.struct(F.abs("value"), -place)).alias("top_feature"))
    names = F.broadcast(classes.select(F.col("label").alias("prediction"), F.col("diagnosis_label").alias("predicted_label")))
    return scored.join(names, "prediction", "left").join(top, "record_id", "left").select(
        "record_id", "prediction", "predicted_label", "probability",
        metrics.severity_band(F.col("prediction")).alias("band"), "top_feature")


def score_records(spark: SparkSession, folder: str, cohort: str = "review") -> DataFrame:
    """Score a cohort's records with ingested signals using the saved model."""
    m, path = saved_model(spark, folder)
    model, _, _, label_map = training.Modeling.load(spark, path)
    a = Archive.open(spark, folder)
    ids = cohort_lists.cohort_members(a.cohorts, cohort).select("record_id")
    rows = m.a.dataset.join(a.stored_ids.select("record_id"), "record_id", "left_semi").join(ids, "record_id", "left_semi")
    rows = features.align_features(rows, FEATURES)
    return score_cohort(model, rows, spark.read.parquet(f"{path}/background"), label_map)


def swap_feature_extractor(spark: SparkSession, folder: str,
                           choices: Sequence[Sequence[str]] = (("hr_metrics", "age"), ("hr_metrics",))) -> DataFrame:
    """Fit and save a model that starts from raw waveforms for each choice of feature families; load and compare it.

    The test side's raw lead II and age text are scored before saving and, in a
    new session, after loading; `same` tells whether both agree exactly.
    """
    m = training.Modeling.open(spark, folder)
    a = m.a
    raw = session.new_work_dir(spark, "raw-test-records")
    (a.lead("II").select("record_id", "samples").join(a.test_rows.select("record_id"), "record_id", "left_semi")
     .join(a.metadata.select("record_id", "age"), "record_id").write.parquet(raw))
    results = []
    for families in choices:
        extractor = WaveformFeatures(families=families)
        names = extractor.feature_names()
        fitted = forest.fit(a.train_rows, names, k=a.n_classes)
        model = PipelineModel(stages=[extractor, *fitted.stages])
        path = m.save(model, session.new_work_dir(spark, "waveform-model"), {"families": list(families), "sampling_rate": FS}, names)
        before = forest.probabilities(model, spark.read.parquet(raw), ("record_id",))
        other = spark.newSession()
        loaded, after = training.Modeling.load(other, path)[0], session.new_work_dir(spark, "loaded-scores")
        forest.probabilities(loaded, other.read.parquet(raw), ("record_id",)).write.parquet(after)
        old = before.select("record_id", F.struct("prediction", "probability").alias("before"))
        results.append(spark.read.parquet(after).join(old, "record_id").select(
            F.lit(",".join(families)).alias("families"), "record_id", "prediction", "probability",
            (F.struct("prediction", "probability") == F.col("before")).alias("same")))
    return reduce(DataFrame.unionByName, results)


def train_with_morphology(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the default forest beside those of one that also knows each lead's average beat, on the same test records.

    The extended feature table and model are written to the shared folder.
    """
    m = training.Modeling.open(spark, folder)
    shapes = morphology.morphology_features(morphology.beat_morphology(m.a.usable_files))
    names = [*FEATURES, *morphology.MORPHOLOGY_FEATURES]
    table = session.new_work_dir(spark, "extended-features")
    m.a.dataset.join(shapes, "record_id", "left").join(m.a.split.select("record_id", "side"), "record_id").write.parquet(table)
    rows = spark.read.parquet(table)
    model = forest.fit(rows.where("side = 'train'"), names, k=m.a.n_classes)
    m.save(model, session.new_work_dir(spark, "extended-model"), {"n_estimators": forest.N_ESTIMATORS}, names)

    def figures(scored: DataFrame, name: str) -> DataFrame:
        scored = session.cut_lineage(scored)
        macro = metrics.macro_scores(scored).unpivot(
            [], ["macro_precision", "macro_recall", "macro_f1", "balanced_accuracy", "clinical_score"], "metric", name)
        return macro.unionByName(metrics.critical_error_rate(scored).unpivot([], ["share_severe"], "metric", name))

    return figures(m.predict(), "heart_rate").join(
        figures(forest.probabilities(model, rows.where("side = 'test'")), "with_morphology"), "metric")


def summary_of(m: training.Modeling) -> DataFrame:
    """model_summary rows for the tuned settings: bootstrap stability and cross-validation of those settings."""
    settings = m.best
    importance = m.bootstrap_importance()
    cv = m.tuned_cv
    shown = {k: settings[k] for k in ("n_estimators", "max_depth", "min_samples_split", "class_weight")}
    return training.model_summary(m.spark, shown, FEATURES, training.importance_stability(importance), cv)


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Settings of the tuned forest, ranked importances and cross-validation mean ± std."""
    m = training.Modeling.open(spark, folder)
    return summary_of(m)


def develop(spark: SparkSession, folder: str, base: str | None = None) -> tuple[str, str, DataFrame]:
    """Snapshot to a tuned, explained, saved model. Returns (snapshot base, model path, summary rows)."""
    a = Archive(spark, folder)
    base = base or session.new_work_dir(spark, "snapshots")
    ingest.write_snapshot(a, base)
    sig, pat = ingest.read_snapshot(spark, base, a.cohorts, "development")
    dev = with_dataset(a, snapshot_dataset(sig, pat, a.taxonomy))
    labels.validate_taxonomy(dev.taxonomy)
    m = training.Modeling(spark, folder, dev)
    out = session.new_work_dir(spark, "development")
    profile.class_distribution(dev.dataset, dev.classes).write.parquet(f"{out}/class_distribution")
    profile.missing_summary(dev.dataset).write.parquet(f"{out}/missing_summary")
    profile.feature_skewness(dev.dataset).write.parquet(f"{out}/feature_skewness")
    profile.feature_correlation(dev.dataset).write.parquet(f"{out}/feature_correlation")
    m.grid_search().write.parquet(f"{out}/grid_search")
    best = m.best
    model = m.refit_best()
    summary = session.cut_lineage(summary_of(m))
    scored = forest.probabilities(model, dev.test_rows)
    write_evaluation(scored, f"{out}/test", None)
    path = f"{out}/model"
    m.save(model, path, {k: best[k] for k in ("n_estimators", "max_depth", "min_samples_split", "class_weight")})
    m.background().write.parquet(f"{path}/background")
    summary.coalesce(1).select(F.concat_ws("\t", "section", "name", "value")).write.text(f"{out}/model_summary")
    return base, path, summary


def developed(spark: SparkSession, folder: str) -> tuple[str, str, DataFrame]:
    """The session's development run of a folder (snapshot base, model path, summary), made once."""
    return Archive.shared(spark, folder, "developed", lambda: develop(spark, folder))


def develop_model(spark: SparkSession, folder: str) -> DataFrame:
    """Whole development job; returns the saved model's summary rows."""
    return developed(spark, folder)[2]


def validate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the validation cohort with the developed model, loaded from where it was saved."""
    base, path, _ = developed(spark, folder)
    a = Archive(spark, folder)
    model, _, _, label_map = training.Modeling.load(spark, path)
    sig, pat = ingest.read_snapshot(spark, base, a.cohorts, "validation")
    val = snapshot_dataset(sig, pat, a.taxonomy)
    scored = session.cut_lineage(forest.probabilities(model, val))
    report = training.validation_summary(scored, label_map)
    out = session.new_work_dir(spark, "validation")
    report.coalesce(1).select(F.concat_ws("\t", "section", "name", "value")).write.text(f"{out}/validation_summary")
    return report
