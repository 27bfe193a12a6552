"""Named jobs over an archive folder: each takes (spark, folder) and returns a DataFrame.

The folder holds the archive tables as Parquet (`ecg_headers`, `ecg_signals`,
`cohorts`, `condition_names`, `severity_taxonomy`). Jobs that write (snapshots,
models, reports) write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecglake import session
from ecglake.operators import beats, drift, features, labels, morphology, profile, sampling, signals
from ecglake.plans import training
from ecglake.plans.archive import Archive
from ecglake.schemas import LEADS
from ecglake.sources import cohorts as cohort_lists
from ecglake.sources import dictionary, records


# Record tree and ingest -------------------------------------------------------

def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scannable headers paired with waveform files; one chosen header per record id."""
    return Archive.open(spark, folder).scan


def header_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Age, sex, diagnosis codes and recording time from each chosen header."""
    return Archive.open(spark, folder).metadata


def ingest_waveforms(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve named leads of raw int16 samples per usable record."""
    return Archive.open(spark, folder).waveforms


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every scannable header that ingest skips, with the first reason that applies."""
    a = Archive.open(spark, folder)
    return a.outcome.where(F.col("status") != "stored").select("record_id", "header_path", F.col("status").alias("reason"))


def code_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """One display name per diagnosis code."""
    return Archive.open(spark, folder).code_names


def diagnosis_names(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis names per record, in code order; null when any code has no name."""
    return Archive.open(spark, folder).diagnosis_names


def diagnosis_code_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every diagnosis code with its name, group and record counts, to find codes that the taxonomy should cover."""
    a = Archive.open(spark, folder)
    return dictionary.code_census(a.labelled, a.code_names, a.taxonomy)


def lost_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Headers that another one with the same record id displaces: mere copies, unusable ones and lost recordings."""
    a = Archive.open(spark, folder)
    return records.lost_recordings(a.headers, a.signals, a.scan)


# Signals -----------------------------------------------------------------------

def select_lead(spark: SparkSession, folder: str, lead: str = "II") -> DataFrame:
    """One named lead of every ingested record; no rows for a name that isn't a lead."""
    return signals.select_lead(Archive.open(spark, folder).lead(lead if lead in LEADS else LEADS[0]), lead)


def detrend(spark: SparkSession, folder: str) -> DataFrame:
    return signals.detrend(Archive.open(spark, folder).waveforms)


def highpass(spark: SparkSession, folder: str) -> DataFrame:
    return signals.highpass(Archive.open(spark, folder).waveforms)


def lowpass(spark: SparkSession, folder: str) -> DataFrame:
    return signals.lowpass(Archive.open(spark, folder).waveforms)


def notch(spark: SparkSession, folder: str) -> DataFrame:
    return signals.notch(Archive.open(spark, folder).waveforms)


def clean_signals(spark: SparkSession, folder: str) -> DataFrame:
    return Archive.open(spark, folder).cleaned


def power_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    return signals.power_spectrum(Archive.open(spark, folder).waveforms)


def signal_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drift, mains hum and high-frequency noise of every lead, as shares of its power."""
    return signals.quality_report(Archive.open(spark, folder).waveforms)


def detect_r_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """R-peak positions of each record's cleaned lead II."""
    return signals.peak_rows(Archive.open(spark, folder).peaks)


def raw_filtered_pair(spark: SparkSession, folder: str) -> DataFrame:
    return signals.raw_and_clean(Archive.open(spark, folder).waveforms)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive.open(spark, folder)
    return signals.quality_sample(a.usable_files, a.stored_ids)


def record_lookup(spark: SparkSession, folder: str, record_id: str | None = None) -> DataFrame:
    """Cleaned leads of one record with its metadata; default the least ingested id."""
    a = Archive.open(spark, folder)
    stored = a.outcome.where(F.col("status") == "stored")
    if record_id is not None:
        stored = stored.where(F.col("record_id") == record_id)
    found = stored.agg(F.min(F.struct("record_id", "signal_path"))).first()[0]
    key, path = found or (record_id, None)
    # A literal path lets the scan skip all other waveform files' row groups.
    files = a.signals.where(F.col("path") == F.lit(path)).select(F.lit(key).alias("record_id"), "content")
    cleaned = signals.clean_signals(signals.decode_waveforms(files))
    meta = a.metadata.where(F.col("record_id") == F.lit(key)).select("record_id", "age", "sex", "diagnosis_code")
    return cleaned.join(meta, "record_id", "left").select("record_id", "lead", "values", "age", "sex", "diagnosis_code")


def limit_records(spark: SparkSession, folder: str, n: int | None = 100) -> DataFrame:
    return signals.limit_records(Archive.open(spark, folder).stored_ids, n)


# Beats and features ------------------------------------------------------------

def rr_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return beats.rr_intervals(Archive.open(spark, folder).peaks)


def valid_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return beats.valid_peaks(Archive.open(spark, folder).peaks)


def instant_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    return beats.instant_heart_rate(Archive.open(spark, folder).peaks)


def heart_rate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Archive.open(spark, folder).heart_rate


def feature_table(spark: SparkSession, folder: str, families=features.FAMILIES) -> DataFrame:
    a = Archive.open(spark, folder)
    return features.feature_table(a.heart_rate, a.metadata, families)


def attach_features(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive.open(spark, folder)
    return features.attach_features(a.metadata, a.heart_rate)


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Every patient with heart-rate features, age, diagnosis group and class index."""
    return Archive.open(spark, folder).dataset


def heart_rate_profile_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts and average rate features of each diagnosis group, all groups listed."""
    a = Archive.open(spark, folder)
    per = a.dataset.groupBy("diagnosis_label").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("mean_hr").alias("n_with_hr"),
        F.avg("median_hr").alias("avg_median_hr"),
        F.avg("mean_hr").alias("avg_mean_hr"),
        F.avg("std_hr").alias("avg_std_hr"),
    )
    return a.classes.join(per, "diagnosis_label", "left").select(
        "diagnosis_label", "label",
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.coalesce("n_with_hr", F.lit(0)).alias("n_with_hr"),
        "avg_median_hr", "avg_mean_hr", "avg_std_hr",
    )


# Labels, ages and cohorts ------------------------------------------------------

def severity_label(spark: SparkSession, folder: str) -> DataFrame:
    return Archive.open(spark, folder).labelled.select("record_id", "diagnosis_label", "label")


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive.open(spark, folder)
    return labels.encode_labels(a.labelled.select("record_id", "diagnosis_label"), a.taxonomy)


def coerce_age(spark: SparkSession, folder: str) -> DataFrame:
    return Archive.open(spark, folder).ages


def age_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.age_split(Archive.open(spark, folder).ages)


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    return features.age_bands(Archive.open(spark, folder).ages)


def cohort_filter(spark: SparkSession, folder: str, cohort: str | None = "development") -> DataFrame:
    return Archive.open(spark, folder).cohort(cohort).select("record_id", "listed_at")


def cohort_overlap(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive.open(spark, folder)
    return cohort_lists.cohort_overlap(a.cohorts, a.stored_ids)



def unclassified_code_sets(spark: SparkSession, folder: str, min_count: int = 4) -> DataFrame:
    """Whole code lists of records labelled Others, kept when seen more than min_count times."""
    a = Archive.open(spark, folder)
    return labels.unclassified_code_sets(a.labelled, min_count)


# Cohort profiles ----------------------------------------------------------------

def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    a = Archive.open(spark, folder)
    return profile.class_distribution(a.dataset, a.classes)


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_summary(Archive.open(spark, folder).dataset)


def missing_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_by_class(Archive.open(spark, folder).dataset)


def feature_skewness(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_skewness(Archive.open(spark, folder).dataset)


def class_density(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_density(Archive.open(spark, folder).dataset)


def feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_medians(Archive.open(spark, folder).dataset)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_feature_quantiles(Archive.open(spark, folder).dataset)


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_correlation(Archive.open(spark, folder).dataset)


def box_statistics(spark: SparkSession, folder: str, by_age_group: bool = True) -> DataFrame:
    """Box statistics by diagnosis group and age group, with age filled as imputation fills it."""
    a = Archive.open(spark, folder)
    filled = sampling.fill_medians(a.dataset, {"age": a.train_medians["age"]})
    return profile.box_statistics(filled, features.age_split(a.ages) if by_age_group else None)


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    """The heart-rate-only feature table projected onto the model's six features."""
    a = Archive.open(spark, folder)
    return features.align_features(features.feature_table(a.heart_rate, a.metadata, ("hr_metrics",)))


# Sampling and preprocessing -------------------------------------------------------

def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the labelled dataset, stratified by class."""
    return Archive.open(spark, folder).split.select("record_id", F.col("label").cast("int"), "side")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five class-stratified folds over the train side."""
    return training.Modeling.open(spark, folder).folds.select("record_id", F.col("label").cast("int"), "fold")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights over the train side."""
    return sampling.class_weights(Archive.open(spark, folder).train_rows)


def bootstrap_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty seeded bootstrap replicates of the train side."""
    return training.Modeling.open(spark, folder).bootstrap_sample()


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset features with gaps filled by train-side medians."""
    return training.Modeling.open(spark, folder).imputed()


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed features z-scored with train-side population statistics."""
    return training.Modeling.open(spark, folder).scaled()


# Model ---------------------------------------------------------------------------

def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the default pipeline on the train side, save it, and return its feature importances."""
    m = training.Modeling.open(spark, folder)
    m.save(m.model, session.new_work_dir(spark, "model"), {"n_estimators": 100, "max_depth": None})
    return m.feature_importance()


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Class and probabilities of the test side from the default pipeline."""
    return training.Modeling.open(spark, folder).predict()


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted pipeline with its side tables, load it in a new session and compare scores."""
    m = training.Modeling.open(spark, folder)
    path = m.save(m.model, session.new_work_dir(spark, "model"))
    before = m.predict().select("record_id", F.col("prediction").alias("p0"), F.col("probability").alias("q0"))
    other = spark.newSession()
    loaded, _, _, _ = training.Modeling.load(other, path)
    after = m.predict(loaded)
    return after.join(before, "record_id").select(
        "record_id", "prediction", "probability",
        ((F.col("prediction") == F.col("p0")) & (F.col("probability") == F.col("q0"))).alias("same"),
    )


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold train and test scores of the default forest."""
    return training.Modeling.open(spark, folder).cross_validate()


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    return training.cv_summary(cross_validate(spark, folder))


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold scores of every tuning candidate; the best is refitted and saved."""
    m = training.Modeling.open(spark, folder)
    grid = session.cut_lineage(m.grid_search())
    best = m.best
    m.save(m.refit_best(), session.new_work_dir(spark, "tuned-model"), best)
    return grid.drop("candidate")


def param_performance(spark: SparkSession, folder: str) -> DataFrame:
    return training.param_performance(training.Modeling.open(spark, folder).grid_search())


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    return training.best_candidate(training.Modeling.open(spark, folder).grid_search())


def bootstrap_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importances of one unweighted forest per bootstrap replicate, tuned settings."""
    return training.Modeling.open(spark, folder).bootstrap_importance()


def importance_stability(spark: SparkSession, folder: str) -> DataFrame:
    return training.importance_stability(session.cut_lineage(bootstrap_importance(spark, folder)))


def importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Features by falling mean importance over the bootstrap replicates."""
    return training.importance_ranking(session.cut_lineage(bootstrap_importance(spark, folder)))


def rank_stability(spark: SparkSession, folder: str) -> DataFrame:
    return training.rank_stability(bootstrap_importance(spark, folder))


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    return training.Modeling.open(spark, folder).pca_projection()


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    return training.Modeling.open(spark, folder).pca_loadings()


def decision_grid(spark: SparkSession, folder: str) -> DataFrame:
    return training.Modeling.open(spark, folder).decision_grid()


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interventional Shapley values of the test side against a 100-row train background."""
    return training.Modeling.open(spark, folder).shap_values()


def beat_morphology(spark: SparkSession, folder: str) -> DataFrame:
    """PR interval, QRS width and ST level of every recording's leads."""
    return morphology.beat_morphology(signals.spread(Archive.open(spark, folder).usable_files))


def feature_drift(spark: SparkSession, folder: str, cohort: str = "development") -> DataFrame:
    """Distance of each month's arriving records from a cohort's, per feature."""
    a = Archive.open(spark, folder)
    months = a.scan.where("chosen").select("record_id", F.date_format("header_modified_at", "yyyy-MM").alias("month"))
    return drift.feature_drift(a.dataset, months, cohort_lists.cohort_members(a.cohorts, cohort))


def update_cohorts(spark: SparkSession, folder: str, base: str | None = None, seed: int = sampling.SEED) -> DataFrame:
    """Place every ingested record in 'development' or 'validation' and write both lists as a new cohorts table."""
    a = Archive.open(spark, folder)
    records = a.labelled.join(a.stored_ids.select("record_id"), "record_id", "left_semi")
    placed = session.cut_lineage(sampling.place_in_cohorts(records, a.cohorts, seed=seed))
    listed = a.cohorts.groupBy("record_id", "cohort").agg(F.min("listed_at").alias("listed_at"))
    placed.select("record_id", "cohort").join(listed, ["record_id", "cohort"], "left").select(
        "record_id", "cohort", F.coalesce("listed_at", F.current_timestamp()).alias("listed_at")).write.parquet(
        f"{base or session.new_work_dir(spark, 'cohorts')}/cohorts.parquet")
    return placed
