"""The archive's derived tables, wired once per job.

`Archive` holds the raw tables of one folder and builds each derived table on
first use: the scan, patient metadata, ingest outcome, decoded and cleaned
leads, peaks, heart-rate metrics and the labelled dataset. Everything is a lazy
DataFrame; only `prepare_dataset` is materialised, because training,
profiling and scoring all reuse it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecglake import session
from ecglake.operators import beats, features, labels, sampling, signals
from ecglake.schemas import DEFAULT_ROOT, FEATURES, FS, HR_FEATURES
from ecglake.sources import cohorts as cohort_lists
from ecglake.sources import dictionary, records

# Rows per Arrow batch sent to the Python kernels; one row is a whole lead.
ARROW_BATCH_ROWS = 256

# Bytes per Arrow batch: a waveform file holds all leads, so far fewer of them make a batch.
ARROW_BATCH_BYTES = 4 << 20


def tune_session(spark: SparkSession) -> None:
    """Session settings for waveform rows: small Arrow batches, AQE, UTC; ships the package to workers."""
    session.ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(ARROW_BATCH_ROWS))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_OPEN: dict = {}


def forget(spark: SparkSession | None = None) -> None:
    """Drop the shared derived tables of every archive opened in this process (or in one session)."""
    for key in [k for k in _OPEN if spark is None or k[0] == id(spark)]:
        del _OPEN[key]


class Archive:
    """Derived tables of one archive folder.

    `Archive.open` shares one instance per (session, folder, root), so the
    jobs of a session reuse the dataset, split and models they materialise;
    the archive's tables are treated as unchanging while it is open.
    """

    @classmethod
    def open(cls, spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> "Archive":
        return cls._shared(spark, (folder, root, "archive"), lambda: cls(spark, folder, root))

    @staticmethod
    def shared(spark: SparkSession, folder: str, name: str, make):
        """A per-session object for this folder, made once by make()."""
        return Archive._shared(spark, (folder, DEFAULT_ROOT, name), make)

    @staticmethod
    def _shared(spark: SparkSession, what: tuple, make):
        key = (id(spark), spark.sparkContext.applicationId, *what)
        held = _OPEN.get(key)
        if held is None or held[0] is not spark:
            _OPEN[key] = (spark, make())
        return _OPEN[key][1]

    def __init__(self, spark: SparkSession, folder: str, root: str = DEFAULT_ROOT, taxonomy: DataFrame | None = None,
                 tables: dict[str, DataFrame] | None = None):
        tune_session(spark)
        self.spark = spark
        self.folder = folder
        self.root = root
        given = tables or {}

        def table(name: str) -> DataFrame:
            return given[name] if name in given else session.read_table(spark, folder, name)

        self.headers = table("ecg_headers")
        self.signals = table("ecg_signals")
        self.cohorts = table("cohorts")
        self.condition_names = table("condition_names")
        self.taxonomy = taxonomy if taxonomy is not None else table("severity_taxonomy")

    @cached_property
    def scan(self) -> DataFrame:
        """The header listing paired with waveform files (one narrow row per header), persisted once."""
        return session.cut_lineage(records.scan_records(self.headers, self.signals, self.root))

    @cached_property
    def repeated(self) -> DataFrame:
        """Record ids held by several headers, with their chosen path (a small table), persisted once."""
        return session.cut_lineage(records.repeated_ids(self.scan))

    @cached_property
    def metadata(self) -> DataFrame:
        """Parsed fields of each chosen header (one row per record), persisted once."""
        return session.cut_lineage(records.header_metadata(self.headers, self.scan, self.root, self.repeated))

    @cached_property
    def outcome(self) -> DataFrame:
        """Ingest status of every scannable header (one narrow row each), persisted once."""
        return session.cut_lineage(records.ingest_outcome(self.scan, self.signals))

    @cached_property
    def stored_ids(self) -> DataFrame:
        return self.outcome.where(F.col("status") == "stored").select("record_id", "n_samples")

    @cached_property
    def usable_files(self) -> DataFrame:
        """(record_id, content) of ingested records.

        Filtered narrowly on the waveform table against small exception tables
        when they fit in a broadcast; otherwise joined with the stored keys.
        """
        narrow = records.stored_waveform_files(self.scan, self.signals, self.root, repeated=self.repeated)
        if narrow is not None:
            return narrow
        keys = self.outcome.where(F.col("status") == "stored").select("record_id", "signal_path")
        content = self.signals.select(F.col("path").alias("signal_path"), "content")
        return content.join(keys, "signal_path").select("record_id", "content")

    @cached_property
    def waveforms(self) -> DataFrame:
        return signals.decode_waveforms(self.usable_files)

    def lead(self, name: str = "II") -> DataFrame:
        return signals.decode_waveforms(self.usable_files, (name,))

    @cached_property
    def cleaned(self) -> DataFrame:
        return signals.clean_signals(self.waveforms)

    @cached_property
    def peaks(self) -> DataFrame:
        """(record_id, fs, n_samples, peaks) from lead II, decoded and cleaned in one task."""
        return signals.peaks_from_files(self.usable_files, "II")

    @cached_property
    def heart_rate(self) -> DataFrame:
        return beats.heart_rate_metrics(self.peaks)

    @cached_property
    def code_names(self) -> DataFrame:
        return dictionary.code_dictionary(self.condition_names)

    @cached_property
    def diagnosis_names(self) -> DataFrame:
        """Display names of each record's codes, persisted once."""
        return session.cut_lineage(dictionary.diagnosis_names(self.metadata, self.code_names))

    @cached_property
    def ages(self) -> DataFrame:
        return features.coerce_age(self.metadata)

    @cached_property
    def labelled(self) -> DataFrame:
        return labels.severity_label(self.metadata.select("record_id", "diagnosis_code"), self.taxonomy)

    @cached_property
    def dataset(self) -> DataFrame:
        """Every patient with features, group name and class index, materialised once."""
        attached = features.attach_features(self.metadata, self.heart_rate)
        lab = self.labelled.select("record_id", "diagnosis_label", "label")
        joined = attached.join(lab, "record_id").select(
            "record_id", *HR_FEATURES, "age", "diagnosis_label", "label"
        )
        return session.cut_lineage(joined)

    @cached_property
    def split(self) -> DataFrame:
        """(record_id, label, side): the seeded, stratified 80/20 split of the dataset."""
        return session.cut_lineage(sampling.stratified_split(self.dataset.select("record_id", "label")))

    @cached_property
    def train_rows(self) -> DataFrame:
        """Dataset rows on the train side."""
        return self.dataset.join(self.split.where(F.col("side") == "train").select("record_id"), "record_id", "left_semi")

    @cached_property
    def test_rows(self) -> DataFrame:
        """Dataset rows on the test side."""
        return self.dataset.join(self.split.where(F.col("side") == "test").select("record_id"), "record_id", "left_semi")

    @cached_property
    def train_medians(self) -> dict:
        """Exact feature medians over the train side only."""
        return sampling.medians(self.train_rows, FEATURES)

    @cached_property
    def imputed_dataset(self) -> DataFrame:
        """Every dataset row with missing features filled by the train-side medians."""
        return sampling.fill_medians(self.dataset, self.train_medians)

    @cached_property
    def classes(self) -> DataFrame:
        return labels.class_names(self.taxonomy)

    @cached_property
    def n_classes(self) -> int:
        """Number of classes of the archive's taxonomy."""
        return labels.validate_taxonomy(self.taxonomy)

    def cohort(self, name: str | None) -> DataFrame:
        return cohort_lists.cohort_filter(self.metadata.select("record_id"), self.cohorts, name)


__all__ = ["Archive", "FS", "tune_session"]
