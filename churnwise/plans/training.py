"""Training a churn model for a profile, end to end.

Steps: count labelled rows and the churn rate (before any drop), drop rows
with a missing feature or label, split 80/20 with exact per-class test quotas,
fit the scaler on training rows only, weight rows by class balance, fit the
forest, evaluate on the hold-out rows and save the bundle. Only bounded
numbers reach the driver: counts, scaler statistics, metrics and the fitted
trees.

Training dominates run time, so a trained model is kept per Spark
application, profile, report date, settings and content of its input table, and
the jobs that need a model share it. Each such training has its own bundle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.errors import EmptyInputError, SingleClassError
from churnwise.operators import evaluation as ev
from churnwise.operators import features as feat
from churnwise.operators import labels as lab
from churnwise.operators.models import RULE_FOREST, ForestModel, ForestSettings
from churnwise.operators.ranking import stratified_split
from churnwise.operators.scaling import fit_scaler
from churnwise.profiles import DEFAULT_AS_OF, LIFETIME, WEEKLY, Profile
from churnwise.session import checkpoint_root
from churnwise.sources import tables
from churnwise.sources.store import dataset_tag, output_path, overwrite_table, table_version

LABEL = "churned"
MIN_CLASS_ROWS = 2


@dataclass
class TrainingResult:
    profile: str
    model: ForestModel
    bundle_path: str
    rows_fetched: int
    churn_rate: float
    rows_kept: int
    train_rows: int
    test_rows: int
    test_churned: int
    accuracy: float
    roc_auc: float
    confusion: dict = field(default_factory=dict)
    split: DataFrame | None = None
    report: list = field(default_factory=list)  # per-class precision, recall, F1 and support on the hold-out rows

    def metrics_row(self):
        return (self.rows_fetched, self.churn_rate, self.rows_kept, self.train_rows, self.test_rows,
                self.test_churned, self.accuracy, self.roc_auc)


METRICS_SCHEMA = ("rows_fetched bigint, churn_rate double, rows_kept bigint, train_rows bigint, "
                  "test_rows bigint, test_churned bigint, accuracy double, roc_auc double")


def balanced_weight(train_rows: int, class_rows: dict) -> dict:
    """Per-class weight: training rows / (classes x the class's training rows)."""
    k = len(class_rows)
    return {c: train_rows / (k * n) for c, n in class_rows.items()}


def _split_labelled(labelled: DataFrame, profile: Profile, seed: int, test_fraction: float) -> tuple:
    """Number of labelled rows, their churn rate, and the complete ones split into train and test."""
    head = labelled.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("rate")).first()
    if head["n"] == 0:
        raise EmptyInputError(f"no {profile.name} feature rows to train on")
    kept = lab.drop_incomplete(labelled, [*profile.features, LABEL])
    return int(head["n"]), float(head["rate"]), stratified_split(kept, LABEL, seed, test_fraction)


def train_profile(spark: SparkSession, labelled: DataFrame, profile: Profile, bundle_path: str,
                  settings: ForestSettings = ForestSettings(), seed: int = 42,
                  test_fraction: float = 0.2) -> TrainingResult:
    """Train, evaluate and save a forest bundle from rule-labelled feature rows."""
    checkpoint_root(spark)
    features = list(profile.features)
    # Counted, ranked and split from one computation of the features.
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows_fetched, churn_rate, split = _split_labelled(labelled, profile, seed, test_fraction)
    finally:
        labelled.unpersist()
    counts = {(r["split"], r[LABEL]): int(r["n"]) for r in
              split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    train_class = {c: counts.get(("train", c), 0) for c in (0, 1)}
    if min(train_class.values()) < MIN_CLASS_ROWS:
        raise SingleClassError(f"{profile.name} training needs at least {MIN_CLASS_ROWS} training rows of each "
                               f"class, found {train_class}")
    train_rows = sum(train_class.values())
    test_rows = counts.get(("test", 0), 0) + counts.get(("test", 1), 0)
    weights = balanced_weight(train_rows, train_class)
    train = (split.where(F.col("split") == "train")
             .withColumn("_weight", F.when(F.col(LABEL) == 1, F.lit(weights[1])).otherwise(F.lit(weights[0]))))
    scaler = fit_scaler(train, features)
    model = ForestModel.fit(train, profile.name, features, scaler, settings.for_rows(train_rows), weight_col="_weight", label=LABEL)
    model.save(spark, bundle_path)
    # Hold-out predictions feed both the confusion counts and the AUC.
    test = model.predict_once(split.where(F.col("split") == "test"), [LABEL, "churn_probability", "churn_prediction"])
    cells = ev.confusion_matrix(test, LABEL).collect()
    cm = {(r["actual"], r["predicted"]): int(r["rows"]) for r in cells}
    report = ev.classification_report(spark.createDataFrame(cells, "actual int, predicted int, rows bigint"))
    overwrite_table(report, bundle_path.rstrip("/") + "/report")
    acc = (cm[(0, 0)] + cm[(1, 1)]) / test_rows if test_rows else None
    auc = None
    if counts.get(("test", 0), 0) and counts.get(("test", 1), 0):
        auc = ev.exact_auc(test, LABEL, "churn_probability")[0]
    return TrainingResult(profile.name, model, bundle_path, rows_fetched, churn_rate,
                          sum(counts.values()), train_rows, test_rows, counts.get(("test", 1), 0),
                          acc, auc, cm, split, [tuple(r) for r in report.collect()])


def lifetime_labelled(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lab.with_lifetime_label(feat.lifetime_features(tables.summary(spark, data_dir), as_of),
                                   LIFETIME.rule)


def weekly_labelled(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lab.with_weekly_label(feat.trailing_totals(tables.weekly(spark, data_dir), as_of), WEEKLY.rule)


def forecast_labelled(spark: SparkSession, data_dir: str, cutoff: dt.date) -> DataFrame:
    """Trailing totals at the cutoff, labelled by what each customer did in the 12 weeks after it."""
    dates = spark.createDataFrame([(cutoff,)], "report_date date")
    return feat.totals_with_outcome(feat.weeks_around(tables.weekly(spark, data_dir), [cutoff]), dates).drop("report_date")


_TRAINED: dict = {}


def _once(spark: SparkSession, data_dir: str, name: str, table: str, profile: Profile, as_of, settings: ForestSettings,
          labelled: Callable) -> TrainingResult:
    version = dataset_tag(repr((table_version(spark, tables.table_path(data_dir, table)), str(as_of), settings)))
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), name, version)
    if key not in _TRAINED:
        path = output_path(spark, data_dir, f"model_{name}_{version}")
        _TRAINED[key] = train_profile(spark, labelled(spark, data_dir, as_of), profile, path, settings)
    return _TRAINED[key]


def trained(spark: SparkSession, data_dir: str, profile_name: str, as_of=DEFAULT_AS_OF,
            settings: ForestSettings = RULE_FOREST) -> TrainingResult:
    """The model of a profile trained on `data_dir`, trained once per application."""
    table, profile, labelled = {"lifetime": ("customer_tx_summary", LIFETIME, lifetime_labelled),
                                "weekly": ("customer_tx_weekly", WEEKLY, weekly_labelled)}[profile_name]
    return _once(spark, data_dir, profile_name, table, profile, as_of, settings, labelled)


def trained_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date,
                     settings: ForestSettings = ForestSettings()) -> TrainingResult:
    """The weekly model that learned from what customers did after the cutoff, trained once per application."""
    return _once(spark, data_dir, "forecast", "customer_tx_weekly", WEEKLY, cutoff, settings, forecast_labelled)
