"""Model preparation, training, evaluation, explanation and table-scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.errors import SingleClassError
from churnwise.operators import evaluation as ev
from churnwise.operators import features as feat
from churnwise.operators import importance as imp
from churnwise.operators import labels as lab
from churnwise.operators.models import RULE_FOREST, ForestModel, ForestSettings, LinearModel, RuleModel, dealt_for_scoring
from churnwise.operators.ranking import stratified_folds, stratified_split as split_rows
from churnwise.operators.scaling import apply_scaler, fit_scaler, scaler_frame
from churnwise.operators.scoring import risk_verdict
from churnwise.plans import training
from churnwise.plans.feature_jobs import LIFETIME_TRAINING_SET_VIEW_SQL
from churnwise.plans.training import METRICS_SCHEMA, trained
from churnwise.profiles import DEFAULT_AS_OF, DISPLAY_NAMES, LIFETIME, LIFETIME_FEATURES, WEEKLY, WEEKLY_FEATURES
from churnwise.sources import tables
from churnwise.sources.store import output_path

KEYS = ["company_id", "customer_id"]

# Fixed-rule lifetime scorer: churn when recency exceeds 270 days; its score is
# the recency itself. Metrics and explanations over it are reproducible exactly.
RECENCY_RULE = RuleModel(LIFETIME_FEATURES, "days_since_last_order > 270", [0.2, 0.4, 0.2, 0.1, 0.1],
                         name="recency_rule")


def _training_set(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lab.lifetime_training_set(feat.lifetime_features(tables.summary(spark, data_dir), as_of))


def _ts_sql(body: str) -> str:
    return "WITH ts AS (" + LIFETIME_TRAINING_SET_VIEW_SQL + ")\n" + body


# ---- preparation ---------------------------------------------------------

def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """80/20 split of the lifetime training set with exact per-class test quotas."""
    return split_rows(_training_set(spark, data_dir), "churned", seed).select(*KEYS, "churned", "split")


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each lifetime feature over the training set."""
    return scaler_frame(spark, fit_scaler(_training_set(spark, data_dir), LIFETIME_FEATURES))


SCALER_FIT_SQL = _ts_sql("""
SELECT * FROM (VALUES
  ('days_since_last_order', 1, (SELECT avg(days_since_last_order) FROM ts), (SELECT CASE WHEN stddev_pop(days_since_last_order) = 0 THEN 1.0 ELSE stddev_pop(days_since_last_order) END FROM ts)),
  ('avg_order_count_weekly', 2, (SELECT avg(avg_order_count_weekly) FROM ts), (SELECT CASE WHEN stddev_pop(avg_order_count_weekly) = 0 THEN 1.0 ELSE stddev_pop(avg_order_count_weekly) END FROM ts)),
  ('avg_order_count_monthly', 3, (SELECT avg(avg_order_count_monthly) FROM ts), (SELECT CASE WHEN stddev_pop(avg_order_count_monthly) = 0 THEN 1.0 ELSE stddev_pop(avg_order_count_monthly) END FROM ts)),
  ('avg_order_total_weekly', 4, (SELECT avg(avg_order_total_weekly) FROM ts), (SELECT CASE WHEN stddev_pop(avg_order_total_weekly) = 0 THEN 1.0 ELSE stddev_pop(avg_order_total_weekly) END FROM ts)),
  ('avg_order_total_monthly', 5, (SELECT avg(avg_order_total_monthly) FROM ts), (SELECT CASE WHEN stddev_pop(avg_order_total_monthly) = 0 THEN 1.0 ELSE stddev_pop(avg_order_total_monthly) END FROM ts))
) t(feature, position, mean, scale)
""")


def scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime training set standardised with its own statistics."""
    rows = _training_set(spark, data_dir)
    stats = fit_scaler(rows, LIFETIME_FEATURES)
    return apply_scaler(rows.select(*KEYS, *LIFETIME_FEATURES), stats)


SCALER_APPLY_SQL = _ts_sql(", st AS (SELECT " + ", ".join(
    f"avg({f}) AS m{i}, CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS s{i}"
    for i, f in enumerate(LIFETIME_FEATURES)) + " FROM ts)\nSELECT company_id, customer_id, " + ", ".join(
    f"(CAST({f} AS DOUBLE) - m{i}) / s{i} AS {f}" for i, f in enumerate(LIFETIME_FEATURES)) + " FROM ts, st")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced sample weight of each class of the lifetime training set."""
    return ev.class_weights(_training_set(spark, data_dir))


CLASS_WEIGHTS_SQL = _ts_sql("""
SELECT churned, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM ts) AS DOUBLE) / (2 * count(*)) AS weight
FROM ts GROUP BY churned
""")


# ---- evaluation of the fixed-rule scorer ---------------------------------

def _recency_scored(spark, data_dir) -> DataFrame:
    return RECENCY_RULE.predict(_training_set(spark, data_dir)).withColumn(
        "score", F.col("days_since_last_order").cast("double"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by actual and predicted class for the recency-rule scorer."""
    return ev.confusion_matrix(_recency_scored(spark, data_dir))


_CM_CTE = """, cm AS (SELECT a.actual, p.predicted, CAST(count(ts.churned) AS BIGINT) AS rows
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN ts ON ts.churned = a.actual AND CAST(ts.days_since_last_order > 270 AS INTEGER) = p.predicted
GROUP BY a.actual, p.predicted)
"""
CONFUSION_MATRIX_SQL = _ts_sql(_CM_CTE + "SELECT actual, predicted, rows FROM cm")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class plus averages, for the recency-rule scorer."""
    return ev.classification_report(ev.confusion_matrix(_recency_scored(spark, data_dir)))


CLASSIFICATION_REPORT_SQL = _ts_sql(_CM_CTE + """
, c AS (SELECT
  CAST(sum(rows) FILTER (WHERE actual = 0 AND predicted = 0) AS DOUBLE) AS c00,
  CAST(sum(rows) FILTER (WHERE actual = 0 AND predicted = 1) AS DOUBLE) AS c01,
  CAST(sum(rows) FILTER (WHERE actual = 1 AND predicted = 0) AS DOUBLE) AS c10,
  CAST(sum(rows) FILTER (WHERE actual = 1 AND predicted = 1) AS DOUBLE) AS c11 FROM cm),
m AS (SELECT *,
  CASE WHEN c00 + c10 = 0 THEN 0 ELSE c00 / (c00 + c10) END AS p0,
  CASE WHEN c01 + c11 = 0 THEN 0 ELSE c11 / (c01 + c11) END AS p1,
  CASE WHEN c00 + c01 = 0 THEN 0 ELSE c00 / (c00 + c01) END AS r0,
  CASE WHEN c10 + c11 = 0 THEN 0 ELSE c11 / (c10 + c11) END AS r1,
  c00 + c01 AS s0, c10 + c11 AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
               CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (c00 + c11) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(s0 + s1 AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
                 (f0 * s0 + f1 * s1) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM f
""")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of recency as a churn score over the lifetime training set."""
    return ev.roc_auc(_recency_scored(spark, data_dir), "churned", "score")


ROC_AUC_SQL = _ts_sql("""
, r AS (SELECT churned, rank() OVER (ORDER BY days_since_last_order) AS lo,
               count(*) OVER (PARTITION BY days_since_last_order) AS ties FROM ts),
a AS (SELECT sum(lo + (ties - 1) / 2.0) FILTER (WHERE churned = 1) AS rank_sum,
             count(*) FILTER (WHERE churned = 1) AS pos, count(*) FILTER (WHERE churned = 0) AS neg FROM r)
SELECT (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) AS auc, CAST(pos AS BIGINT) AS positives,
       CAST(neg AS BIGINT) AS negatives FROM a
""")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of recency from a score histogram, without sorting rows."""
    return ev.roc_auc_binned(_recency_scored(spark, data_dir), "churned", "score")


# ---- training jobs -------------------------------------------------------

def _metrics(spark, result) -> DataFrame:
    return spark.createDataFrame([result.metrics_row()], METRICS_SCHEMA)


def train_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, split, scale, fit the 200-tree forest, evaluate and save the lifetime bundle."""
    return _metrics(spark, trained(spark, data_dir, "lifetime"))


def train_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same training for the weekly profile over trailing 12-week totals."""
    return _metrics(spark, trained(spark, data_dir, "weekly"))


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class of both trained models on their hold-out rows."""
    rows = [(name, *line) for name in ("lifetime", "weekly") for line in trained(spark, data_dir, name).report]
    return spark.createDataFrame(rows, "profile string, label string, precision double, recall double, f1 double, "
                                       "support bigint")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts about each profile's fitted forest, with its accuracy on its own training rows."""
    rows = []
    for name, profile in (("lifetime", LIFETIME), ("weekly", WEEKLY)):
        r = trained(spark, data_dir, name)
        train = r.split.where(F.col("split") == "train")
        train_acc = ev.accuracy(r.model.predict(train), "churned", "churn_prediction")
        rows.append((name, r.model.num_trees, list(profile.features), r.train_rows,
                     float(sum(r.model.importances())), train_acc))
    return spark.createDataFrame(rows, "profile string, trees int, features array<string>, training_rows bigint, "
                                       "importance_sum double, train_accuracy double")


def _importances(spark, data_dir) -> DataFrame:
    frames = []
    for name, profile in (("lifetime", LIFETIME), ("weekly", WEEKLY)):
        model = trained(spark, data_dir, name).model
        frames.append(imp.importance_frame(spark, profile.features, model.importances(), name))
    return frames[0].unionByName(frames[1])


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity-decrease importance of each feature in each trained forest."""
    return _importances(spark, data_dir)


def model_top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's two most important features with labels and shares of the pair."""
    return imp.top_factors(_importances(spark, data_dir), 2).select(
        "profile", "rank", "feature", "display_name", "importance", "share")


def _linear_model(spark, data_dir, profile) -> LinearModel:
    """Class-balanced logistic regression on the standardised training rows of a profile's forest."""
    r = trained(spark, data_dir, profile.name)
    train = r.split.where(F.col("split") == "train")
    counts = {int(x["churned"]): int(x["n"]) for x in
              train.groupBy("churned").agg(F.count(F.lit(1)).alias("n")).collect()}
    w = training.balanced_weight(sum(counts.values()), counts)
    weighted = train.withColumn("_weight", F.when(F.col("churned") == 1, F.lit(w[1])).otherwise(F.lit(w[0])))
    return imp.fit_linear(weighted, profile.name, profile.features, r.model.scaler)


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """|coefficient| of a class-balanced logistic regression on each profile's scaled training rows."""
    frames = [imp.importance_frame(spark, p.features, _linear_model(spark, data_dir, p).importances(), p.name)
              for p in (LIFETIME, WEEKLY)]
    return frames[0].unionByName(frames[1])


def linear_scoring(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score and explain active customers with a linear weekly model, loaded back from its saved bundle."""
    path = output_path(spark, data_dir, "linear_weekly")
    _linear_model(spark, data_dir, WEEKLY).save(spark, path)
    model = LinearModel.load(spark, path)
    scored = model.predict(feat.trailing_totals(tables.weekly(spark, data_dir), as_of))
    first, second = [F.lit(DISPLAY_NAMES[f]) for f in imp.top_factor_names(model.features, model.importances())]
    return scored.select(*KEYS, *WEEKLY_FEATURES, "churn_probability", "churn_prediction",
                         first.alias("top_factor_1"), second.alias("top_factor_2"))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement with the lifetime model's own predictions lost when each feature is shuffled."""
    model = trained(spark, data_dir, "lifetime").model
    return imp.permutation_importance(model, _training_set(spark, data_dir), list(LIFETIME_FEATURES), 10, 42)


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload both saved bundles and count rows scored differently from the originals."""
    out = []
    for name, profile, rows in (("lifetime", LIFETIME, _training_set(spark, data_dir)),
                                ("weekly", WEEKLY, lab.weekly_training_set(
                                    feat.trailing_totals(tables.weekly(spark, data_dir))))):
        r = trained(spark, data_dir, name)
        reloaded = ForestModel.load(spark, r.bundle_path)
        both = reloaded.predict(
            r.model.predict(dealt_for_scoring(rows)).withColumnRenamed("churn_probability", "_p0")
            .withColumnRenamed("churn_prediction", "_c0"))
        diff = both.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(~F.col("_p0").eqNullSafe(F.col("churn_probability"))
                                   | ~F.col("_c0").eqNullSafe(F.col("churn_prediction"))).alias("bad")).first()
        out.append((name, list(reloaded.features), reloaded.num_trees, int(diff["n"]), int(diff["bad"])))
    return spark.createDataFrame(out, "profile string, features array<string>, trees int, rows_scored bigint, "
                                      "mismatches bigint")


def cross_validated_auc(spark: SparkSession, data_dir: str, k: int = 5,
                        settings: ForestSettings = RULE_FOREST) -> DataFrame:
    """Forest ROC AUC on each of five stratified folds of the lifetime training set,
    plus their mean and population spread."""
    rows = lab.drop_incomplete(training.lifetime_labelled(spark, data_dir), list(LIFETIME_FEATURES) + ["churned"])
    folded = stratified_folds(rows, k, "churned", 42)
    results = []
    for fold in range(1, k + 1):
        train = folded.where(F.col("fold") != fold)
        test = folded.where(F.col("fold") == fold)
        counts = {int(x["churned"]): int(x["n"]) for x in
                  train.groupBy("churned").agg(F.count(F.lit(1)).alias("n")).collect()}
        if min(counts.get(0, 0), counts.get(1, 0)) < training.MIN_CLASS_ROWS:
            raise SingleClassError("each cross-validation training fold needs both classes")
        w = training.balanced_weight(sum(counts.values()), counts)
        train = train.withColumn("_weight", F.when(F.col("churned") == 1, F.lit(w[1])).otherwise(F.lit(w[0])))
        stats = fit_scaler(train, LIFETIME_FEATURES)
        model = ForestModel.fit(train, "lifetime", LIFETIME_FEATURES, stats, settings, "_weight")
        auc, pos, neg = ev.exact_auc(model.predict_once(test, ["churned", "churn_probability"]), "churned", "churn_probability")
        results.append((fold, pos + neg, auc))
    aucs = [a for _, _, a in results]
    mean = sum(aucs) / len(aucs)
    spread = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5
    out = [(f, n, a, None) for f, n, a in results] + [(0, sum(n for _, n, _ in results), mean, spread)]
    return spark.createDataFrame(out, "fold int, test_rows bigint, auc double, spread double")


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the lifetime forest on its hold-out rows: per probability
    decile, the mean predicted churn probability against the share labelled
    churned by the rule."""
    r = trained(spark, data_dir, "lifetime")
    test = r.model.predict(r.split.where(F.col("split") == "test"))
    return ev.calibration(test, "churned", "churn_probability")


# ---- scoring whole tables ------------------------------------------------

def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime-model class of every lifetime feature row (NULL when a feature is missing)."""
    model = trained(spark, data_dir, "lifetime").model
    features = feat.lifetime_features(tables.summary(spark, data_dir))
    return model.predict(features).select(*KEYS, "churn_prediction")


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime-model churn probability of every lifetime feature row."""
    model = trained(spark, data_dir, "lifetime").model
    features = feat.lifetime_features(tables.summary(spark, data_dir))
    return model.predict(features).select(*KEYS, "churn_probability", "churn_prediction")


def score_lifetime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, probability and risk verdict for every customer summary row."""
    model = trained(spark, data_dir, "lifetime").model
    features = feat.lifetime_features(tables.summary(spark, data_dir))
    return risk_verdict(model.predict(features)).select(*KEYS, "churn_probability", "churn_prediction", "risk")


def score_weekly_table(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly-model scores for every customer active in the trailing window."""
    model = trained(spark, data_dir, "weekly").model
    totals = dealt_for_scoring(feat.trailing_totals(tables.weekly(spark, data_dir), as_of))
    return risk_verdict(model.predict(totals)).select(*KEYS, *WEEKLY_FEATURES, "churn_probability",
                                                      "churn_prediction", "risk")


def at_risk_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: customers in the window, scored, predicted churners and their share."""
    scored = score_weekly_table(spark, data_dir)
    return (scored.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count("churn_prediction").alias("scored"),
        F.count_if(F.col("churn_prediction") == 1).alias("predicted_churners"))
        .withColumn("churn_share", F.try_divide(F.col("predicted_churners").cast("double"), F.col("scored"))))
