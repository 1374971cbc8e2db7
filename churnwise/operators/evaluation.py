"""Classification metrics as small DataFrames.

Confusion counts come from one global aggregation; the per-class report is
derived from those four numbers. The exact ROC AUC is the rank-sum
(Mann-Whitney) statistic computed from a distributed sort with exact integer
sums, so tied scores count one half and the only rounding is one division.
The binned AUC needs no sort at all: it histograms scores into fixed bins.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.errors import SingleClassError


def confusion_matrix(df: DataFrame, label: str = "churned", prediction: str = "churn_prediction") -> DataFrame:
    """Exactly four rows (actual, predicted, rows), zeros included."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    counts = df.agg(*[F.count_if((F.col(label) == a) & (F.col(prediction) == p)).alias(f"c{a}{p}")
                      for a, p in cells])
    arr = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                             F.col(f"c{a}{p}").cast("bigint").alias("rows")) for a, p in cells])
    return counts.select(F.inline(arr))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted averages. Any 0/0 is 0; no sample weights."""
    c = confusion.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("rows"))
                              .otherwise(0)).cast("double").alias(f"c{a}{p}")
                        for a in (0, 1) for p in (0, 1)])

    def div(x, y):
        return F.coalesce(F.try_divide(x, y), F.lit(0.0))

    support = {0: F.col("c00") + F.col("c01"), 1: F.col("c10") + F.col("c11")}
    predicted = {0: F.col("c00") + F.col("c10"), 1: F.col("c01") + F.col("c11")}
    tp = {0: F.col("c00"), 1: F.col("c11")}
    prec = {k: div(tp[k], predicted[k]) for k in (0, 1)}
    rec = {k: div(tp[k], support[k]) for k in (0, 1)}
    f1 = {k: div(2 * prec[k] * rec[k], prec[k] + rec[k]) for k in (0, 1)}
    total = support[0] + support[1]

    def row(lbl, p, r, f, s):
        return F.struct(F.lit(lbl).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    null = F.lit(None).cast("double")
    rows = [row(str(k), prec[k], rec[k], f1[k], support[k]) for k in (0, 1)]
    rows.append(row("accuracy", null, null, div(tp[0] + tp[1], total), total))
    rows.append(row("macro avg", (prec[0] + prec[1]) / 2, (rec[0] + rec[1]) / 2, (f1[0] + f1[1]) / 2, total))
    rows.append(row("weighted avg",
                    div(prec[0] * support[0] + prec[1] * support[1], total),
                    div(rec[0] * support[0] + rec[1] * support[1], total),
                    div(f1[0] * support[0] + f1[1] * support[1], total), total))
    return c.select(F.inline(F.array(*rows)))


def class_counts(df: DataFrame, label: str = "churned") -> tuple:
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def exact_auc(df: DataFrame, label: str = "churned", score: str = "score") -> tuple:
    """(auc, positives, negatives): the exact area under the ROC curve.

    AUC = (R - P(P+1)/2) / (P N), where R is the positives' rank sum with tied
    scores sharing their mid-rank. Ranks come from a distributed sort
    (range partitioning; ties spread by a salt), tie groups from one
    aggregation per distinct score, and 2R is summed as an exact integer, so
    the only rounding is the final division. Rows with a NULL score or label
    are left out. Fails when a class is absent.
    """
    rows = df.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("int").alias("_y")).where(
        F.col("_s").isNotNull() & F.col("_y").isNotNull())
    pos, neg = class_counts(rows, "_y")
    if pos == 0 or neg == 0:
        raise SingleClassError(f"ROC AUC needs both classes (positives={pos}, negatives={neg})")
    from churnwise.operators.ranking import rank_within
    ranked = rank_within(rows, ["_s"], name="_order")
    ties = ranked.groupBy("_s").agg(F.min("_order").alias("lo"), F.count(F.lit(1)).alias("c"),
                                    F.count_if(F.col("_y") == 1).alias("p"))
    wide = T.DecimalType(38, 0)
    # Twice the positives' 1-based mid-rank sum: p x (2 lo + c + 1) per tie group.
    twice_r = ties.agg(F.sum(F.col("p").cast(wide) * (2 * F.col("lo") + F.col("c") + 1).cast(wide))).first()[0]
    numerator = int(twice_r) - pos * (pos + 1)
    return numerator / (2 * pos * neg), pos, neg


def evaluator_auc(df: DataFrame, label: str = "churned", score: str = "score") -> float:
    """Spark ML's area under ROC (trapezoids over the full ROC curve)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label",
                                              metricName="areaUnderROC", numBins=0)
    scored = df.select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    return float(evaluator.evaluate(scored))


def roc_auc(df: DataFrame, label: str = "churned", score: str = "score") -> DataFrame:
    auc, pos, neg = exact_auc(df, label, score)
    spark = df.sparkSession
    return spark.createDataFrame([(auc, pos, neg)], "auc double, positives bigint, negatives bigint")


def roc_auc_binned(df: DataFrame, label: str = "churned", score: str = "score", bins: int = 10_000) -> DataFrame:
    """Approximate AUC from a fixed-width score histogram, without sorting rows.

    Scores share a bin only when they lie within (max - min) / bins of each
    other; pairs inside one bin count one half, exactly like ties. The
    histogram has at most `bins` rows, so the cumulative pass over it runs on
    a bounded table.
    """
    s = F.col(score).cast("double")
    stats = df.agg(F.min(s).alias("lo"), F.max(s).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    pos, neg = class_counts(df, label)
    if pos == 0 or neg == 0:
        raise SingleClassError(f"ROC AUC needs both classes (positives={pos}, negatives={neg})")
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((s - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    hist = (df.where(s.isNotNull()).groupBy(b.alias("bin"))
            .agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")))
    from pyspark.sql import Window
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    area = (hist.withColumn("n_below", F.coalesce(F.sum("n").over(below), F.lit(0)))
            .agg(F.sum(F.col("p") * (F.col("n_below") + F.col("n") * 0.5)).alias("a")))
    return area.select((F.col("a") / F.lit(float(pos) * float(neg))).alias("auc"),
                       F.lit(pos).cast("bigint").alias("positives"), F.lit(neg).cast("bigint").alias("negatives"))


def class_weights(df: DataFrame, label: str = "churned") -> DataFrame:
    """Balanced weights: all rows / (2 x the class's rows), one row per class present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window
    total = F.sum("rows").over(Window.partitionBy())
    return (counts.select(F.col(label).cast("int").alias(label), "rows",
                          (total.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight")))


def accuracy(df: DataFrame, label: str = "churned", prediction: str = "churn_prediction") -> float:
    row = df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else None


def calibration(scored: DataFrame, label: str = "churned", probability: str = "churn_probability",
                bins: int = 10) -> DataFrame:
    """Per probability bin (equal width over [0, 1]): rows, mean predicted
    probability and the share actually labelled 1. A well-calibrated model
    has the two close in every bin. One aggregation with at most `bins`
    groups."""
    p = F.col(probability).cast("double")
    b = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int")
    return (scored.where(p.isNotNull() & F.col(label).isNotNull())
            .groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_probability"),
                 F.avg(F.col(label).cast("double")).alias("churn_share"))
            .select((F.col("bin") + 1).alias("decile"), (F.col("bin") / F.lit(float(bins))).alias("lower"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
                    "rows", "mean_probability", "churn_share"))
