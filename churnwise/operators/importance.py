"""Feature importance and the model's top factors.

Three measures, in the order a scorer prefers them: the forest's normalised
impurity decrease, the absolute coefficients of a linear model, and
permutation importance (agreement with the model's own predictions lost when
one feature's values are shuffled across rows). Importances describe the
model, not a customer, so top factors are computed once per model.
"""

from __future__ import annotations

import math
import random

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.names import display_name
from churnwise.operators.models import LinearModel, forest_tasks
from churnwise.operators.ranking import row_index
from churnwise.operators.scaling import ScalerStats, apply_scaler


def importance_frame(spark: SparkSession, features, importances, profile: str | None = None) -> DataFrame:
    """(profile, feature, position, importance) from a model's importances (one row per feature)."""
    rows = [(profile, f, i + 1, float(v)) for i, (f, v) in enumerate(zip(features, importances))]
    df = spark.createDataFrame(rows, "profile string, feature string, position int, importance double")
    return df if profile is not None else df.drop("profile")


def top_factors(importances: DataFrame, k: int = 2, partition: str | None = "profile") -> DataFrame:
    """The k largest importances per model, ties in manifest order, with their
    share of the k importances' total (NULL when that total is 0)."""
    keys = [partition] if partition and partition in importances.columns else []
    order = Window.partitionBy(*keys).orderBy(F.desc("importance"), F.asc("position"))
    ranked = importances.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    total = F.sum("importance").over(Window.partitionBy(*keys))
    return (ranked.withColumn("share", F.try_divide(F.col("importance") * 100.0, F.nullif(total, F.lit(0.0))))
            .withColumn("display_name", display_name(F.col("feature")))
            .select(*keys, F.col("rank").cast("int").alias("rank"), "feature", "display_name", "importance", "share"))


def top_factor_names(features, importances, k: int = 2) -> list:
    """The k most important feature names, ties in manifest order (driver-side,
    over one value per feature)."""
    order = sorted(range(len(features)), key=lambda i: (-importances[i], i))
    return [features[i] for i in order[:k]]


def customer_factors(scored: DataFrame, model, keys, k: int = 2) -> DataFrame:
    """The k features that drive each row's own churn probability.

    scored holds `keys`, the model's features and its `churn_probability`. A feature's impact is that
    probability minus the model's for the same row with just this feature at its training mean. Returns
    one row per key and rank: feature, display_name, value, impact and churn_probability; greatest
    impact first, ties in manifest order. Rows are scored again in place, so nothing is shuffled.
    """
    features = list(model.features)
    rows = scored.select(*keys, *features, F.col("churn_probability").alias("_own"))
    for i, (feature, mean) in enumerate(zip(features, model.scaler.means)):
        moved = rows.withColumns({"_value": F.col(feature), feature: F.lit(mean)})
        rows = (model.predict(moved).withColumns({f"_impact{i}": F.col("_own") - F.col("churn_probability"), feature: F.col("_value")})
                .drop("_value", "churn_probability", "churn_prediction"))
    found = F.array(*[F.struct((-F.col(f"_impact{i}")).alias("less"), F.lit(i).alias("position"), F.lit(f).alias("feature"),
                               display_name(F.lit(f)).alias("display_name"), F.col(f).cast("double").alias("value"),
                               F.col(f"_impact{i}").alias("impact")) for i, f in enumerate(features)])
    return (rows.select(*keys, F.col("_own").alias("churn_probability"), F.posexplode(F.slice(F.sort_array(found), 1, k)).alias("place", "factor"))
            .select(*keys, (F.col("place") + 1).alias("rank"), "factor.feature", "factor.display_name", "factor.value", "factor.impact",
                    "churn_probability"))


def fit_linear(train: DataFrame, profile_name: str, features, scaler: ScalerStats, label: str = "churned",
               weight_col: str | None = "_weight", c: float = 1.0) -> LinearModel:
    """Class-balanced, L2-penalised logistic regression on standardised features.

    The penalty matches a per-row loss summed with weights and a 1/2 ||w||^2
    term of strength 1/c: Spark ML averages the weighted loss, so the
    equivalent regParam is 1 / (c x total weight). Features are already
    standardised, so Spark's own standardisation is off.
    """
    scaled = apply_scaler(train, scaler)
    vec = VectorAssembler(inputCols=list(features), outputCol="_lr_features").transform(scaled)
    total_weight = vec.agg(F.sum(F.col(weight_col)) if weight_col else F.count(F.lit(1))).first()[0]
    lr = LogisticRegression(featuresCol="_lr_features", labelCol="_lr_label", regParam=1.0 / (c * float(total_weight)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=1000, tol=1e-10)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    model = lr.fit(vec.withColumn("_lr_label", F.col(label).cast("double")))
    return LinearModel(profile_name, features, scaler, model.coefficients.toArray(), model.intercept)


def coefficient_importance(train: DataFrame, features, scaler: ScalerStats, label: str = "churned",
                           weight_col: str | None = "_weight", c: float = 1.0) -> list:
    """|coefficient| of the logistic regression of `fit_linear`."""
    return fit_linear(train, "", features, scaler, label, weight_col, c).importances()


def _affine_permutations(n: int, count: int, seed: int) -> list:
    """`count` pseudo-random permutations of 0..n-1 as (a, b): i -> (a*i + b) mod n,
    with a coprime to n and so small that a*i + b fits into 64 bits."""
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        if n <= 1:
            out.append((1, 0))
            continue
        while True:
            a = rng.randrange(1, min(n, 2 ** 31, (2 ** 63 - 1) // n))
            if math.gcd(a, n) == 1:
                break
        out.append((a, rng.randrange(0, n)))
    return out


def permutation_importance(model, rows: DataFrame, features, repeats: int = 10, seed: int = 42) -> DataFrame:
    """Mean and population deviation, over `repeats` shuffles, of the share of
    predictions that change when one feature is permuted across all rows.

    Rows get a dense index in seeded-hash order. A shuffle is the permutation
    i -> (a*i + b) mod n, shared by all features of one repeat: each row is
    copied once per repeat and joined with the row that it takes values from
    (an equi-join on an evenly spread key). Only then is it expanded to one row
    per feature, with that feature's value replaced, so all features x repeats
    scoring passes run as one distributed job.
    """
    spark = rows.sparkSession
    base = model.predict(rows.select(*features)).select(*features, F.col("churn_prediction").alias("_base"))
    indexed = row_index(base.select(*features, "_base"), seed=seed, name="_row")
    n = indexed.count()
    repeated = F.explode(F.array(*[F.struct(F.lit(r).alias("_rep"), F.lit(a).cast("bigint").alias("_a"),
                                            F.lit(b).cast("bigint").alias("_b"))
                                   for r, (a, b) in enumerate(_affine_permutations(n, repeats, seed))]))
    copies = (indexed.select("*", repeated.alias("_p"))
              .select(*features, "_base", "_p._rep", F.pmod(F.col("_p._a") * F.col("_row") + F.col("_p._b"), F.lit(n)).alias("_src")))
    sources = indexed.select(F.col("_row").alias("_src"), *[F.col(f).alias(f"_v{j}") for j, f in enumerate(features)])
    replaced = [F.struct(F.lit(j).alias("_feat"), *[F.col(f"_v{i}" if i == j else f).alias(f) for i, f in enumerate(features)])
                for j in range(len(features))]
    # Sized by rows to score: these are few bytes each, and take long.
    tasks = forest_tasks(n * repeats * len(features))
    permuted = copies.repartition(tasks, "_src").join(sources.repartition(tasks, "_src"), "_src").select("_rep", "_base", F.inline(F.array(*replaced)))
    scored = model.predict(permuted)
    losses = (scored.groupBy("_feat", "_rep")
              .agg((1.0 - F.avg((F.col("churn_prediction") == F.col("_base")).cast("double"))).alias("loss")))
    per_feature = losses.groupBy("_feat").agg(F.avg("loss").alias("importance_mean"),
                                              F.stddev_pop("loss").alias("importance_std"))
    names = spark.createDataFrame([(j, f, j + 1) for j, f in enumerate(features)], "_feat int, feature string, position int")
    out = names.join(per_feature, "_feat", "left").select(
        "feature", "position",
        F.coalesce(F.col("importance_mean"), F.lit(0.0)).alias("importance_mean"),
        F.coalesce(F.col("importance_std"), F.lit(0.0)).alias("importance_std"))
    return out
