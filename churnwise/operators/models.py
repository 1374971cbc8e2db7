"""Churn models behind one scoring interface.

`ForestModel` is the trained bundle: a single pyspark.ml PipelineModel made of
a SQLTransformer that standardises the features with stored statistics, a
VectorAssembler over the manifest, and a RandomForestClassificationModel. The
manifest (ordered feature list), profile and scaler statistics are stored next
to the pipeline, so one folder restores the whole bundle.

`LinearModel` is a logistic regression on standardised features, scored as a
plain column expression; its importances are the absolute coefficients.

`RuleModel` scores with a SQL condition over the raw features and carries
fixed importances; it serves business-rule scoring and makes the scoring,
explanation and report operators checkable without a trained forest.

All add `churn_probability` (double) and `churn_prediction` (int, 1 when the
probability is above 0.5) and leave every input column unchanged. A row with
a NULL or NaN feature keeps its place and gets NULL for both. Scoring is a
narrow projection: no shuffle, and a row's result depends on its own values
only.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.errors import MissingColumnError
from churnwise.functions.numbers import nan_to_null
from churnwise.operators.scaling import ScalerStats, scaled_expressions
from churnwise.session import checkpoint_root
from churnwise.sources.tables import require_columns

_PREFIX = "_cw_"
#: Tasks that share a forest's rows, and how many rows one gets before there are more tasks. Each training row has a
#: sample count and a node for every tree. Samples are drawn per task, so both must not depend on the cluster.
FOREST_TASKS, ROWS_PER_TASK = 12, 1 << 17


def complete(features) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & nan_to_null(F.col(f)).isNotNull()
    return cond


def forest_tasks(rows: int) -> int:
    """How many tasks share the rows of a forest.

    In a fit, each task makes a histogram of every open node at every level, however few of the node's
    rows it has. In scoring, each task unpacks the whole forest. So both grow with tasks x nodes.
    Always a multiple of FOREST_TASKS, so that a few last tasks don't keep a level waiting.
    """
    return FOREST_TASKS * max(1, -(-rows // (FOREST_TASKS * ROWS_PER_TASK)))


def dealt_for_scoring(rows: DataFrame) -> DataFrame:
    """The rows, dealt evenly to as many tasks as a forest needs to score them.

    They are few bytes each and take long, so one block of a file can hold hours of work. Counts the rows first.
    """
    return rows.repartition(forest_tasks(rows.count()))


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyper-parameters. Trees grow until leaves are pure or hold one
    row (up to `max_depth`), trying `features_per_split` features per split."""

    num_trees: int = 200
    max_depth: int = 30
    max_bins: int = 256
    seed: int = 42
    features_per_split: int | None = None  # floor(sqrt(#features)) when None
    max_memory_mb: int = 1024
    # Rows a leaf must hold; 1 grows trees fully.
    min_rows_per_leaf: int = 1
    # A fitted forest lives on the driver. With labels that features can't fully explain, a
    # tree would get a leaf for almost every row; beyond so many rows, leaves must hold more.
    max_leaves: int = 1 << 18
    # Keep each row's node of every tree from level to level. That is a table of rows x trees, written anew at
    # every level. Without it, rows go down the trees again, and tasks get the trees: only for small trees.
    keep_nodes: bool = True

    def for_rows(self, rows: int) -> "ForestSettings":
        """These settings with leaves large enough that no tree has more than max_leaves."""
        return replace(self, min_rows_per_leaf=max(self.min_rows_per_leaf, -(-rows // self.max_leaves)))

    def subset_for(self, n_features: int) -> str:
        k = self.features_per_split or max(1, math.isqrt(n_features))
        return str(k)


#: For labels that follow from the features by a rule: trees stay small, whatever the number of rows.
RULE_FOREST = ForestSettings(keep_nodes=False)


class ForestModel:
    kind = "forest"

    def __init__(self, profile_name: str, features, scaler: ScalerStats, pipeline: PipelineModel):
        self.profile_name = profile_name
        self.features = tuple(features)
        self.scaler = scaler
        self.pipeline = pipeline

    # ---- building -------------------------------------------------------
    @staticmethod
    def stages(features, scaler: ScalerStats, settings: ForestSettings, weight_col: str | None, label: str):
        scaled = [f"{_PREFIX}s{i}" for i in range(len(features))]
        select = ", ".join(f"{e} AS {n}" for e, n in zip(scaled_expressions(scaler), scaled))
        scale = SQLTransformer(statement=f"SELECT *, {select} FROM __THIS__")
        assemble = VectorAssembler(inputCols=scaled, outputCol=f"{_PREFIX}features", handleInvalid="keep")
        forest = RandomForestClassifier(
            featuresCol=f"{_PREFIX}features", labelCol=label,
            rawPredictionCol=f"{_PREFIX}raw", probabilityCol=f"{_PREFIX}prob", predictionCol=f"{_PREFIX}pred",
            numTrees=settings.num_trees, maxDepth=settings.max_depth, maxBins=settings.max_bins,
            impurity="gini", featureSubsetStrategy=settings.subset_for(len(features)), seed=settings.seed,
            minInstancesPerNode=settings.min_rows_per_leaf, minInfoGain=0.0, bootstrap=True, subsamplingRate=1.0,
            maxMemoryInMB=settings.max_memory_mb, cacheNodeIds=settings.keep_nodes)
        if weight_col:
            forest = forest.setWeightCol(weight_col)
        return [scale, assemble, forest]

    @classmethod
    def fit(cls, train: DataFrame, profile_name: str, features, scaler: ScalerStats,
            settings: ForestSettings = ForestSettings(), weight_col: str | None = None,
            label: str = "churned") -> "ForestModel":
        pipeline = Pipeline(stages=cls.stages(features, scaler, settings, weight_col, label))
        # The forest reads its input several times (split candidates, then
        # its own binned copy); keep the training rows for the fit only.
        rows = train.withColumn(label, F.col(label).cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Dealt and sorted by value: a seed draws the same samples wherever the rows were before.
            fitted = pipeline.fit(rows.repartition(forest_tasks(rows.count()), *rows.columns).sortWithinPartitions(*rows.columns))
        finally:
            rows.unpersist()
        return cls(profile_name, features, scaler, fitted)

    # ---- scoring --------------------------------------------------------
    @property
    def forest(self):
        return self.pipeline.stages[-1]

    @property
    def num_trees(self) -> int:
        return int(self.forest.getNumTrees)

    def predict(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.features)
        prob = F.when(complete(self.features), vector_to_array(F.col(f"{_PREFIX}prob"))[1])
        out = self.pipeline.transform(df).withColumn(f"{_PREFIX}p", prob)
        kept = [c for c in out.columns if not c.startswith(_PREFIX) and c not in ("churn_probability", "churn_prediction")]
        # Spark moves a later filter on a computed column before it and computes it there again, here with
        # the whole forest. It can't move one before an explode.
        return (out.select(*kept, F.explode(F.array(f"{_PREFIX}p")).alias("churn_probability"))
                .withColumn("churn_prediction", (F.col("churn_probability") > 0.5).cast("int")))

    def predict_once(self, rows: DataFrame, columns) -> DataFrame:
        """These columns of the scored rows, for several readers: scored by one job and kept as a checkpoint.

        Predictions persisted in memory would not do, as every task that reads them unpacks the forest again.
        The rows are counted first, so they should be a checkpoint or persisted.
        """
        checkpoint_root(rows.sparkSession)
        return self.predict(dealt_for_scoring(rows)).select(*columns).checkpoint()

    def importances(self) -> list:
        vec = self.forest.featureImportances
        return [float(vec[i]) for i in range(len(self.features))]

    # ---- storage --------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().overwrite().save(path.rstrip("/") + "/pipeline")
        manifest = json.dumps({"profile": self.profile_name, "features": list(self.features),
                               "means": list(self.scaler.means), "scales": list(self.scaler.scales)})
        spark.createDataFrame([(manifest,)], "manifest string").coalesce(1) \
            .write.mode("overwrite").text(path.rstrip("/") + "/manifest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        text = spark.read.text(path.rstrip("/") + "/manifest").first()[0]
        meta = json.loads(text)
        scaler = ScalerStats(tuple(meta["features"]), tuple(meta["means"]), tuple(meta["scales"]))
        pipeline = PipelineModel.load(path.rstrip("/") + "/pipeline")
        return cls(meta["profile"], meta["features"], scaler, pipeline)


class LinearModel:
    """Scores with a logistic regression on standardised features."""

    kind = "linear"

    def __init__(self, profile_name: str, features, scaler: ScalerStats, coefficients, intercept: float):
        self.profile_name = profile_name
        self.features = tuple(features)
        self.scaler = scaler
        self.coefficients = tuple(float(x) for x in coefficients)
        self.intercept = float(intercept)

    def predict(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.features)
        z = F.lit(self.intercept)
        for weight, scaled in zip(self.coefficients, scaled_expressions(self.scaler)):
            z = z + F.lit(weight) * F.expr(scaled)
        probability = F.when(complete(self.features), 1.0 / (1.0 + F.exp(-z)))
        return (df.withColumn("churn_probability", probability)
                .withColumn("churn_prediction", (F.col("churn_probability") > 0.5).cast("int")))

    def importances(self) -> list:
        return [abs(x) for x in self.coefficients]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write coefficients, scaler statistics and the ordered feature list as one bundle."""
        bundle = json.dumps({"profile": self.profile_name, "features": self.features, "means": self.scaler.means,
                             "scales": self.scaler.scales, "coefficients": self.coefficients, "intercept": self.intercept})
        spark.createDataFrame([(bundle,)], "bundle string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        b = json.loads(spark.read.text(path).first()[0])
        scaler = ScalerStats(tuple(b["features"]), tuple(b["means"]), tuple(b["scales"]))
        return cls(b["profile"], b["features"], scaler, b["coefficients"], b["intercept"])


class RuleModel:
    """Scores with a SQL condition over raw features; fixed importances."""

    kind = "rule"

    def __init__(self, features, condition: str, importances, name: str = "rule"):
        self.features = tuple(features)
        self.condition = condition
        self._importances = [float(x) for x in importances]
        self.profile_name = name
        if len(self._importances) != len(self.features):
            raise ValueError("one importance per feature is required")

    def predict(self, df: DataFrame) -> DataFrame:
        missing = [f for f in self.features if f not in df.columns]
        if missing:
            raise MissingColumnError(missing)
        pred = F.when(complete(self.features), F.expr(self.condition).cast("int"))
        return (df.withColumn("churn_prediction", pred)
                .withColumn("churn_probability", F.col("churn_prediction").cast("double"))
                .select(*df.columns, "churn_probability", "churn_prediction"))

    def importances(self) -> list:
        return list(self._importances)
