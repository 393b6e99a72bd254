"""Forecast models: baselines, least squares and boosted trees, evaluation and selection.

Every model forecasts ``forecast_<h>``, the percent change of close ``h`` bars ahead. Models are
fitted on the training split and scored on the test split; only coefficients, sums of derivatives by
bin, and metric rows reach the driver.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import boosting
from barsmith.operators.boosting import BoostedTrees, Boosting
from barsmith.operators.features import FEATURE_MATRIX_COLUMNS, feature_matrix
from barsmith.operators.labels import forward_target
from barsmith.operators.series import blocked, number_series

KEY_COLUMNS = ["product_id", "bar_seq", "start_time", "end_time"]
NUMERIC_INPUTS = [c for c in FEATURE_MATRIX_COLUMNS if c not in KEY_COLUMNS]
MODEL_ORDER = ["baseline_moving_average", "baseline_train_mean", "linear_regression"]
FAMILIES = {
    "baseline": ["baseline_moving_average", "baseline_train_mean"],
    "challenger": ["linear_regression"],
}

def training_matrix(split_bars: DataFrame, h: int = 1) -> DataFrame:
    """Features computed per split (warm-up restarts in each) joined to that split's target."""
    feats = feature_matrix(split_bars, keys=["split", "product_id"])
    labels = forward_target(split_bars, h).select("split", "product_id", "start_time", "target")
    return feats.join(labels, ["split", "product_id", "start_time"], "inner").na.drop(
        subset=["target"]
    )


def baseline_train_mean(labelled: DataFrame, h: int = 1) -> DataFrame:
    """Every test row forecast with the mean training ``pct_change`` (a one-row broadcast)."""
    m = labelled.filter(F.col("split") == "train").agg(F.avg("pct_change").alias(f"forecast_{h}"))
    test = labelled.filter(F.col("split") == "test").select("product_id", "start_time")
    return test.crossJoin(F.broadcast(m))


def baseline_moving_average(test_rows: DataFrame, window: int = 10, horizon: int = 1) -> DataFrame:
    """Per product in ``(start_time, bar_seq)`` order: step 1 is the mean of up to ``window``
    closes ending at this row; each later step appends the last forecast and averages the last
    ``window`` values again. Outputs ``close_forecast_<k>`` and ``forecast_<k>`` for every step
    ``k`` up to ``horizon``; the percentage is null where the close is 0."""
    keys = ["product_id"]
    numbered = number_series(test_rows, keys, ["start_time", "bar_seq"])
    u, w = blocked(numbered, keys, halo=window - 1, block_rows=max(32_768, 4 * window))
    closes = F.collect_list("close").over(w.rowsBetween(1 - window, 0))

    def mean_last(arr):
        n = F.size(arr)
        tail = F.slice(arr, F.greatest(n - F.lit(window) + 1, F.lit(1)), window)
        return F.aggregate(tail, F.lit(0.0), lambda s, x: s + x) / F.size(tail)

    out = u.withColumn("_closes", closes).filter(~F.col("_halo"))
    with_forecasts = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)), F.col("_closes"), lambda a, _: F.concat(a, F.array(mean_last(a)))
    )
    out = out.withColumn("_forecasts", F.slice(with_forecasts, -horizon, horizon))
    steps = []
    for k in range(1, horizon + 1):
        f = F.col("_forecasts")[k - 1]
        steps.append(f.alias(f"close_forecast_{k}"))
        steps.append((F.try_divide(f - F.col("close"), F.col("close")) * F.lit(100.0)).alias(f"forecast_{k}"))
    return out.select("product_id", "start_time", *steps)


def _product_indicators(products: list[str]) -> tuple[SQLTransformer, list[str]]:
    """One 0/1 column per product seen in training except the first (the intercept covers it);
    products not seen in training get all zeros."""
    names, cases = [], []
    for k, p in enumerate(sorted(products)[1:]):
        name = f"_product_{k}"
        names.append(name)
        quoted = p.replace("'", "''")
        cases.append(f"CASE WHEN product_id = '{quoted}' THEN 1.0 ELSE 0.0 END AS {name}")
    select = ", ".join(["*"] + cases)
    return SQLTransformer(statement=f"SELECT {select} FROM __THIS__"), names


def _well_scaled(train: DataFrame, inputs: list[str]) -> dict[str, str]:
    """Expressions that stand for the epoch columns in a linear model.

    Start, end and duration differ by less than a millisecond in values of 13 digits, which the
    normal equations would lose. Counted from the first training bar, and with the end's
    difference from start plus duration in place of the end, they span the same models.
    """
    if not {"start_timestamp_unix", "end_timestamp_unix", "bar_formation_time_seconds"} <= set(inputs):
        return {}
    first = train.agg(F.min("start_timestamp_unix")).first()[0] or 0
    return {
        "start_timestamp_unix": f"start_timestamp_unix - {first}",
        "end_timestamp_unix": "bar_formation_time_seconds * 1000 - (end_timestamp_unix - start_timestamp_unix)",
    }


def _input_stages(train: DataFrame, inputs: list[str], written: dict[str, str] | None = None) -> tuple[list, list[str]]:
    # One indicator column per training product: the list is as long as the product list.
    products = [r.product_id for r in train.select("product_id").distinct().collect()]
    indicators, names = _product_indicators(products)
    cast = SQLTransformer(
        statement="SELECT *, " + ", ".join(f"CAST({(written or {}).get(c, c)} AS DOUBLE) AS _x_{c}" for c in inputs) + " FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=[f"_x_{c}" for c in inputs] + names, outputCol="_features", handleInvalid="skip"
    )
    return [indicators, cast, assembler], inputs + names


def fit_linear_regression(matrix: DataFrame, h: int = 1, inputs: list[str] | None = None) -> PipelineModel:
    """Ordinary least squares with an intercept on the 'train' rows."""
    inputs = inputs or NUMERIC_INPUTS
    train = matrix.filter(F.col("split") == "train")
    stages, _ = _input_stages(train, inputs, _well_scaled(train, inputs))
    lr = LinearRegression(
        featuresCol="_features",
        labelCol="target",
        predictionCol=f"forecast_{h}",
        solver="normal",
        regParam=0.0,
        fitIntercept=True,
        standardization=True,
    )
    return Pipeline(stages=[*stages, lr]).fit(train)


def fit_boosted_trees(matrix: DataFrame, h: int = 1, inputs: list[str] | None = None, **settings) -> BoostedTrees:
    """Boosted regression trees on the 'train' rows, with the challenger's settings unless others are given."""
    train = matrix.filter(F.col("split") == "train")
    return boosting.fit_boosted_trees(train, inputs or NUMERIC_INPUTS, f"forecast_{h}", Boosting(**settings))


def score(model: PipelineModel | BoostedTrees, rows: DataFrame, h: int = 1, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["product_id", "start_time"]
    return model.transform(rows).select(*keep, f"forecast_{h}")


def evaluate_models(forecasts: dict[str, DataFrame], test_targets: DataFrame, h: int = 1) -> DataFrame:
    """Per model: rows joined to test targets, MAE and weighted MAPE (MAE / mean |target|)."""
    parts = []
    for position, (name, f) in enumerate(forecasts.items()):
        joined = f.select("product_id", "start_time", F.col(f"forecast_{h}").alias("_f")).join(
            test_targets.select("product_id", "start_time", "target"), ["product_id", "start_time"]
        )
        parts.append(joined.withColumns({"model": F.lit(name), "_position": F.lit(position)}))
    return _errors(parts)


def ablate_features(matrix: DataFrame, features: list[str], h: int = 1) -> DataFrame:
    """Test error of least squares with all inputs (``left_out`` 'none') and, on the same rows,
    without each of ``features`` in turn."""
    test = matrix.filter(F.col("split") == "test")
    parts = []
    for position, left_out in enumerate(["none", *features]):
        model = fit_linear_regression(matrix, h, [c for c in NUMERIC_INPUTS if c != left_out])
        scored = score(model, test, h, keep=["target"]).withColumnRenamed(f"forecast_{h}", "_f")
        parts.append(scored.withColumns({"model": F.lit(left_out), "_position": F.lit(position)}))
    return _errors(parts).withColumnRenamed("model", "left_out")


def _errors(parts: list[DataFrame]) -> DataFrame:
    """Rows, MAE and weighted MAPE of each model, from rows with its forecast ``_f``."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    agg = union.groupBy("model", "_position").agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("target") - F.col("_f"))).alias("mae"),
        F.avg(F.abs("target")).alias("_scale"),
    )
    return agg.select(
        "model",
        "rows",
        "mae",
        (F.try_divide(F.col("mae"), F.col("_scale")) * F.lit(100.0)).alias("mape"),
        "_position",
    ).orderBy("_position").drop("_position")


def select_best_model(metrics: DataFrame, families: dict[str, list[str]] | None = None) -> DataFrame:
    """Best model per family by MAPE (ties to the first listed), and whether the challenger's
    MAPE is strictly lower than the baseline's."""
    families = families or FAMILIES
    rows = [(fam, m, i) for fam, members in families.items() for i, m in enumerate(members)]
    spark = metrics.sparkSession
    membership = spark.createDataFrame(rows, "family STRING, model STRING, _position INT")
    joined = metrics.join(F.broadcast(membership), "model")
    best = joined.groupBy("family").agg(
        F.min_by(F.struct("model", "mape"), F.struct(F.coalesce("mape", F.lit(float("inf"))), "_position")).alias("_b")
    ).select("family", F.col("_b.model").alias("model"), F.col("_b.mape").alias("mape"))
    base = best.filter(F.col("family") == "baseline").select(F.col("mape").alias("_base"))
    return (
        best.crossJoin(F.broadcast(base))
        .withColumn(
            "promoted",
            (F.col("family") == "challenger")
            & F.coalesce(F.col("mape") < F.col("_base"), F.lit(False)),
        )
        .drop("_base")
    )


def save_model(spark: SparkSession, model: PipelineModel | BoostedTrees, path: str, spec: dict) -> None:
    """Save the fitted model and its ordered feature spec (JSON) side by side."""
    if isinstance(model, BoostedTrees):
        model.save(spark, f"{path}/trees")
    else:
        model.write().save(f"{path}/model")
    written = spec | {"trees": isinstance(model, BoostedTrees)}
    spark.createDataFrame([(json.dumps(written),)], "spec STRING").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{path}/spec")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel | BoostedTrees, dict]:
    spec = json.loads(spark.read.json(f"{path}/spec").first()["spec"])
    if spec.pop("trees", False):
        return BoostedTrees.load(spark, f"{path}/trees"), spec
    return PipelineModel.load(f"{path}/model"), spec
