"""Training, evaluation and scoring queries over the published bars of one folder.

Training bars are BTC-USD and ETH-USD bars ending in the 90 days before 2024-04-20; the last ten
days are the test split and the horizon is one bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import feature_tables as ft
from barsmith.operators import labels
from barsmith.operators.features import FEATURE_COLUMNS, FEATURE_MATRIX_COLUMNS
from barsmith.plans import models, tables
from barsmith.session import materialize, run_dir

TEST_DAYS = 10
HORIZON = 1
MA_WINDOW = 10
FORECAST_STEPS = 5


def split_bars(spark: SparkSession, folder: str) -> DataFrame:
    return labels.temporal_split(tables.training_bars(spark, folder), TEST_DAYS)


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_bars(spark, folder).select("product_id", "start_time", "split")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return labels.forward_target(split_bars(spark, folder), HORIZON)


def forward_target(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(spark, folder).select("product_id", "start_time", "split", "target", "pct_change")


def multi_horizon_targets(spark: SparkSession, folder: str) -> DataFrame:
    return labels.multi_horizon_targets(split_bars(spark, folder), [1, 3, 5]).select(
        "product_id", "start_time", "split", "target_1", "target_3", "target_5"
    )


def baseline_train_mean(spark: SparkSession, folder: str) -> DataFrame:
    return models.baseline_train_mean(_labelled(spark, folder), HORIZON)


def _baseline_ma(labelled: DataFrame) -> DataFrame:
    test = labelled.filter(F.col("split") == "test")
    return models.baseline_moving_average(test, MA_WINDOW, HORIZON)


def baseline_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return _baseline_ma(_labelled(spark, folder))


def multi_step_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The moving-average forecast of each of the next closes, for all test bars."""
    test = split_bars(spark, folder).filter(F.col("split") == "test")
    return models.baseline_moving_average(test, MA_WINDOW, FORECAST_STEPS)


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the linear model without each feature in turn."""
    return models.ablate_features(materialize(_matrix(spark, folder)), FEATURE_COLUMNS, HORIZON)


def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    return models.training_matrix(split_bars(spark, folder), HORIZON)


def _linear(matrix: DataFrame) -> DataFrame:
    model = models.fit_linear_regression(matrix, HORIZON)
    return models.score(model, matrix.filter(F.col("split") == "test"), HORIZON)


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _linear(materialize(_matrix(spark, folder)))


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    matrix = materialize(_matrix(spark, folder))
    model = models.fit_boosted_trees(matrix, HORIZON)
    return models.score(model, matrix.filter(F.col("split") == "test"), HORIZON)


def boosted_trees_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the boosted trees."""
    matrix = materialize(_matrix(spark, folder))
    test = matrix.filter(F.col("split") == "test")
    scored = models.score(models.fit_boosted_trees(matrix, HORIZON), test, HORIZON)
    return models.evaluate_models({"boosted_trees": scored}, test, HORIZON)


def _metrics(labelled: DataFrame, matrix: DataFrame) -> DataFrame:
    test_targets = labelled.filter(F.col("split") == "test")
    forecasts = {
        "baseline_moving_average": _baseline_ma(labelled),
        "baseline_train_mean": models.baseline_train_mean(labelled, HORIZON),
        "linear_regression": _linear(matrix),
    }
    return models.evaluate_models(forecasts, test_targets, HORIZON)


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    return _metrics(materialize(_labelled(spark, folder)), materialize(_matrix(spark, folder)))


def select_best_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.select_best_model(evaluate_models(spark, folder))


def target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return labels.target_distribution(_labelled(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    matrix = _matrix(spark, folder)
    return labels.dataset_profile(matrix, FEATURE_MATRIX_COLUMNS + ["target"])


def train_forecast_models_job(
    spark: SparkSession, offline: DataFrame, out: str, boosting_rounds: int = 300
) -> DataFrame:
    """Read, split, label, build features, fit every model, evaluate, and save the best
    challenger with its ordered feature list and the metrics. Returns the metrics with each
    model's family, whether it is its family's best and whether it is promoted."""
    bars = ft.read_training_bars(offline, tables.TRAINING_PRODUCTS, tables.TRAINING_AS_OF, tables.TRAINING_DAYS)
    split = labels.temporal_split(bars, TEST_DAYS)
    labelled = materialize(labels.forward_target(split, HORIZON))
    matrix = materialize(models.training_matrix(split, HORIZON))
    test = matrix.filter(F.col("split") == "test")
    linear = models.fit_linear_regression(matrix, HORIZON)
    boosted = models.fit_boosted_trees(matrix, HORIZON, rounds=boosting_rounds)
    forecasts = {
        "baseline_moving_average": _baseline_ma(labelled),
        "baseline_train_mean": models.baseline_train_mean(labelled, HORIZON),
        "linear_regression": models.score(linear, test, HORIZON),
        "boosted_trees": models.score(boosted, test, HORIZON),
    }
    metrics = models.evaluate_models(forecasts, labelled.filter(F.col("split") == "test"), HORIZON)
    families = {
        "baseline": ["baseline_moving_average", "baseline_train_mean"],
        "challenger": ["linear_regression", "boosted_trees"],
    }
    choice = models.select_best_model(metrics, families)
    best = choice.filter(F.col("family") == "challenger").first()
    fitted = {"linear_regression": linear, "boosted_trees": boosted}
    spec = {"horizon": HORIZON, "inputs": models.NUMERIC_INPUTS, "model": best["model"]}
    models.save_model(spark, fitted[best["model"]], f"{out}/best_challenger", spec)
    membership = spark.createDataFrame(
        [(m, fam) for fam, ms in families.items() for m in ms], "model STRING, family STRING"
    )
    result = (
        metrics.join(F.broadcast(membership), "model")
        .join(
            F.broadcast(choice.select(F.col("model"), F.lit(True).alias("best"), "promoted")),
            "model",
            "left",
        )
        .select(
            "model", "family", "rows", "mae", "mape",
            F.coalesce("best", F.lit(False)).alias("best"),
            F.coalesce("promoted", F.lit(False)).alias("promoted"),
        )
    )
    result.write.mode("errorifexists").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def train_forecast_models(spark: SparkSession, folder: str) -> DataFrame:
    return train_forecast_models_job(spark, tables.offline_bars(spark, folder), run_dir(spark, "training"))


def predict_latest_job(
    spark: SparkSession, offline: DataFrame, model_dir: str, forecast_table: str
) -> DataFrame:
    """Score each trained product's newest served bar with the saved model and append the
    forecasts, stamped with the bar's end time, to ``forecast_table``."""
    model, spec = models.load_model(spark, model_dir)
    h = spec["horizon"]
    served = tables.serving_features_from(ft.read_latest_bars(ft.online_table(offline)))
    served = served.filter(F.col("product_id").isin(*tables.TRAINING_PRODUCTS))
    scored = models.score(model, served, h, keep=["product_id", "end_time"])
    scored.write.mode("append").parquet(forecast_table)
    return scored


def predict_latest(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "predict_latest")
    offline = tables.offline_bars(spark, folder)
    matrix = materialize(_matrix(spark, folder))
    linear = models.fit_linear_regression(matrix, HORIZON)
    models.save_model(spark, linear, f"{out}/linear", {"horizon": HORIZON, "inputs": models.NUMERIC_INPUTS})
    predict_latest_job(spark, offline, f"{out}/linear", f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts").select("product_id", "end_time", f"forecast_{HORIZON}")


def walk_forward_backtest(spark: SparkSession, folder: str, folds: int = 3) -> DataFrame:
    """Repeat split, label, fit and score with the test window moved back ``TEST_DAYS`` each
    fold; MAE and MAPE per fold and model, with each fold's cutoff."""
    bars = materialize(tables.training_bars(spark, folder))
    out = None
    for k in range(folds):
        end = bars.agg(F.max("end_time").alias("m")).first()["m"]
        # Fold k ends k test windows before the latest bar; its bars stop there.
        limit = F.lit(end) - F.make_dt_interval(F.lit(TEST_DAYS * k))
        fold_bars = bars.filter(F.col("end_time") <= limit)
        split = labels.temporal_split(fold_bars, TEST_DAYS)
        labelled = materialize(labels.forward_target(split, HORIZON))
        matrix = materialize(models.training_matrix(split, HORIZON))
        m = _metrics(labelled, matrix)
        cutoff = split.filter(F.col("split") == "test").agg(F.min("end_time").alias("test_start"))
        m = m.crossJoin(F.broadcast(cutoff)).withColumn("fold", F.lit(k))
        family = F.when(F.col("model").startswith("baseline"), "baseline").otherwise("challenger")
        m = m.withColumn("family", family).select("fold", "test_start", "family", "model", "rows", "mae", "mape")
        m = spark.createDataFrame(m.collect(), m.schema)
        out = m if out is None else out.unionByName(m)
    return out
