"""Production model release: build a saved model and its evaluation report from staged games."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.modeling.search import SEARCH_SPACE
from plyworks.operators.metrics import forecast_metrics
from plyworks.plans.evaluation import explain_model
from plyworks.plans.training import measure_baselines, train_model
from plyworks.plans.transform import archive_features
from plyworks.sources.snapshots import latest_snapshot

BASELINE_METRICS = ("majority_accuracy", "higher_elo_accuracy")
HOLDOUT_METRICS = ("accuracy", "log_loss", "brier_white", "brier_black")


def release_model(
    spark: SparkSession, staged_dir: str, snapshot_root: str, model_path: str
) -> DataFrame:
    """Archive a snapshot, measure the baselines, then train, save and explain the model.

    The report has one row per `section` and `item`. The `recorded` column holds the baselines and
    the parameters read back from the saved model; `measured` holds that model's holdout scores
    and feature impacts.
    """
    archive_features(spark, staged_dir, snapshot_root)
    _, games = latest_snapshot(spark, snapshot_root)
    baselines = measure_baselines(games).report.first()
    trained = train_model(games, model_path)
    scores = forecast_metrics(trained.forecasts).first()
    impacts = dict(
        explain_model(trained.model, games).select("feature", "impact").collect()
    )

    def build_section(name: str, column: str, values, items) -> DataFrame:
        value_array = pa.array([values[item] for item in items], pa.float64())
        df = spark.createDataFrame(pa.table({"item": list(items), column: value_array}))
        return df.select(F.lit(name).alias("section"), "*")

    sections = [
        build_section("parameter", "recorded", trained.model.parameters, SEARCH_SPACE),
        build_section("baseline", "recorded", baselines, BASELINE_METRICS),
        build_section("holdout", "measured", scores, HOLDOUT_METRICS),
        build_section("impact", "measured", impacts, trained.model.features),
    ]
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
    row_counts = {
        name: F.lit(baselines[name]).cast("long")
        for name in ("train_rows", "holdout_rows")
    }
    return report.withColumns(row_counts)
