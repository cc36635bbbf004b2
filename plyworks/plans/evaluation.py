"""Evaluation and explainability jobs for a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyworks import schemas
from plyworks.functions.features import ALL_FEATURES, FEATURE_SETS
from plyworks.modeling.model import ATTRIBUTION_COLUMNS, BIAS, OutcomeModel
from plyworks.operators import metrics
from plyworks.operators.dataset import (
    GameSplit,
    align_columns,
    aligned_columns,
    labelled_games,
    with_features,
)
from plyworks.operators.framing import FramedDumps
from plyworks.operators.parsing import extract_games
from plyworks.operators.sampling import SAMPLE_SIZE, sample_rows
from plyworks.plans.reports import show, show_parameters
from plyworks.plans.training import FORECAST_COLUMNS
from plyworks.sources.scratch import materialize

TOP_FEATURES = 16


def forecast_holdout(model: OutcomeModel, games: DataFrame) -> DataFrame:
    """Return the class probabilities, prediction and target for each holdout game."""
    holdout = GameSplit(games).holdout_matrix(model.features)
    return model.transform(holdout).select(*FORECAST_COLUMNS)


def evaluate_by_segment(model: OutcomeModel, games: DataFrame) -> DataFrame:
    """Compare the model to the Elo baseline on the holdout, by category and player experience."""
    split = GameSplit(games)
    has_newcomer = F.greatest("white_is_first_game", "black_is_first_game") == 1
    holdout = split.holdout_matrix(ALL_FEATURES, keep=["game_category"]).withColumn(
        "experience", F.when(has_newcomer, "newcomer").otherwise("known")
    )
    segments = ["game_category", "experience"]
    return metrics.metrics_by_segment(
        model.transform(holdout), segments, split.majority_class
    )


def rank_by_impact(attributions: DataFrame) -> DataFrame:
    """Rank features by their mean absolute attribution, summed over the classes."""
    abs_attribution = sum(F.abs(name) for name in ATTRIBUTION_COLUMNS)
    impacts = (
        attributions.filter(F.col("feature") != BIAS)
        .groupBy("feature")
        .agg(F.count("*").alias("sample_rows"), F.avg(abs_attribution).alias("impact"))
    )
    sort_struct = F.struct(-F.col("impact"), F.struct("*").alias("row"))
    return (
        impacts.agg(F.sort_array(F.collect_list(sort_struct)).alias("features"))
        .select(F.posexplode("features.row").alias("place", "row"))
        .select("row.*", (F.col("place") + 1).alias("impact_rank"))
        .withColumn(f"in_top_{TOP_FEATURES}", F.col("impact_rank") <= TOP_FEATURES)
    )


def impact_by_class(attributions: DataFrame) -> DataFrame:
    """Compute each feature's mean absolute attribution and rank per class, and its total impact."""
    class_means = F.array(*[F.avg(F.abs(name)) for name in ATTRIBUTION_COLUMNS])
    total_impact = F.aggregate("means", F.lit(0.0), lambda acc, mean: acc + mean)
    rank_window = Window.partitionBy("class_no").orderBy(F.desc("impact"), "feature")
    return (
        attributions.filter(F.col("feature") != BIAS)
        .groupBy("feature")
        .agg(F.count("*").alias("games"), class_means.alias("means"))
        .select("*", F.posexplode("means").alias("class_no", "impact"))
        .select(
            "feature", "class_no", "games", "impact", total_impact.alias("total_impact")
        )
        .withColumn("class_rank", F.row_number().over(rank_window))
    )


def predict_table(
    model: OutcomeModel, df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Score any feature table, matching columns by name and filling missing features with 0."""
    return model.transform(align_columns(df, model.features, keep))


def evaluate_feature_ablation(model: OutcomeModel, games: DataFrame) -> DataFrame:
    """Compute holdout metrics using each feature set alone, and leaving out each feature in turn.

    All subsets are scored in one pass over the holdout and compared to the all-feature prediction.
    """
    feature_subsets = dict(FEATURE_SETS)
    feature_subsets |= {
        f"without_{feature}": set(ALL_FEATURES) - {feature} for feature in ALL_FEATURES
    }
    variants = [
        F.struct(
            F.lit(name).alias("layout"),
            F.lit(len(set(model.features) - set(subset))).alias("filled_columns"),
            *aligned_columns(subset, model.features),
        )
        for name, subset in feature_subsets.items()
    ]
    full_predictions = predict_table(
        model, GameSplit(games).holdout_matrix(), ["target"]
    )
    ablation_inputs = full_predictions.select(
        "target", F.col("prediction").alias("with_all"), F.inline(F.array(*variants))
    )
    changed_count = F.count_if(F.col("prediction") != F.col("with_all")).alias(
        "changed_predictions"
    )
    return (
        model.transform(ablation_inputs)
        .groupBy("layout", "filled_columns")
        .agg(
            F.count("*").alias("games"),
            metrics.accuracy(),
            metrics.log_loss(),
            changed_count,
        )
    )


def explain_model(
    model: OutcomeModel, games: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Show model parameters and holdout Brier scores, then rank features on a holdout sample."""
    show_parameters("Parameters of the saved model", model.parameters)
    holdout = materialize(GameSplit(games).holdout_matrix(model.features))
    scores = metrics.forecast_metrics(model.transform(holdout.rows))
    show("Brier scores on the holdout", scores.select("brier_white", "brier_black"))
    sample = sample_rows(
        holdout.rows, "game_id", sample_size, row_count=holdout.row_count
    )
    return rank_by_impact(model.attributions(sample))


def backtest_dumps(
    model: OutcomeModel, archive: DataFrame, dump_lines: DataFrame
) -> DataFrame:
    """Score the clean games in new dumps, including archived games in the history features."""
    max_archived_id = archive.agg(F.max("game_id")).first()[0] or 0
    new_games = materialize(
        extract_games(FramedDumps(dump_lines, max_archived_id).games)
    ).rows
    archived_games = archive.to(schemas.GAMES_WITH_ORIGIN)
    all_games = labelled_games(archived_games.unionByName(new_games))
    keep = ["game_id", "dump_name", "target"]
    is_new = F.col("game_id") > max_archived_id
    predictions = model.transform(
        with_features(all_games, model.features, keep, latest=is_new)
    )
    return predictions.select("game_id", "dump_name", *FORECAST_COLUMNS[1:])
