"""Queries that train models, and that evaluate, apply and explain the saved model."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.functions.features import ALL_FEATURES, FEATURE_SETS
from plyworks.modeling.model import OutcomeModel
from plyworks.operators import metrics
from plyworks.operators.dataset import GameSplit
from plyworks.plans import evaluation, release, training
from plyworks.queries.datasets import (
    CLEAN_GAMES_SQL,
    DESIGN_MATRIX_SQL,
    MAJORITY_CLASS_SQL,
)
from plyworks.queries.dumps import DUMP_GAMES_SQL
from plyworks.queries.runs import RUN_METRICS_SQL
from plyworks.sources.scratch import create_scratch_dir
from plyworks.sources.staged import read_games
from plyworks.sources.tables import read_table


def train_minimal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on ratings and time control only, and score the holdout set."""
    return training.train_model(
        read_games(spark, data_dir), feature_set="minimal"
    ).forecasts


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production model on all features, save and reload it, and score the holdout set."""
    return training.train_model(
        read_games(spark, data_dir), create_scratch_dir(spark)
    ).forecasts


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from engineered and history features on the same holdout set."""
    return training.compare_feature_sets(read_games(spark, data_dir))


def compare_class_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy lost by weighting classes so that the model predicts draws."""
    return training.compare_weighting(read_games(spark, data_dir))


def tune_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 40 tuning trials on a time-ordered validation set and evaluate the best on the holdout."""
    return training.tune_model(read_games(spark, data_dir)).trials


def release_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a production model from staged games, and report its parameters and metrics."""
    return release.release_model(
        spark, data_dir, create_scratch_dir(spark), create_scratch_dir(spark)
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a periodically retrained model against the higher-Elo baseline over time."""
    return training.walk_forward(read_games(spark, data_dir))


def train_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model and score every clean game, as a baseline for the boosted trees."""
    return training.linear_forecasts(read_games(spark, data_dir))


def margins_sql(matrix_sql: str, key: str) -> str:
    """Build SQL that traverses `model_trees` for each row's three class margins after each round."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT {key}, [{", ".join(ALL_FEATURES)}] AS x FROM ({matrix_sql})
    ), nodes AS MATERIALIZED (
        SELECT *, list_position({list(ALL_FEATURES)}, feature) AS place FROM model_trees
    ), walk AS (
        SELECT {key}, round_no, class_no, node_no FROM inputs JOIN nodes ON node_no = 0
        UNION ALL
        SELECT {key}, round_no, class_no,
               if(coalesce(x[place] < threshold, missing_left), left_no, right_no)
        FROM walk JOIN nodes USING (round_no, class_no, node_no) JOIN inputs USING ({key})
        WHERE feature <> 'Leaf'
    )
    SELECT {key}, round_no, [sum(sum(leaf_value) FILTER (class_no = 0)) OVER so_far,
                             sum(sum(leaf_value) FILTER (class_no = 1)) OVER so_far,
                             sum(sum(leaf_value) FILTER (class_no = 2)) OVER so_far] AS margins
    FROM walk JOIN nodes USING (round_no, class_no, node_no) WHERE feature = 'Leaf'
    GROUP BY {key}, round_no WINDOW so_far AS (PARTITION BY {key} ORDER BY round_no)
    """


_SOFTMAX = "[exp(m) / list_sum([exp(n) FOR n IN margins]) FOR m IN margins]"


def prediction_sql(matrix_sql: str, key: str) -> str:
    """Build SQL for each row's class probabilities and prediction using all of `model_trees`."""
    return f"""
    SELECT {key}, p[1] AS p_white, p[2] AS p_black, p[3] AS p_draw,
           list_position(margins, list_max(margins)) - 1 AS prediction
    FROM (SELECT *, {_SOFTMAX} AS p FROM ({margins_sql(matrix_sql, key)}))
    WHERE round_no = (SELECT max(round_no) FROM model_trees)
    """


HOLDOUT_PREDICTIONS_SQL = f"""
WITH holdout AS (FROM ({DESIGN_MATRIX_SQL}) WHERE split = 'holdout')
SELECT * FROM (SELECT game_id, target FROM holdout)
JOIN ({prediction_sql("FROM holdout", "game_id")}) USING (game_id)
"""


def _load_model_and_games(
    spark: SparkSession, data_dir: str
) -> tuple[OutcomeModel, DataFrame]:
    return OutcomeModel.load(spark, data_dir), read_games(spark, data_dir)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's probabilities and predicted outcome for every holdout game."""
    return evaluation.forecast_holdout(*_load_model_and_games(spark, data_dir))


HOLDOUT_METRICS_SQL = f"""
WITH scored_games AS (
    SELECT 'saved' AS run_name, target, [p_white, p_black, p_draw] AS probability
    FROM ({HOLDOUT_PREDICTIONS_SQL})
    UNION ALL SELECT 'saved', NULL, NULL
)
SELECT usable_rows AS games, * EXCLUDE (run_name, usable_rows, skipped_rows)
FROM ({RUN_METRICS_SQL})
"""


def saved_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's holdout accuracy, macro F1, log loss, draw recall and Brier scores."""
    metrics_df = metrics.forecast_metrics(predict_holdout(spark, data_dir))
    return metrics_df.withColumnRenamed("usable_rows", "games").drop("skipped_rows")


def holdout_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each holdout prediction into exact per-feature Shapley values and a bias term."""
    model, games = _load_model_and_games(spark, data_dir)
    return model.attributions(GameSplit(games).holdout_matrix(model.features))


def explain_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved model's features by mean absolute Shapley value on a holdout sample."""
    return evaluation.explain_model(*_load_model_and_games(spark, data_dir))


def feature_impact_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importance for White wins, Black wins and draws on the full holdout set."""
    return evaluation.impact_by_class(holdout_attributions(spark, data_dir))


_FEATURE_SUBSETS_SQL = ", ".join(
    [f"('{name}', {list(features)})" for name, features in FEATURE_SETS.items()]
    + [
        f"('without_{dropped}', {[n for n in ALL_FEATURES if n != dropped]})"
        for dropped in ALL_FEATURES
    ]
)

MISSING_FEATURE_COST_SQL = f"""
WITH aligned AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, game_id, target, layout,
           {len(ALL_FEATURES)} - len(present) AS filled_columns,
           {", ".join(f"if('{name}' IN present, {name}, 0) AS {name}" for name in ALL_FEATURES)}
    FROM ({DESIGN_MATRIX_SQL}), (VALUES {_FEATURE_SUBSETS_SQL}) AS layouts(layout, present)
    WHERE split = 'holdout'
), scored AS (
    SELECT *, max(prediction) FILTER (layout = 'full') OVER (PARTITION BY game_id) AS with_all
    FROM aligned JOIN ({prediction_sql("FROM aligned", "row_key")}) USING (row_key)
)
SELECT layout, filled_columns, count(*) AS games, avg((prediction = target)::INT) AS accuracy,
       avg(-ln(greatest([p_white, p_black, p_draw][target + 1], 1e-15))) AS log_loss,
       count(*) FILTER (prediction <> with_all) AS changed_predictions
FROM scored GROUP BY ALL
"""


def missing_feature_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how holdout metrics degrade when missing features are silently zero-filled."""
    return evaluation.evaluate_feature_ablation(*_load_model_and_games(spark, data_dir))


LOSS_CURVE_SQL = f"""
WITH matrix AS ({DESIGN_MATRIX_SQL})
SELECT round_no, split, count(*) AS games,
       avg(-ln(greatest(({_SOFTMAX})[target + 1], 1e-15))) AS log_loss
FROM matrix JOIN ({margins_sql("FROM matrix", "game_id")}) USING (game_id) GROUP BY ALL
"""


def loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout loss after each boosting round, to show where it stops improving."""
    model, games = _load_model_and_games(spark, data_dir)
    return model.loss_curve(GameSplit(games).matrix(model.features), "split")


SEGMENT_METRICS_SQL = f"""
WITH holdout AS (
    SELECT f.*, c.game_category AS speed,
           if(white_is_first_game + black_is_first_game > 0, 'newcomer', 'known') AS seen,
           CASE sign(c.elo_diff) WHEN 1 THEN 0 WHEN -1 THEN 1
                ELSE ({MAJORITY_CLASS_SQL}) END AS rule
    FROM ({HOLDOUT_PREDICTIONS_SQL}) f JOIN ({CLEAN_GAMES_SQL}) c USING (game_id)
    JOIN ({DESIGN_MATRIX_SQL}) USING (game_id)
)
SELECT coalesce(speed, 'All') AS game_category, coalesce(seen, 'All') AS experience,
       count(*) AS games, avg((prediction = target)::INT) AS accuracy,
       avg(-ln(greatest([p_white, p_black, p_draw][target + 1], 1e-15))) AS log_loss,
       avg((rule = target)::INT) AS higher_elo_accuracy
FROM holdout GROUP BY CUBE (speed, seen) HAVING games > 0
"""


def holdout_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model with the higher-Elo baseline by game category and cold-start status."""
    return evaluation.evaluate_by_segment(*_load_model_and_games(spark, data_dir))


BACKTEST_SQL = f"""
WITH archive AS (FROM games), arrivals AS MATERIALIZED (
    SELECT * REPLACE (game_id + (SELECT coalesce(max(game_id), 0) FROM archive) AS game_id)
    FROM ({DUMP_GAMES_SQL})
), matrix AS (
    WITH games AS (FROM archive UNION ALL SELECT * EXCLUDE (dump_name) FROM arrivals)
    FROM ({DESIGN_MATRIX_SQL}) JOIN (SELECT game_id, dump_name FROM arrivals) USING (game_id)
)
SELECT * FROM (SELECT game_id, dump_name, target FROM matrix)
JOIN ({prediction_sql("FROM matrix", "game_id")}) USING (game_id)
"""


def score_new_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved model on new dumps, including archived games in the history features."""
    lines = read_table(spark, data_dir, "pgn_lines")
    return evaluation.backtest_dumps(*_load_model_and_games(spark, data_dir), lines)
