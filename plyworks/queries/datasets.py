"""Queries that build training data from staged games without data leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions import features
from plyworks.operators import metrics, sketches
from plyworks.operators.dataset import (
    GameSplit,
    fit_levels,
    labelled_games,
    class_weight_column,
)
from plyworks.operators.history import with_history, with_previous_points
from plyworks.operators.sampling import sample_rows
from plyworks.plans.scoring import publish_player_form
from plyworks.plans.training import measure_baselines
from plyworks.queries.star import PREGAME_SQL
from plyworks.sources.scratch import create_scratch_dir
from plyworks.sources.staged import read_games

CLEAN_GAMES_SQL = f"""
SELECT *, list_position(['1-0', '0-1', '1/2-1/2'], result) - 1 AS target,
       [1, 0, 0.5][target + 1]::DOUBLE AS white_points,
       row_number() OVER (ORDER BY game_id) - 1 AS row_index,
       85 * count(*) OVER () // 100 AS train_rows,
       if(row_index < train_rows, 'train', 'holdout') AS split
FROM ({PREGAME_SQL})
WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL AND result IN ('1-0', '0-1', '1/2-1/2')
"""

MAJORITY_CLASS_SQL = f"""
SELECT target FROM ({CLEAN_GAMES_SQL}) WHERE split = 'train'
GROUP BY target ORDER BY count(*) DESC, target LIMIT 1
"""

BASELINES_SQL = f"""
SELECT (SELECT count(*) FROM games) AS initial_rows, count(*) AS clean_rows,
       (SELECT count(*) FROM games) - count(*) AS dropped_rows,
       100 - 100 * count(*) / (SELECT nullif(count(*), 0) FROM games) AS dropped_percent,
       avg((target = 0)::INT) AS white_win_share, avg((target = 1)::INT) AS black_win_share,
       avg((target = 2)::INT) AS draw_share, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'holdout') AS holdout_rows, any_value(majority) AS majority_class,
       avg((target = majority)::INT) FILTER (split = 'holdout') AS majority_accuracy,
       avg((target = CASE sign(elo_diff) WHEN 1 THEN 0 WHEN -1 THEN 1 ELSE majority END)::INT)
           FILTER (split = 'holdout' AND majority IS NOT NULL) AS higher_elo_accuracy
FROM (SELECT *, ({MAJORITY_CLASS_SQL}) AS majority FROM ({CLEAN_GAMES_SQL}))
"""


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the majority-class and higher-Elo baselines on the latest 15% of games."""
    return measure_baselines(read_games(spark, data_dir)).report


TRAINING_SPLIT_SQL = f"""
SELECT game_id, row_index, split,
       split = 'train' AND row_index >= 85 * train_rows // 100 AS is_validation, target, white,
       black, white_elo, black_elo, elo_diff, base_time, increment, game_category
FROM ({CLEAN_GAMES_SQL})
"""


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labelled games chronologically and split them into training, validation and holdout."""
    split = GameSplit(read_games(spark, data_dir))
    return split.indexed().select(
        "game_id",
        "row_index",
        "split",
        split.is_validation.alias("is_validation"),
        "target",
        "white",
        "black",
        *features.BASIC_FEATURES,
        "game_category",
    )


OUTCOME_SHARES_SQL = f"""
SELECT *, games / sum(games) OVER (PARTITION BY split, game_category) AS share
FROM (
    SELECT split, coalesce(game_category, 'All') AS game_category, result, count(*) AS games
    FROM ({CLEAN_GAMES_SQL}) AS clean GROUP BY split, result, ROLLUP (clean.game_category)
)
"""


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win and draw rates by game category for the training and holdout sets."""
    return metrics.outcome_shares(GameSplit(read_games(spark, data_dir)).games)


DERIVED_FEATURES_SQL = """
abs(white_elo - black_elo) AS abs_elo_diff, (white_elo + black_elo) / 2 AS avg_elo,
(white_elo > black_elo)::INT AS white_is_higher,
1 / (1 + pow(10, (black_elo - white_elo) / 400)) AS elo_exp_white,
coalesce(increment > 0, false)::INT AS has_increment,
base_time + 40 * increment::DOUBLE AS est_total_time,
40 * increment::DOUBLE / nullif(base_time::DOUBLE + 1, 0) AS increment_reliance
"""

ROW_FEATURES_SQL = (
    f"SELECT game_id, elo_diff, {DERIVED_FEATURES_SQL} FROM ({CLEAN_GAMES_SQL})"
)


def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating and clock features for each clean game, using only pre-game information."""
    enriched = labelled_games(read_games(spark, data_dir)).withColumns(
        features.derived_features()
    )
    return enriched.select("game_id", "elo_diff", *features.DERIVED_FEATURES)


# The exponential weight falls below 1e-34 after 400 games, so the window can be truncated there.
PLAYER_COLOR_HISTORY_SQL = f"""
WITH clean AS ({CLEAN_GAMES_SQL}), seats AS (
    SELECT game_id, white AS username, 'White' AS color, white_points AS won FROM clean
    UNION ALL SELECT game_id, black, 'Black', 1 - white_points FROM clean
), running AS (
    SELECT *, count(*) OVER seat AS games, sum(won) OVER seat AS points,
           list_reverse(list(won) OVER (seat ROWS 400 PRECEDING)) AS latest
    FROM seats WINDOW seat AS (PARTITION BY username, color ORDER BY game_id)
), rated AS (
    SELECT * EXCLUDE (latest), (points + 10) / (games + 20) AS smoothed_winrate,
           list_sum([x * pow(9 / 11, k) FOR x, k IN latest])
               / list_sum([pow(9 / 11, k) FOR x, k IN latest]) AS recent_form
    FROM running
)
SELECT *, lag(won) OVER seat AS won_before,
       lag(smoothed_winrate, 1, 0.5) OVER seat AS winrate_before,
       lag(recent_form, 1, 0.5) OVER seat AS form_before
FROM rated WINDOW seat AS (PARTITION BY username, color ORDER BY game_id)
"""

_BOTH_PLAYERS_HISTORY_SQL = f"""
WITH seats AS ({PLAYER_COLOR_HISTORY_SQL})
SELECT game_id, w, b
FROM (FROM seats WHERE color = 'White') w JOIN (FROM seats WHERE color = 'Black') b USING (game_id)
"""

HISTORY_FEATURES_SQL = f"""
SELECT game_id, w.games - 1 AS white_games_prior, b.games - 1 AS black_games_prior,
       w.winrate_before AS white_smoothed_winrate, b.winrate_before AS black_smoothed_winrate,
       w.form_before AS white_recent_form, b.form_before AS black_recent_form,
       (w.games = 1)::INT AS white_is_first_game, (b.games = 1)::INT AS black_is_first_game
FROM ({_BOTH_PLAYERS_HISTORY_SQL})
"""


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both players' history features for their colour, excluding the current game."""
    history = with_history(labelled_games(read_games(spark, data_dir)))
    return history.select(
        "game_id", "white_games_prior", "black_games_prior", *features.HISTORY_FEATURES
    )


PRIOR_POINTS_SQL = f"""
SELECT game_id, w.won AS white_points, b.won AS black_points,
       w.won_before AS white_previous_points, b.won_before AS black_previous_points,
       w.points - w.won AS white_points_prior, b.points - b.won AS black_points_prior
FROM ({_BOTH_PLAYERS_HISTORY_SQL})
"""


def earlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, previous and cumulative prior points underlying the history features."""
    points = with_previous_points(labelled_games(read_games(spark, data_dir)))
    measures = ("points", "previous_points", "points_prior")
    return points.select(
        "game_id", *(f"{s}_{m}" for m in measures for s in ("white", "black"))
    )


PLAYER_FORM_SQL = f"""
SELECT username, color, games, points, game_id AS last_game_id, smoothed_winrate, recent_form
FROM ({PLAYER_COLOR_HISTORY_SQL}) QUALIFY game_id = max(game_id) OVER (PARTITION BY username, color)
"""


def player_form_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each player's current win rate and form in each colour."""
    return publish_player_form(read_games(spark, data_dir), create_scratch_dir(spark))


CATEGORY_INDICATORS_SQL = f"""
WITH clean AS ({CLEAN_GAMES_SQL}), listed AS (
    SELECT *, (SELECT list(DISTINCT game_category ORDER BY game_category)[2:]
               FROM clean WHERE split = 'train') AS levels
    FROM clean
)
SELECT game_id, 'game_category_' || lower(unnest(levels)) AS indicator, split,
       generate_subscripts(levels, 1)::INT AS level_no,
       (game_category = unnest(levels))::INT AS flag
FROM listed
"""


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode game_category for all games, fitting the levels on the training set only."""
    split = GameSplit(read_games(spark, data_dir))
    indicators = features.one_hot_encode(
        "game_category", fit_levels(split.train, "game_category")
    )
    indicator_names = F.lit(list(indicators)).cast("array<string>")
    position = F.col("place")
    return split.games.select(
        "*", F.posexplode(indicator_names).alias("place", "indicator")
    ).select(
        "game_id",
        "indicator",
        "split",
        (position + 1).alias("level_no"),
        F.array(*indicators.values()).cast("array<int>")[position].alias("flag"),
    )


INDICATORS_SQL = """
lower(game_category) = 'bullet' AS game_category_bullet,
lower(game_category) = 'classical' AS game_category_classical,
lower(game_category) = 'rapid' AS game_category_rapid,
lower(game_category) = 'untimed' AS game_category_untimed
"""
FEATURES_AS_DOUBLES_SQL = ", ".join(
    f"{name}::DOUBLE AS {name}" for name in features.ALL_FEATURES
)

DESIGN_MATRIX_SQL = f"""
SELECT game_id, split, target, {FEATURES_AS_DOUBLES_SQL}
FROM (SELECT *, {DERIVED_FEATURES_SQL}, {INDICATORS_SQL} FROM ({CLEAN_GAMES_SQL}))
JOIN ({HISTORY_FEATURES_SQL}) USING (game_id)
"""


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split, target and 22 features of each clean game, in the model's column order."""
    return GameSplit(read_games(spark, data_dir)).matrix()


CLASS_WEIGHTS_SQL = f"""
SELECT game_id, target,
       count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target))
           AS weight
FROM ({CLEAN_GAMES_SQL}) WHERE split = 'train'
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training game so that all three outcome classes have the same total weight."""
    split = GameSplit(read_games(spark, data_dir))
    weight = class_weight_column(split.balanced_weights)
    return split.train.select("game_id", "target", weight.alias("weight"))


def sample_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded uniform sample of 10,000 games, independent of row order and file layout."""
    return sample_rows(read_games(spark, data_dir), "game_id")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature in training and holdout, to detect drift."""
    return sketches.approx_percentiles(
        design_matrix(spark, data_dir), "split", features.ALL_FEATURES
    )
