"""Queries that clean and score game prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.functions.features import ALL_FEATURES
from plyworks.functions.forecasts import PERCENTAGE_COLUMNS
from plyworks.operators.dataset import labelled_games, with_features
from plyworks.operators.history import current_form
from plyworks.operators.requests import (
    REQUEST_COLUMN,
    hourly_quality,
    build_request_features,
    compute_training_serving_skew,
    with_archived_form,
)
from plyworks.plans.scoring import score_requests
from plyworks.queries.datasets import (
    CLEAN_GAMES_SQL,
    DERIVED_FEATURES_SQL,
    DESIGN_MATRIX_SQL,
    FEATURES_AS_DOUBLES_SQL,
    INDICATORS_SQL,
    PLAYER_FORM_SQL,
)
from plyworks.queries.dumps import SPACE_CLASS
from plyworks.queries.models import prediction_sql
from plyworks.sources.staged import read_games
from plyworks.sources.tables import read_table


def _trimmed_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


def _rating_sql(field: str) -> str:
    """Build SQL that parses a rating field as an unclipped whole number, or null if invalid."""
    digits = rf"regexp_replace(regexp_replace({field}, '\.[0-9]*', '', 'g'), '[^0-9-]', '', 'g')"
    return f"try_cast(regexp_extract({digits}, '^-?[0-9]+$') AS DOUBLE)"


def _number_sql(field: str) -> str:
    decimal_pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    number = f"try_cast(regexp_extract({_trimmed_sql(field)}, '{decimal_pattern}') AS DOUBLE)"
    return f"if(isfinite({number}), {number}, NULL)"


def _side_sql(side: str) -> str:
    fields = (f"{side[0]}_history", f"{side[0]}_form")
    missing_checks = [
        f"coalesce(lower({_trimmed_sql(field)}) = 'nan', true)" for field in fields
    ]
    history, form = (
        f"if({is_missing}, 0.5, {_number_sql(f)})"
        for is_missing, f in zip(missing_checks, fields)
    )
    return f"""
    least(greatest(coalesce({_rating_sql(f"{side}_elo")}, 1500), 100), 3500) AS {side}_elo,
    if({history} + {form} IS NULL, 0.5, least(greatest({history}, 0), 1))
        AS {side}_smoothed_winrate,
    if({history} + {form} IS NULL, 0.5, least(greatest({form}, 0), 1)) AS {side}_recent_form,
    {missing_checks[0]} AS {side}_is_first_game
    """


REQUEST_FEATURES_SQL = f"""
WITH cleaned AS (
    SELECT request_id, {_side_sql("white")}, {_side_sql("black")},
           greatest({_number_sql("base_time")}, 0) AS base_time,
           greatest({_number_sql("increment")}, 0) AS increment,
           coalesce({_trimmed_sql("game_category")}, '') AS game_category
    FROM (SELECT DISTINCT * FROM pairings)
)
SELECT request_id, {FEATURES_AS_DOUBLES_SQL} FROM (
    SELECT *, white_elo - black_elo AS elo_diff, {DERIVED_FEATURES_SQL}, {INDICATORS_SQL}
    FROM cleaned
)
"""


def _read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate requests. Retries repeat the whole row, so `distinct()` is enough."""
    return read_table(spark, data_dir, "pairings").distinct()


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 22 model features for each request, with defaults for missing or invalid values."""
    matrix = build_request_features(_read_distinct_requests(spark, data_dir))
    return matrix.select(f"{REQUEST_COLUMN}.request_id", *ALL_FEATURES)


HOURLY_QUALITY_SQL = f"""
SELECT to_timestamp(3600 * floor(epoch(requested_at) / 3600)) AS hour_start, count(*) AS requests,
       count(*) FILTER (w IS NULL OR b IS NULL) AS defaulted_rating,
       count(*) FILTER (w NOT BETWEEN 100 AND 3500 OR b NOT BETWEEN 100 AND 3500) AS clipped_rating,
       count(*) FILTER (white_is_first_game + black_is_first_game > 0) AS cold_start,
       count(*) FILTER (game_category_bullet + game_category_classical + game_category_rapid
                        + game_category_untimed = 0) AS fallback_category
FROM (
    SELECT DISTINCT request_id, requested_at, {_rating_sql("white_elo")} AS w,
           {_rating_sql("black_elo")} AS b
    FROM pairings WHERE requested_at IS NOT NULL
) JOIN ({REQUEST_FEATURES_SQL}) USING (request_id)
GROUP BY ALL
"""


def request_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored requests that needed defaults or clipping per hour, to backfill the monitor."""
    return hourly_quality(
        _read_distinct_requests(spark, data_dir).dropna(subset="requested_at")
    )


SCORED_PAIRINGS_SQL = f"""
WITH matrix AS ({REQUEST_FEATURES_SQL})
SELECT pairings.*, round_even(100 * p_white, 2) AS white_win_prob,
       round_even(100 * p_black, 2) AS black_win_prob, round_even(100 * p_draw, 2) AS draw_prob,
       matrix.white_elo::INT AS sanitized_white_elo, matrix.black_elo::INT AS sanitized_black_elo,
       CASE 1 WHEN game_category_bullet THEN 'Bullet' WHEN game_category_classical THEN 'Classical'
              WHEN game_category_rapid THEN 'Rapid' WHEN game_category_untimed THEN 'Untimed'
              ELSE 'Blitz (Fallback)' END AS applied_category
FROM pairings JOIN matrix USING (request_id)
JOIN ({prediction_sql("FROM matrix", "request_id")}) USING (request_id)
"""


def score_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the saved model, adding outcome percentages and sanitized inputs."""
    return score_requests(data_dir, read_table(spark, data_dir, "pairings"))


SCORED_WITH_HISTORY_SQL = f"""
WITH form AS ({PLAYER_FORM_SQL}), looked_up AS (
    SELECT DISTINCT p.* REPLACE (
               w.smoothed_winrate::VARCHAR AS w_history, w.recent_form::VARCHAR AS w_form,
               b.smoothed_winrate::VARCHAR AS b_history, b.recent_form::VARCHAR AS b_form),
           coalesce(w.games, 0) AS white_games_prior, coalesce(b.games, 0) AS black_games_prior
    FROM pairings p
    LEFT JOIN form w ON w.username = p.white AND w.color = 'White'
    LEFT JOIN form b ON b.username = p.black AND b.color = 'Black'
)
SELECT request_id, white_games_prior, black_games_prior, white_win_prob, black_win_prob, draw_prob
FROM (WITH pairings AS (FROM looked_up) FROM ({SCORED_PAIRINGS_SQL}))
"""


def score_pairings_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request using player form from the archive instead of the request's own values."""
    form = current_form(labelled_games(read_games(spark, data_dir)))
    scored = score_requests(
        data_dir, with_archived_form(_read_distinct_requests(spark, data_dir), form)
    )
    return scored.select(
        "request_id", "white_games_prior", "black_games_prior", *PERCENTAGE_COLUMNS
    )


TRAINING_SERVING_SKEW_SQL = f"""
WITH trained AS ({DESIGN_MATRIX_SQL}), pairings AS (
    SELECT game_id AS request_id, c.white_elo::VARCHAR AS white_elo,
           c.black_elo::VARCHAR AS black_elo, c.base_time::VARCHAR AS base_time,
           c.increment::VARCHAR AS increment, game_category,
           if(white_is_first_game = 0, white_smoothed_winrate::VARCHAR, NULL) AS w_history,
           if(white_is_first_game = 0, white_recent_form::VARCHAR, NULL) AS w_form,
           if(black_is_first_game = 0, black_smoothed_winrate::VARCHAR, NULL) AS b_history,
           if(black_is_first_game = 0, black_recent_form::VARCHAR, NULL) AS b_form
    FROM trained JOIN ({CLEAN_GAMES_SQL}) c USING (game_id)
), pairs AS (
    SELECT unnest({list(ALL_FEATURES)}) AS feature, unnest(t.x) AS learnt, unnest(s.x) AS served
    FROM (SELECT game_id, [{", ".join(ALL_FEATURES)}] AS x FROM trained) t
    JOIN (SELECT request_id, [{", ".join(ALL_FEATURES)}] AS x FROM ({REQUEST_FEATURES_SQL})) s
        ON request_id = game_id
)
SELECT feature, count(served) AS games, count(served) - count(learnt) AS null_in_training,
       count(*) FILTER (abs(learnt - served) > 1e-9) AS differing
FROM (SELECT unnest({list(ALL_FEATURES)}) AS feature) LEFT JOIN pairs USING (feature) GROUP BY ALL
"""


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feature, the games whose value differs between training and serving."""
    games = labelled_games(read_games(spark, data_dir))
    return compute_training_serving_skew(
        with_features(games, ALL_FEATURES, keep=["game_category"])
    )
