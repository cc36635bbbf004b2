"""Analytical queries on openings, players, game length and clock usage."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.modeling.strength import fit_strengths
from plyworks.operators import play, results, sketches
from plyworks.operators.pools import find_player_pools
from plyworks.queries.audits import CLOCK_SECONDS_SQL
from plyworks.queries.datasets import CLEAN_GAMES_SQL
from plyworks.queries.star import GAME_FEATURES_SQL, PREGAME_SQL
from plyworks.sources.exports import read_exported
from plyworks.sources.staged import read_games, read_moves

FREQUENT_SHARE = 0.0002

_IS_FINISHED = "result IN ('1-0', '0-1', '1/2-1/2')"
_RESULT_COUNTS_SQL = """
count(*) AS games, count(*) FILTER (result = '1-0') AS white_wins,
count(*) FILTER (result = '0-1') AS black_wins, count(*) FILTER (result = '1/2-1/2') AS draws
"""

OPENING_OUTCOMES_SQL = f"""
SELECT opening, {_RESULT_COUNTS_SQL},
       (white_wins + draws / 2) / nullif(white_wins + black_wins + draws, 0) AS white_score,
       avg(total_moves) AS mean_plies
FROM (SELECT DISTINCT * FROM star_games)
LEFT JOIN (SELECT opening_id, min(opening) AS opening FROM star_openings GROUP BY ALL)
    USING (opening_id)
GROUP BY opening
"""


def opening_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game counts, White's score and mean game length for each opening."""
    facts, openings = (
        read_exported(spark, data_dir, t) for t in ("fact_game", "dim_opening")
    )
    return results.results_by_opening(facts, openings)


PLAYER_SUMMARY_SQL = """
WITH facts AS (SELECT DISTINCT * FROM star_games), seats AS (
    SELECT game_id, white_player_id AS player_id, white_elo AS elo, result, '1-0' AS win FROM facts
    UNION ALL SELECT game_id, black_player_id, black_elo, result, '0-1' FROM facts
)
SELECT player_id,
       (SELECT min(username) FROM star_players p WHERE p.player_id = seats.player_id) AS username,
       count(*) FILTER (win = '1-0') AS as_white, count(*) FILTER (win = '0-1') AS as_black,
       count(*) FILTER (result = win) AS wins, count(*) FILTER (result = '1/2-1/2') AS draws,
       count(*) FILTER (result = reverse(win)) AS losses, max(elo) AS peak_elo,
       first(elo ORDER BY game_id DESC, elo DESC) FILTER (elo IS NOT NULL) AS latest_elo
FROM seats WHERE player_id IS NOT NULL GROUP BY player_id
"""


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's results across both colours, with their peak and latest rating."""
    facts, players = (
        read_exported(spark, data_dir, t) for t in ("fact_game", "dim_player")
    )
    return results.results_by_player(facts, players)


TOP_OPENINGS_SQL = f"""
SELECT rating_band,
       (row_number() OVER (PARTITION BY rating_band ORDER BY games DESC, eco, opening))::INT
           AS place,
       eco, opening, games, games / sum(games) OVER (PARTITION BY rating_band) AS share, white_score
FROM (
    SELECT 200 * floor((white_elo + black_elo) / 400)::BIGINT AS rating_band, eco, opening,
           count(*) AS games, avg(white_points) AS white_score
    FROM ({CLEAN_GAMES_SQL}) GROUP BY ALL
) QUALIFY place <= 5
"""


def top_openings_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played openings in each rating band."""
    return results.top_openings(read_games(spark, data_dir))


HEAD_TO_HEAD_SQL = f"""
SELECT player_a, player_b, count(*) AS games, count(*) FILTER (white = player_a) AS a_as_white,
       count(*) FILTER (winner = player_a) AS a_wins, count(*) FILTER (winner = player_b) AS b_wins,
       count(*) FILTER (winner IS NULL) AS draws, min(game_id) AS first_game_id,
       max(game_id) AS last_game_id
FROM (
    SELECT *, least(white, black) AS player_a, greatest(white, black) AS player_b,
           CASE result WHEN '1-0' THEN white WHEN '0-1' THEN black END AS winner
    FROM games WHERE {_IS_FINISHED} AND white <> black
) GROUP BY ALL
"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head results for each pair of players who have played each other."""
    return results.results_by_pair(read_games(spark, data_dir))


RATING_GAP_OUTCOMES_SQL = f"""
SELECT game_category, 50 * floor(elo_diff / 50)::BIGINT AS gap_from, {_RESULT_COUNTS_SQL},
       avg(white_points) AS actual_score, avg(1 / (1 + pow(10, -elo_diff / 400))) AS expected_score
FROM ({CLEAN_GAMES_SQL}) GROUP BY ALL
"""


def rating_gap_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare White's actual score with the Elo expected score, by rating gap and game category."""
    return results.results_by_rating_gap(read_games(spark, data_dir))


GAME_LENGTHS_SQL = f"""
SELECT game_category, result, games, with_moves, mean_plies,
       lengths[(with_moves + 1) // 2] AS median_plies,
       lengths[(9 * with_moves + 9) // 10] AS p90_plies, lengths[with_moves] AS max_plies
FROM (
    SELECT game_category, result, count(*) AS games, count(total_moves) AS with_moves,
           avg(total_moves) AS mean_plies, list(total_moves ORDER BY total_moves) AS lengths
    FROM ({GAME_FEATURES_SQL}) GROUP BY ALL
)
"""


def game_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise game length by category and result, showing why length would leak the target."""
    return play.length_statistics(
        read_games(spark, data_dir), read_moves(spark, data_dir)
    )


OPENING_TREE_SQL = f"""
WITH first_plies AS (
    SELECT game_id, san, (row_number() OVER (PARTITION BY game_id ORDER BY ply))::INT AS depth
    FROM moves QUALIFY depth <= 10
)
SELECT depth, line, {_RESULT_COUNTS_SQL}
FROM (
    SELECT *, string_agg(san, ' ') OVER (PARTITION BY game_id ORDER BY depth) AS line
    FROM first_plies
) JOIN games USING (game_id)
WHERE {_IS_FINISHED} GROUP BY ALL
"""


def opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result counts for every opening line of up to ten plies."""
    return play.opening_lines(read_games(spark, data_dir), read_moves(spark, data_dir))


THINK_TIMES_SQL = f"""
WITH clocked AS (SELECT *, {CLOCK_SECONDS_SQL} AS seconds FROM moves), timed AS (
    SELECT game_category, own.move_number,
           earlier.seconds - own.seconds + coalesce(increment, 0) AS spent
    FROM clocked own JOIN ({PREGAME_SQL}) USING (game_id)
    JOIN clocked earlier ON earlier.game_id = own.game_id AND earlier.ply = own.ply - 2
)
SELECT game_category, move_number, count(*) AS timed_moves,
       count(*) FILTER (spent < -1e-6) AS negative_moves,
       avg(spent) FILTER (spent >= -1e-6) AS mean_seconds,
       max(spent) FILTER (spent >= -1e-6) AS max_seconds
FROM timed WHERE spent IS NOT NULL GROUP BY ALL
"""


def think_time_by_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return think time statistics by game category and move number."""
    return play.think_times(read_games(spark, data_dir), read_moves(spark, data_dir))


TIME_TROUBLE_SQL = f"""
WITH sides AS (
    SELECT game_id, game_category, result,
           bool_or(10 * seconds < base_time) FILTER (ply % 2 = 1) AS white_in_trouble,
           bool_or(10 * seconds < base_time) FILTER (ply % 2 = 0) AS black_in_trouble
    FROM (SELECT *, {CLOCK_SECONDS_SQL} AS seconds FROM moves) JOIN ({PREGAME_SQL}) USING (game_id)
    WHERE {_IS_FINISHED} AND base_time > 0 GROUP BY ALL
)
SELECT game_category, white_in_trouble, black_in_trouble, {_RESULT_COUNTS_SQL}
FROM sides WHERE white_in_trouble IS NOT NULL AND black_in_trouble IS NOT NULL GROUP BY ALL
"""


def time_trouble_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result counts by game category and whether each side was in time trouble."""
    return play.time_trouble(read_games(spark, data_dir), read_moves(spark, data_dir))


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the player graph. Ratings are not comparable across them."""
    return find_player_pools(read_games(spark, data_dir))


def player_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's strength from results alone, adjusting for opponent strength."""
    return fit_strengths(read_games(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players per ECO code and overall."""
    return sketches.estimate_distinct_players(read_games(spark, data_dir), "eco")


def approx_frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent three-ply sequences at any point in a game."""
    sequences = play.move_sequences(read_moves(spark, data_dir))
    return sketches.find_frequent_values(sequences, "move_sequence", FREQUENT_SHARE)
