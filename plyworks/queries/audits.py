"""Data quality queries for staged tables and star schema exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from plyworks.operators import audit, constraints, play
from plyworks.operators.parsing import renumber_by_ply
from plyworks.plans.audits import audit_export, audit_staged
from plyworks.sources import files
from plyworks.sources.exports import (
    find_export,
    read_export,
    read_exported,
    require_export,
    stored_name,
)
from plyworks.sources.staged import StagedStore, read_games, read_moves

STAGED_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM games) AS game_rows, count(*) AS move_rows,
       (SELECT count(*) FROM games WHERE white_elo IS NULL OR black_elo IS NULL) AS unrated_games,
       (SELECT count(*) FROM games ANTI JOIN moves USING (game_id)) AS games_without_moves,
       (SELECT count(DISTINCT game_id) FROM moves ANTI JOIN games USING (game_id))
           AS orphan_game_ids,
       (SELECT count(*) FROM moves ANTI JOIN games USING (game_id)) AS orphan_moves,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM moves GROUP BY game_id))
           AS longest_game_plies,
       avg((color = 'White')::INT) AS white_share, avg((color = 'Black')::INT) AS black_share,
       avg((clock IS NOT NULL)::INT) AS clock_share
FROM moves
"""


def audit_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity of staged games and moves, and each colour's share of plies."""
    return audit_staged(spark, data_dir)


_KEY_SIZES_SQL = """
SELECT 'star_players' AS item, 'player_id' AS key, count(*) AS size
FROM star_players GROUP BY player_id
UNION ALL SELECT 'star_openings', 'opening_id', count(*) FROM star_openings GROUP BY opening_id
UNION ALL SELECT 'star_games', 'game_id', count(*) FROM star_games GROUP BY game_id
UNION ALL VALUES
    ('star_players', 'player_id', 0), ('star_openings', 'opening_id', 0),
    ('star_games', 'game_id', 0)
"""

EXPORT_SUMMARY_SQL = f"""
WITH sizes AS ({_KEY_SIZES_SQL})
SELECT 'rows' AS section, item, sum(size)::BIGINT AS n FROM sizes GROUP BY item
UNION ALL SELECT 'duplicate_keys', item, sum(if(size > 1, size, 0))::BIGINT FROM sizes GROUP BY item
UNION ALL SELECT 'game_category', game_category, count(*) FROM star_games GROUP BY game_category
"""


def audit_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, duplicate key and game category counts for a star schema export."""
    return audit_export(spark, data_dir)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stored types and row, null and file counts of staged tables and any exported facts."""
    store = StagedStore(spark, data_dir)
    paths = {table: store.require(table) for table in ("games", "moves")}
    if fact_path := find_export(spark, data_dir)["fact_game"]:
        paths[stored_name(fact_path)] = [fact_path]
    profiles = [
        audit.profile(spark.read.parquet(*map(files.literal, paths[table])), table)
        for table in paths
    ]
    return reduce(DataFrame.union, profiles)


COLOR_BALANCE_SQL = """
SELECT has_clocks, color, count(*) AS plies,
       count(*) / sum(count(*)) OVER (PARTITION BY has_clocks) AS share,
       count(*) FILTER (color <> if(ply % 2 = 1, 'White', 'Black')) AS off_parity
FROM (SELECT *, count(clock) OVER (PARTITION BY game_id) > 0 AS has_clocks FROM moves)
GROUP BY has_clocks, color
"""


def color_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each colour's ply share in games with and without clocks, to detect mislabelling."""
    return audit.color_shares(read_moves(spark, data_dir))


CLOCK_SECONDS_SQL = r"""
if(regexp_full_match(clock, '[0-9]+:[0-9]+:[0-9]+(\.[0-9]+)?'),
   3600 * split_part(clock, ':', 1)::DOUBLE + 60 * split_part(clock, ':', 2)::DOUBLE
       + split_part(clock, ':', 3)::DOUBLE, NULL)
"""

RENUMBERED_MOVES_SQL = f"""
SELECT game_id, ply, number AS move_number, side AS color, san,
       {CLOCK_SECONDS_SQL} AS clock_seconds, number <> move_number OR side <> color AS relabelled
FROM (SELECT *, (ply + 1) // 2 AS number, if(ply % 2 = 1, 'White', 'Black') AS side FROM moves)
"""


def renumber_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute staged move numbers and colours from the ply, and convert clocks to seconds."""
    return renumber_by_ply(read_moves(spark, data_dir))


FIRST_PLIES_SQL = """
SELECT game_id, ply, white, black, coalesce(total, 0) AS total_plies, move_number, color, san
FROM games LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS total FROM moves
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ply) <= 10
) USING (game_id)
"""


def game_first_plies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's players, ply count and first ten plies."""
    return play.games_with_first_plies(
        read_games(spark, data_dir), read_moves(spark, data_dir)
    )


CONSTRAINT_REPORT_SQL = f"""
WITH rules (table_name, column_name, rule, most) AS (VALUES
    ('star_players', 'player_id', 'not_null', NULL), ('star_players', 'username', 'not_null', NULL),
    ('star_openings', 'opening_id', 'not_null', NULL), ('star_openings', 'eco', 'not_null', NULL),
    ('star_openings', 'opening', 'not_null', NULL), ('star_games', 'game_id', 'not_null', NULL),
    ('star_players', 'username', 'max_length', 255), ('star_openings', 'eco', 'max_length', 10),
    ('star_openings', 'opening', 'max_length', 255), ('star_games', 'result', 'max_length', 20),
    ('star_games', 'game_category', 'max_length', 50),
    ('star_games', 'white_elo', 'int_range', NULL), ('star_games', 'black_elo', 'int_range', NULL),
    ('star_games', 'elo_diff', 'int_range', NULL), ('star_games', 'total_moves', 'int_range', NULL)
), cells AS (
    SELECT 'star_players' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM star_players)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'star_openings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM star_openings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'star_games', * FROM (SELECT COLUMNS(*)::VARCHAR FROM star_games)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, rule, count(cells.column_name) FILTER (CASE rule
    WHEN 'not_null' THEN cell IS NULL WHEN 'max_length' THEN length(cell) > most
    ELSE cell IS NOT NULL AND try_cast(cell AS INT) IS NULL END) AS violations
FROM rules LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
UNION ALL
SELECT item, key, 'primary_key', sum(if(size > 1, size, 0))::BIGINT
FROM ({_KEY_SIZES_SQL}) GROUP BY item, key
"""


def star_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows violating each warehouse key, not-null, length and range constraint."""
    table_names = map(stored_name, require_export(spark, data_dir).values())
    tables = read_export(spark, data_dir).tables().values()
    return constraints.constraint_report(dict(zip(table_names, tables)))


ORPHAN_KEYS_SQL = """
SELECT game_id, key_column, missing_key, count(*) AS fact_rows
FROM star_games
    UNPIVOT (missing_key FOR key_column IN (white_player_id, black_player_id, opening_id))
WHERE if(key_column = 'opening_id', missing_key NOT IN (SELECT opening_id FROM star_openings),
         missing_key NOT IN (SELECT player_id FROM star_players))
GROUP BY ALL
"""


def star_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose player or opening key has no matching dimension row."""
    return constraints.orphan_keys(read_export(spark, data_dir))


DUPLICATE_OPENINGS_SQL = """
SELECT *, count(*) OVER same_key AS key_rows,
       count(DISTINCT (eco, opening)) OVER same_key AS key_variants,
       (SELECT count(*) FROM star_games g WHERE g.opening_id = o.opening_id) AS fact_rows
FROM star_openings o WINDOW same_key AS (PARTITION BY opening_id) QUALIFY key_rows > 1
"""


def duplicate_opening_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find opening rows with duplicate keys, and count the games that reference each key."""
    openings, facts = (
        read_exported(spark, data_dir, t) for t in ("dim_opening", "fact_game")
    )
    return audit.find_duplicate_dimension_rows(openings, facts, "opening_id")


RATING_GAP_HISTOGRAM_SQL = """
WITH ends AS (
    SELECT if(min(elo_diff) = max(elo_diff), 0.5, 0) AS spread,
           min(elo_diff)::DECIMAL(30, 1) - spread AS lo,
           max(elo_diff)::DECIMAL(30, 1) + spread AS hi
    FROM star_games HAVING count(elo_diff) > 0
), bins AS (
    SELECT bin, 50 * lo + bin * (hi - lo) AS since, since + hi - lo AS until
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM ends)
)
SELECT bin, since::DOUBLE / 50 AS bin_start, until::DOUBLE / 50 AS bin_end, count(elo_diff) AS n
FROM bins LEFT JOIN star_games
    ON 50 * elo_diff::DECIMAL(30, 1) >= since
    AND (50 * elo_diff::DECIMAL(30, 1) < until OR bin = 49)
GROUP BY ALL
"""


def elo_diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of elo_diff in the exported facts, using 50 equal-width bins."""
    return audit.histogram(read_exported(spark, data_dir, "fact_game"), "elo_diff")
