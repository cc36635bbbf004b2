"""Queries over raw PGN dumps stored as a table of lines."""

from pyspark.sql import DataFrame, SparkSession

from plyworks import schemas
from plyworks.operators import parsing
from plyworks.operators.audit import late_games
from plyworks.operators.framing import FramedDumps
from plyworks.operators.star import count_moves
from plyworks.plans.ingest import stage_lines
from plyworks.sources.scratch import create_scratch_dir
from plyworks.sources.staged import StagedStore
from plyworks.sources.tables import read_table

SPACE_CLASS = r"[\t-\r\x85\p{Z}]"

# Patterns over hex-encoded UTF-8: a valid character, and the longest prefix of a truncated one.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_START = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_CONTINUATION_BYTE})"
_FOUR_BYTE_START = f"(?:F0[9AB].|F48.|F[123]{_CONTINUATION_BYTE})"
_VALID_UTF8_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8_SEQUENCE = (
    f"{_THREE_BYTE_START}|{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|.."
)

RECORD_LINES_SQL = rf"""
WITH decoded AS (
    SELECT dump_name, line_no, coalesce(try(decode(line)), decode(unhex(array_to_string([
        if(regexp_full_match(piece, '{_VALID_UTF8_SEQUENCE}'), piece, 'EFBFBD')
        FOR piece IN regexp_extract_all(hex(line), '{_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}')], '')))) AS raw
    FROM pgn_lines
), lines AS (
    SELECT dump_name, line_no,
           regexp_replace(raw, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g') AS text,
           starts_with(text, '[') AND NOT starts_with(text, '[%') AS is_tag,
           NOT is_tag AND regexp_matches(text, '(1-0|0-1|1/2-1/2|\*)$') AS closes
    FROM decoded
), marked AS (
    SELECT *, starts_with(text, '[Event ')
              OR lag(closes, 1, true) OVER (PARTITION BY dump_name ORDER BY line_no) AS begins
    FROM lines WHERE text <> ''
)
SELECT *, (sum(begins::INT) OVER (PARTITION BY dump_name ORDER BY line_no))::BIGINT AS record_no
FROM marked
"""

GAME_RECORDS_SQL = f"""
SELECT dump_name, record_no, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       count(*) FILTER (is_tag) AS tag_lines,
       coalesce(string_agg(text, ' ' ORDER BY line_no) FILTER (NOT is_tag), '') AS movetext,
       bool_or(closes) AS closed
FROM ({RECORD_LINES_SQL}) GROUP BY ALL
"""


def _read_framed_dumps(spark: SparkSession, data_dir: str) -> FramedDumps:
    return FramedDumps(read_table(spark, data_dir, "pgn_lines"))


def frame_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every PGN record, complete or truncated, with its line range and movetext."""
    return _read_framed_dumps(spark, data_dir).records.drop("header", "game_id")


GAME_TAGS_SQL = f"""
WITH tags AS (
    SELECT *, text[2:-2] AS inside, strpos(inside, ' "') AS gap
    FROM ({RECORD_LINES_SQL}) WHERE is_tag
)
SELECT dump_name, record_no, left(inside, gap - 1) AS tag_name,
       arg_max(rtrim(substr(inside, gap + 2), '"'), line_no) AS tag_value
FROM tags WHERE gap > 0 GROUP BY ALL
"""


def parse_game_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the header tags of every record, including tags not in the staging schema."""
    return parsing.extract_tags(
        _read_framed_dumps(spark, data_dir).records, "dump_name", "record_no"
    )


REJECTED_RECORDS_SQL = f"""
SELECT dump_name, record_no, first_line_no, last_line_no, movetext,
       if(movetext = '', 'no_movetext', 'no_result_marker') AS reason
FROM ({GAME_RECORDS_SQL}) WHERE NOT closed
"""


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that staging would reject, with their location and rejection reason."""
    return parsing.extract_rejects(_read_framed_dumps(spark, data_dir).records).drop(
        "header"
    )


COMPLETE_RECORDS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY dump_name, record_no) AS game_id
FROM ({GAME_RECORDS_SQL}) LEFT JOIN (
    SELECT dump_name, record_no, map(list(tag_name), list(tag_value)) AS tags
    FROM ({GAME_TAGS_SQL}) GROUP BY ALL
) USING (dump_name, record_no)
WHERE closed
"""

_RATING_PATTERN = rf"^{SPACE_CLASS}*([+-]?[0-9]{{1,18}})(\.0*)?{SPACE_CLASS}*$"

DUMP_GAMES_SQL = f"""
SELECT game_id, coalesce(tags['Event'], 'Unknown') AS event,
       coalesce(tags['White'], 'Unknown') AS white, coalesce(tags['Black'], 'Unknown') AS black,
       try_cast(regexp_extract(tags['WhiteElo'], '{_RATING_PATTERN}', 1) AS BIGINT) AS white_elo,
       try_cast(regexp_extract(tags['BlackElo'], '{_RATING_PATTERN}', 1) AS BIGINT) AS black_elo,
       coalesce(tags['Result'], '*') AS result,
       coalesce(tags['TimeControl'], 'Unknown') AS time_control,
       coalesce(tags['Opening'], 'Unknown') AS opening, coalesce(tags['ECO'], 'Unknown') AS eco,
       dump_name
FROM ({COMPLETE_RECORDS_SQL})
"""

DUMP_MOVES_SQL = rf"""
WITH texts AS (
    SELECT game_id, regexp_split_to_array(movetext, '{SPACE_CLASS}+') AS words
    FROM ({COMPLETE_RECORDS_SQL})
), tokens AS (
    SELECT game_id, unnest(words) AS token, generate_subscripts(words, 1) AS place FROM texts
), commented AS (
    SELECT *, lag(token) OVER game AS previous,
           coalesce(max(if(starts_with(token, '{{'), place, NULL)) OVER game
                    > coalesce(max(if(ends_with(token, '}}'), place, NULL)) OVER (
                        game ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0),
                    false) AS in_comment
    FROM tokens WINDOW game AS (PARTITION BY game_id ORDER BY place)
), played AS (
    SELECT *, NOT in_comment AND NOT ends_with(token, '.') AS is_move,
           NOT in_comment AND regexp_full_match(token, '[0-9]{{1,18}}\.+') AS is_marker,
           count(*) FILTER (is_move) OVER game AS ply
    FROM commented WINDOW game AS (PARTITION BY game_id ORDER BY place)
    QUALIFY NOT bool_or(NOT in_comment AND token IN ('1-0', '0-1', '1/2-1/2', '*')) OVER game
), labelled AS (
    SELECT *,
           coalesce(last_value(if(is_marker, token, NULL) IGNORE NULLS) OVER game, '1.') AS marker,
           ply - 1 - coalesce(max(if(is_marker, ply, NULL)) OVER game, 0) AS since,
           arg_max(rtrim(token, ']'), place) FILTER (previous = '[%clk' AND rtrim(token, ']') <> ''
               AND lag_in_comment) OVER (PARTITION BY game_id, ply) AS clock
    FROM (SELECT *, lag(in_comment) OVER (PARTITION BY game_id ORDER BY place) AS lag_in_comment
          FROM played)
    WINDOW game AS (PARTITION BY game_id ORDER BY place)
)
SELECT game_id, ply, rtrim(marker, '.')::BIGINT AS move_number,
       if((ends_with(marker, '..')::INT + since) % 2 = 0, 'White', 'Black') AS color,
       token AS san, clock
FROM labelled WHERE is_move
"""

DUMP_MANIFEST_SQL = f"""
SELECT dump_name, line_count, invalid_lines, coalesce(game_count, 0) AS game_count,
       coalesce(reject_count, 0) AS reject_count, first_game_id, last_game_id
FROM (
    SELECT dump_name, count(*) AS line_count, count(*) - count(try(decode(line))) AS invalid_lines
    FROM pgn_lines GROUP BY ALL
) LEFT JOIN (
    SELECT dump_name, count(*) AS game_count, min(game_id) AS first_game_id,
           max(game_id) AS last_game_id
    FROM ({COMPLETE_RECORDS_SQL}) GROUP BY ALL
) USING (dump_name) LEFT JOIN (
    SELECT dump_name, count(*) AS reject_count FROM ({REJECTED_RECORDS_SQL}) GROUP BY ALL
) USING (dump_name)
"""


def dump_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump's game ID range and its counts of lines, invalid lines, games and rejects."""
    return _read_framed_dumps(spark, data_dir).manifest()


LATE_GAMES_SQL = f"""
WITH stamped AS (
    SELECT dump_name, game_id, tags['UTCDate'] || ' ' || tags['UTCTime'] AS stamp,
           try_strptime(stamp, '%Y.%m.%d %H:%M:%S') AS parsed,
           if(strftime(parsed, '%Y.%m.%d %H:%M:%S') = stamp, epoch(parsed)::BIGINT, NULL) AS began
    FROM ({COMPLETE_RECORDS_SQL})
), delays AS (
    SELECT *, max(began) OVER (PARTITION BY dump_name ORDER BY game_id) - began AS delay
    FROM stamped
)
SELECT dump_name, count(*) AS game_count, count(began) AS dated_games,
       count(*) FILTER (delay > 0) AS late_games, coalesce(max(delay), 0) AS max_late_seconds
FROM delays GROUP BY ALL
"""


def dump_time_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each dump is ordered by game start time, as all time-based splits assume."""
    return late_games(_read_framed_dumps(spark, data_dir).games)


APPENDED_GAMES_SQL = f"""
WITH used AS (
    SELECT coalesce(max(game_id), 0) AS last_id
    FROM (SELECT game_id FROM games UNION ALL SELECT game_id FROM moves)
)
SELECT * FROM (
    SELECT game_id, NULL AS dump_name, white, black, result FROM games
    UNION ALL
    SELECT game_id + (FROM used), dump_name, white, black, result FROM ({DUMP_GAMES_SQL})
) LEFT JOIN (
    SELECT game_id, count(*) AS total_moves
    FROM (SELECT game_id FROM moves UNION ALL SELECT game_id + (FROM used) FROM ({DUMP_MOVES_SQL}))
    GROUP BY ALL
) USING (game_id)
"""


def append_new_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every dump to the staged games and moves, then return all games in the store."""
    store = StagedStore(spark, create_scratch_dir(spark), archive=data_dir)
    stage_lines(read_table(spark, data_dir, "pgn_lines"), store)
    return (
        store.read("games", schemas.GAMES_WITH_ORIGIN)
        .join(count_moves(store.read("moves")), "game_id", "left")
        .select("game_id", "dump_name", "white", "black", "result", "total_moves")
    )
