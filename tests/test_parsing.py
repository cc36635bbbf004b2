"""Test grouping PGN lines into records and parsing their tags and moves."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from plyworks.functions.text import WHITE_SPACE, decode_line
from plyworks.queries.dumps import (
    DUMP_MANIFEST_SQL,
    GAME_RECORDS_SQL,
)
from plyworks.sources.tables import read_table
from tests import samples
from tests.compare import collect_sorted_rows


def collect_moves(spark, extract_moves, movetexts: list[str]) -> list[list[tuple]]:
    """Return the (move_number, color, san, clock) tuples for each movetext, in ply order."""
    games_df = samples.columns(spark, game_id=range(len(movetexts)), movetext=movetexts)
    moves_by_game = [[] for _ in movetexts]
    for game_id, ply, *move in collect_sorted_rows(extract_moves(games_df)):
        moves_by_game[game_id].append(tuple(move))
        assert ply == len(moves_by_game[game_id])
    return moves_by_game


def reference_mainline(movetext: str) -> list[tuple]:
    variation_depth, moves = 0, []
    for token in re.findall(r"\{[^}]*\}?|[()]|[^\s{()]+", movetext):
        if token in "()":
            variation_depth = (
                variation_depth + 1 if token == "(" else max(variation_depth - 1, 0)
            )
        elif variation_depth:
            continue
        elif token in (*samples.RESULTS, "*"):
            break
        elif token.startswith("{"):
            clock_match = re.search(r"\[%clk (\d+):(\d+):(\d+(?:\.\d+)?)\]", token)
            if clock_match and moves and moves[-1][1] is None:
                moves[-1][1] = (
                    3600 * int(clock_match[1])
                    + 60 * int(clock_match[2])
                    + float(clock_match[3])
                )
        elif san := re.sub(r"^\d+\.+", "", re.sub(r"\$\d+", "", token)).rstrip("!?"):
            moves.append([san, None])
    return [
        (n // 2 + 1, ("White", "Black")[n % 2], *move) for n, move in enumerate(moves)
    ]


def test_decode_line_matches_python_on_invalid_utf8(spark):
    rng = random.Random(5)
    alphabet = b"a \r\x80\xa0\xbf\xc0\xc2\xe0\xe2\xef\xf0\xf4\x90\x9f\xff"
    lines = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5000)]
    decoded_df = samples.columns(spark, line=lines).select(decode_line(F.col("line")))
    expected = [line.decode(errors="replace").strip(WHITE_SPACE) for line in lines]
    assert [text for (text,) in decoded_df.collect()] == expected
