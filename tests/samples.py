"""Small test datasets. All names and games are synthetic, and malformed values are intentional."""

import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from plyworks import schemas

RESULTS = ("1-0", "0-1", "1/2-1/2")
NON_BMP_CHAR = "\N{HORSE}"
NBSP = "\N{NO-BREAK SPACE}"
EDGE_CASE_NAMES = [
    "Unknown",
    "",
    "Ann",
    "ann ",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    NON_BMP_CHAR,
    "～",
]

# Valid and malformed movetext tokens of every kind, used to generate random games.
TOKENS = (
    "e4 e5 Nf3 c5?! O-O Qxa2+ 1. 2. 12... 3.. 007. 1234567890123456789. 2.Nf3 4...c5!? 1.2.e4 "
    "e.p. ... $1 e4$2 $3!? !? ?x 12 ( ) (1. d4) (( )) { } { } {} {Forced. hi} {[%clk [%clk [%clk "
    "0:03:00] 0:00:07.3] 1:2:3]] 0:00:30]} 2:41] ] [%eval 0.2] x{y a}b"
).split() + [
    "{ [%clk 0:01:02] }",
    "{[%clk 0:09:08]}",
    "{ 1-0 }",
    "( 0-1 )",
    "1-0!",
    "*",
]


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples using the named table's declared schema."""
    schema = to_arrow_schema(schemas.SCHEMAS_BY_TABLE[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples using the named table's declared schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.SCHEMAS_BY_TABLE[table_name]
    )


def columns(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Build a DataFrame with one column per keyword argument."""
    return spark.createDataFrame(pa.table(values))


def write_tables(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def key(*parts: str) -> int:
    """Compute a surrogate key with an xxHash64 implementation independent of Spark's."""
    digest = xxhash.xxh64("|".join(parts).encode(), seed=42).digest()
    return abs(int.from_bytes(digest, signed=True))


def game(
    game_id, white="ann", black="bob", result="1-0", elos=(1500, 1400), control="300+3"
):
    """Build one row of the games table."""
    return (
        game_id,
        "Casual",
        white,
        black,
        *elos,
        result,
        control,
        "Made-up Gambit",
        "A00",
    )


def pgn(white: str, movetext: str = "1. e4 e5 1-0", **tags: str) -> str:
    """Format one game as a PGN record."""
    header = {
        "Event": "Casual",
        "White": white,
        "Black": "bob",
        "Result": "1-0",
        **tags,
    }
    return (
        "".join(f'[{name} "{value}"]\n' for name, value in header.items())
        + f"\n{movetext}\n\n"
    )


def write_dump(path: Path, content: str | bytes) -> str:
    """Write a dump file and return its path. Compress with Zstandard if the suffix is `.zst`."""
    data = content.encode() if isinstance(content, str) else content
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(zstandard.compress(data) if path.suffix == ".zst" else data)
    return str(path)


def random_movetext(rng: random.Random, max_tokens: int = 25) -> str:
    separators = [" "] * 12 + ["  ", "\t", NBSP, "\N{EM SPACE}", "\N{LINE SEPARATOR}"]
    tokens = rng.choices(TOKENS, k=rng.randrange(max_tokens))
    return "".join(token + rng.choice(separators) for token in tokens) + rng.choice(
        [*RESULTS, "*"]
    )


def random_dump_lines(rng: random.Random, num_records: int) -> list[bytes]:
    """Generate raw PGN lines.

    Includes missing, duplicate and malformed tags, wrapped or missing movetext, and invalid UTF-8.
    """
    ratings = ["1500", "1700", "1320", " +1500 ", "-3", "1500.0", "1500.5", "1850?"]
    ratings += ["9" * 18, "9" * 19]
    invalid_tags = [
        "[Broken]",
        "[",
        "[]",
        '[White "',
        '[White "later"]',
        '[ECO "B07',
        '[a  "4"]',
    ]
    values_by_tag = {
        "White": ["ann", "hub", "x" * 256, *EDGE_CASE_NAMES],
        "Black": ["bob", "hub", NON_BMP_CHAR * 255, 'a "b"'],
        "Result": [*RESULTS, "*"],
        "WhiteElo": ratings,
        "BlackElo": ratings[:3],
        "UTCDate": ["2024.02.28", "2024.02.29", "2023.02.29", "2024.2.1"],
        "UTCTime": ["00:00:00", "10:11:12", "23:59:59", "24:00:00"],
    }
    lines = []
    for _ in range(num_records):
        record = [
            '[Event "Casual"]',
            *(
                f'[{tag} "{rng.choice(values)}"]'
                for tag, values in values_by_tag.items()
            ),
            '[TimeControl "60+1"]',
            rng.choice(invalid_tags),
            rng.choice(
                ['[ "x"]', '[Black " "', '[Site "1-0', '[white "lower"]', "", ""]
            ),
            "",
        ]
        record = [line for line in record if rng.random() < 0.93]
        if rng.random() < 0.9:
            movetext = random_movetext(rng) + rng.choice([""] * 9 + [" e4"])
            wrapped = "".join(
                "\n" if c == " " and rng.random() < 0.1 else c for c in movetext
            )
            record += wrapped.split("\n")
        for line in record + [""] * rng.choice([1, 1, 9]):
            padded = (
                rng.choice([""] * 8 + [" ", NBSP])
                + line
                + rng.choice([""] * 6 + ["\t", "\r"])
            )
            replacement = rng.choice(
                [b"a"] * 20 + [b"\xff", b"\xe2\x82", b"\xc0\xaf", b"\xef\xbf\xbd"]
            )
            lines.append(padded.encode().replace(b"a", replacement, 1))
    return lines


def random_games(
    rng: random.Random, num_games: int, num_players: int = 20
) -> list[tuple]:
    """Generate valid games in which the higher-rated player wins more often.

    Player keys are skewed: `hub` accounts for about a third of all appearances.
    """
    names = [f"p{i}" for i in range(num_players)] + ["hub"] * (num_players // 2)
    games = []
    for i in range(num_games):
        elos = rng.randrange(1000, 2000), rng.randrange(1000, 2000)
        white_wins = rng.random() < 1 / (1 + 10 ** ((elos[1] - elos[0]) / 400))
        result = RESULTS[2] if rng.random() < 0.08 else RESULTS[not white_wins]
        time_control = rng.choice(
            ["60+0", "179+2", "300+3", "600+0", "1800+30", "-", "300"]
        )
        games.append(
            game(2**33 + 3 * i, *rng.choices(names, k=2), result, elos, time_control)
        )
    return games


def random_model(seed: int = 1, num_rounds: int = 3, max_depth: int = 4) -> list[tuple]:
    """Generate node rows for unbalanced trees.

    Includes single-leaf trees and paths that split on the same feature more than once.
    """
    rng, nodes = random.Random(seed), []
    thresholds = {
        "elo_diff": [-100.0, 0.0, 100.0],
        "base_time": [180.0, 600.0],
        "increment_reliance": [0.1],
        "white_recent_form": [0.31237, 0.61237],
        "black_smoothed_winrate": [0.50123],
        "black_is_first_game": [1.0],
        "game_category_rapid": [1.0],
    }
    for tree_index in range(3 * num_rounds):
        node_ids = iter(range(7, 1000, 3))
        queue = [(0, 0, 128.0)]
        for node_id, depth, cover in queue:
            node_key = (tree_index // 3 + 1, tree_index % 3, node_id)
            if depth == max_depth or tree_index == 4 or rng.random() < 0.1 * depth:
                nodes.append(
                    (*node_key, "Leaf", 0.0, -1, -1, False, rng.uniform(-1, 1), cover)
                )
                continue
            feature = rng.choice(list(thresholds))
            right = next(node_ids)
            left = next(node_ids)
            split = (
                feature,
                rng.choice(thresholds[feature]),
                left,
                right,
                rng.random() < 0.5,
            )
            nodes.append((*node_key, *split, 0.0, cover))
            left_fraction = rng.choice([0.25, 0.5, 0.875])
            queue += [
                (left, depth + 1, cover * left_fraction),
                (right, depth + 1, cover * (1 - left_fraction)),
            ]
    return nodes


def _edge_case_games(rng: random.Random) -> list[tuple]:
    time_controls = [
        "",
        "Unknown",
        "+5",
        "600+",
        " 300 + 3",
        "-1+2",
        "1+2+3",
        "40/7200",
    ]
    time_controls += ["9" * 11 + "+0"]
    elos = [None, 1500, 1500, 1501, -400, 0, 16 * 10**9]
    edge_cases = [
        game(
            game_id,
            rng.choice([*EDGE_CASE_NAMES, "hub"]),
            rng.choice([*EDGE_CASE_NAMES, "x" * 300]),
            rng.choice([*RESULTS * 3, "*", "0-0", "1-0 "]),
            rng.choices(elos, k=2),
            rng.choice([*time_controls, "2147483647+2147483647"]),
        )
        for game_id in [*range(-20, 30), *range(2**50, 2**55, 2**50)]
    ]
    openings = [("A|B", "C"), ("B", "C0"), ("B", "C1"), ("", ""), ("Unknown", "?")]
    openings += [(NON_BMP_CHAR, "z"), ("b", "C0")]
    return [
        (*row[:8], *rng.choice(openings)) for row in edge_cases + random_games(rng, 240)
    ]


def _edge_case_moves(rng: random.Random, games: list[tuple]) -> list[tuple]:
    clocks = ["0:03:00", "0:02:58", "0:00:05", "0:1:5", "0:00:07.3", "1:00:00"]
    clocks += ["2:41", "0:0:3]}", None]
    plies_by_game = {row[0]: rng.choice([0, 1, 9, 10, 14, 30]) for row in games}
    plies_by_game |= {games[-1][0]: 8300, 77: 5}
    moves = []
    for game_id, num_plies in plies_by_game.items():
        has_clocks, sample_rate = num_plies > 100 or rng.random() < 0.5, rng.choice(
            [1, 1, 0.7]
        )
        for ply in (
            ply
            for ply in range(1, num_plies + 1)
            if rng.random() < sample_rate or ply > 100
        ):
            color = rng.choice([("Black", "White")[ply % 2]] * 9 + ["White", "white"])
            clock = rng.choice(clocks) if has_clocks else None
            san = rng.choice(["e4", "e4", "e5", "E4", "c5?!"])
            moves.append((game_id, (ply % 80 + 1) // 2, color, san, clock, ply))
    return moves


def _edge_case_star(rng: random.Random) -> dict[str, list[tuple]]:
    players = [(player_id, f"p{player_id}") for player_id in range(12)]
    players += [
        (1, "p1"),
        (2, "other"),
        (-5, "p3"),
        (20, None),
        (4, None),
        (21, "x" * 256),
    ]
    players += [(22, NON_BMP_CHAR * 255), (23, "ann "), (2**63 - 1, "")]
    openings = [
        (1, "C0", "B"),
        (1, "C1", "B"),
        *[(2, "A00", "Good")] * 2,
        (3, None, "N"),
    ]
    openings += [
        (4, "e" * 11, "Long"),
        (5, "B00", "Half"),
        (5, "B00", None),
        (6, "B01", "Good"),
    ]
    facts = [
        (
            game_id,
            *rng.choices(
                [0] * 8 + [None, 99, *(player_id for player_id, _ in players)], k=2
            ),
            rng.choice([None, 1, 3, 4, 5, 99] + [2, 6] * 6),
            *rng.choices([None, 2**31 - 1, -(2**31)] + [1500, 1600] * 9 + [2**31], k=2),
            rng.choice([None, -7, 0, 1, 50, 93, 193, -107]),
            rng.choice([*RESULTS * 4, None, "r" * 20, "r" * 20 + " "]),
            rng.choice(["Blitz", "Blitz", "blitz", None]),
            rng.choice([None, 10, 61]),
        )
        for game_id in [*range(10, 150), *[12] * 60]
    ]
    return {
        "star_players": players,
        "star_openings": openings,
        "star_games": facts + facts[20:30],
    }


def _edge_case_requests(rng: random.Random) -> dict[str, list[tuple]]:
    ratings = [
        None,
        "",
        "1850?",
        "1,850",
        "1850.0",
        "17-25",
        "9" * 45,
        "NaN",
        "-5",
        "ca. 1600",
    ]
    ratings += ["-", "99"]
    durations = [
        None,
        "",
        "300",
        " 60 ",
        "3e2",
        "5:00",
        "-5",
        "NaN",
        "inf",
        "1e999",
        ".5",
        "7.",
    ]
    durations += ["5d", f"2{NBSP}"]
    rates = [
        None,
        None,
        "0.7",
        " .25",
        "nan",
        "NaN",
        "",
        "55%",
        "1.6",
        "-0.3",
        "5e-1",
        "1e999",
    ]
    categories = [
        None,
        "",
        "Blitz",
        "RAPID",
        "  bullet ",
        f"Untimed{NBSP}",
        "\tClassical",
    ]
    categories += ["Rapid game"]
    start_time = datetime(2024, 3, 30, 22, 40, tzinfo=UTC)
    pairings = [
        (
            pairing_id,
            start_time + timedelta(minutes=pairing_id) if pairing_id % 11 else None,
            *rng.choices(
                [None, "hub", "hub", "p1", "stranger", *EDGE_CASE_NAMES[:3]], k=2
            ),
            *rng.choices(ratings, k=2),
            *rng.choices(durations, k=2),
            rng.choice(categories),
            *rng.choices(rates, k=4),
        )
        for pairing_id in range(200)
    ]
    return {
        "pairings": pairings
        + pairings[:20]
        + [pairings[7]] * 80
        + [(999, *[None] * 12)]
    }


def _edge_case_predictions(rng: random.Random) -> list[tuple]:
    valid_probs = [
        [0.6, 0.3, 0.1],
        [0.2, 0.7, 0.1],
        [0.4, 0.4, 0.2],
        [0.0, 0.5, 0.5],
        [0.0, 0.0, 1.0],
    ]
    invalid_probs = [
        None,
        [],
        [0.5, 0.5],
        [60.0, 30.0, 10.0],
        [0.5, None, 0.5],
        [math.nan, 0.5, 0.5],
    ]
    targets = [0, 1, 2] * 5 + [-1, None]
    rows = [
        (i + rng.choice([0] * 9 + [-30]), "long", 7 * i, rng.choice(targets), probs)
        for i, probs in enumerate(rng.choices(valid_probs * 4 + invalid_probs, k=300))
    ]
    rows += [(i // 2, "LONG", i, i % 2, valid_probs[i % 3]) for i in range(60)]
    return rows + rows[:25] + [(1, "broken", 5, 0, None)]


@cache
def odd_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, in random order."""
    rng = random.Random(7)
    lines = [("blank.pgn", 1, b" "), ("cut.pgn", 3, b'[Event "x"]')]
    for file_name, num_records, stride in (
        ("b.pgn.zst", 120, 17),
        ("Z.pgn", 15, 1),
        (f"{NON_BMP_CHAR}.pgn", 9, 5000),
    ):
        lines += [
            (file_name, stride * n, line)
            for n, line in enumerate(random_dump_lines(rng, num_records))
        ]
    games = _edge_case_games(rng)
    tables = {
        "pgn_lines": lines,
        "games": games,
        "moves": _edge_case_moves(rng, games),
        **_edge_case_star(rng),
        **_edge_case_requests(rng),
        "scored_games": _edge_case_predictions(rng),
        "model_trees": random_model(),
    }
    return {
        table_name: rng.sample(rows, len(rows)) for table_name, rows in tables.items()
    }
