"""Tests for cleaning and scoring requests and tournament sheets. All pairings are synthetic."""

import math
from decimal import Decimal

import pandas as pd
import pytest

from plyworks.functions.features import ALL_FEATURES
from plyworks.functions.forecasts import PERCENTAGE_COLUMNS
from plyworks.operators.requests import build_request_features
from plyworks.plans.scoring import score_requests, score_sheets
from tests import samples
from tests.compare import collect_sorted_rows


def test_cleans_dirty_request_with_mixed_types_and_missing_columns(spark):
    request_df = samples.columns(
        spark,
        white_elo=["1850?"],
        black_elo=[-500],
        increment=[5.0],
        game_category=["  bullet "],
    )
    expected = (1850, 100, 1750, 0, 5, 1750, 975, 1, 0.999958, 1, 200, 200)
    expected += (0.5, 0.5, 0.5, 0.5, 1, 1, 1, 0, 0, 0)
    assert collect_sorted_rows(build_request_features(request_df), *ALL_FEATURES) == [
        pytest.approx(expected, abs=1e-6)
    ]


def test_numeric_columns_are_read_as_numbers(spark):
    requests_df = samples.columns(
        spark,
        id=range(5),
        white_elo=[1850.9, 1e21, math.nan, 2.5e-7, None],
        black_elo=[Decimal("1234.50")] * 5,
        w_history=[0.25, 7.0, math.nan, 1e-9, None],
    )
    columns = (
        "white_elo",
        "black_elo",
        "white_smoothed_winrate",
        "white_is_first_game",
    )
    assert collect_sorted_rows(
        build_request_features(requests_df), "request.id", *columns
    ) == [
        (0, 1850, 1234, 0.25, 0),
        (1, 3500, 1234, 1, 0),
        (2, 1500, 1234, 0.5, 1),
        (3, 100, 1234, 1e-9, 0),
        (4, 1500, 1234, 0.5, 1),
    ]


def test_scoring_preserves_input_columns_without_shuffle(spark, small_tables):
    requests_df = samples.columns(
        spark, **{"seat no.": [1, 2], "white_elo": [2400, 900]}
    )
    scored_df = score_requests(small_tables, requests_df)
    high_elo_row, low_elo_row = sorted(scored_df.collect())
    assert scored_df.columns[:5] == ["seat no.", "white_elo", *PERCENTAGE_COLUMNS]
    assert high_elo_row.white_win_prob > 50 > low_elo_row.white_win_prob
    assert high_elo_row[5:] == (2400, 1500, "Blitz (Fallback)")
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_each_sheet_is_parsed_with_its_own_header(spark, small_tables, tmp_path):
    sheets = {
        "a.csv": [
            "board,white,White Rating,white_elo,club",
            '1,"Smith, ""Al""","1,850",900,Rooks',
            "",
            '2, padded ,""',
            "3,too,many,fields,in,here",
            '4,"never closed,1500',
            '5,"closed"early,1500',
            "#6,back\\slash",
        ],
        "b.csv": ["Elo,board\r", "2100,7\r", "2100,7\r", ",\r"],
        "header_only.csv": ["board,Board,"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in sheets.items():
        (tmp_path / "in" / name).write_bytes("\n".join(lines).encode())

    column_mapping = {"White Rating": "white_elo", "Elo": "black_elo"}
    source = str(tmp_path / "in")
    destination = str(tmp_path / "out")
    scored = score_sheets(spark, small_tables, [source], destination, column_mapping)

    columns = ("sheet_name", "line_no", "board", "white", "white_elo", "black_elo")
    assert collect_sorted_rows(scored.forecasts, *columns) == [
        ("a.csv", 2, "1", 'Smith, "Al"', "1,850", None),
        ("a.csv", 4, "2", " padded ", None, None),
        ("a.csv", 8, "#6", "back\\slash", None, None),
        ("b.csv", 2, "7", None, None, "2100"),
        ("b.csv", 3, "7", None, None, "2100"),
        ("b.csv", 4, None, None, None, None),
    ]
    output_pdf = pd.concat(
        map(pd.read_csv, (tmp_path / "out").glob("*/forecasts/*.csv"))
    )
    assert list(output_pdf.columns[-6:]) == ["_", "Board_", "club", *PERCENTAGE_COLUMNS]
    assert output_pdf.dropna(subset="club")[["board", "club"]].values.tolist() == [
        ["1", "Rooks"]
    ]
    assert collect_sorted_rows(scored.quarantine, "line_no", "problem") == [
        (5, "too_many_fields"),
        (6, "broken_quoting"),
        (7, "broken_quoting"),
    ]
    rescored_df = score_requests(
        small_tables, scored.forecasts.drop(*PERCENTAGE_COLUMNS)
    )
    assert collect_sorted_rows(scored.forecasts) == collect_sorted_rows(
        rescored_df, *scored.forecasts.columns
    )


def test_sheet_with_hidden_file_name_raises(spark, small_tables, tmp_path):
    (tmp_path / "_b.csv").write_text("board\n1\n")
    with pytest.raises(ValueError, match="_b.csv"):
        score_sheets(spark, small_tables, [str(tmp_path)], str(tmp_path / "out"))
