"""Test the CLI end to end, from synthetic dump files to scored requests."""

import random

import pytest

from plyworks.cli import main
from plyworks.functions.forecasts import PERCENTAGE_COLUMNS
from tests import samples
from tests.compare import collect_sorted_rows


def test_pipeline_runs_end_to_end(spark, tmp_path, capsys):
    pgn_text = "".join(
        samples.pgn(
            row[2], Black=row[3], WhiteElo=row[4], BlackElo=row[5], Result=row[6]
        )
        for row in samples.random_games(random.Random(9), 400)
    )
    dump_path = samples.write_dump(tmp_path / "2024-01.pgn.zst", pgn_text)
    staged_dir, star_dir, snapshots_dir, model_dir, requests_dir, scored_dir = (
        str(tmp_path / name)
        for name in "staged star snapshots model requests scored".split()
    )
    samples.columns(spark, white_elo=["1950?"], black_elo=[1050]).write.parquet(
        requests_dir
    )

    main(["ingest", dump_path, staged_dir, "--chunk-size", "100"])
    main(["audit-staged", staged_dir])
    main(["game", staged_dir, "7"])
    main(["transform", staged_dir, star_dir, "--snapshots", snapshots_dir])
    main(["audit-star", star_dir])
    main(["baseline", snapshots_dir])
    main(["train", snapshots_dir, model_dir, "--features", "minimal"])
    main(["explain", model_dir, staged_dir])
    main(["score", model_dir, requests_dir, scored_dir])
    main(["query", "opening_outcomes", star_dir])

    stderr = capsys.readouterr().err
    for expected in (
        "2024-01.pgn.zst",
        "Game 7",
        "majority_class",
        "impact_rank",
        "white_score",
    ):
        assert expected in stderr
    assert "Parameters of the saved model\nn_estimators      100" in stderr
    ((white_pct, black_pct, draw_pct),) = collect_sorted_rows(
        spark.read.parquet(scored_dir), *PERCENTAGE_COLUMNS
    )
    assert white_pct > black_pct and white_pct + black_pct + draw_pct == pytest.approx(
        100, abs=0.02
    )


def test_load_requires_db_password(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("DB_PASSWORD", raising=False)
    with pytest.raises(SystemExit, match="DB_PASSWORD"):
        main(["load", str(tmp_path), str(tmp_path / "reports")])


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert "head_to_head  " in capsys.readouterr().out
