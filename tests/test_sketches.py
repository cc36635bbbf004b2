"""Tests that sketch estimates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from plyworks.operators import sketches
from plyworks.operators.play import move_sequences
from plyworks.queries.datasets import approx_feature_quantiles, design_matrix
from plyworks.queries.insights import approx_distinct_players, approx_frequent_sequences
from plyworks.sources.staged import read_games, read_moves
from tests import samples
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables", "empty_tables"])
def test_distinct_player_counts_are_within_error_bound(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    pairs_by_group = defaultdict(list, {("all", None): []})
    for eco, *names in collect_sorted_rows(
        read_games(spark, tables_dir), "eco", "white", "black"
    ):
        pairs_by_group["eco", eco].append(names)
        pairs_by_group["all", None].append(names)

    estimates = collect_sorted_rows(approx_distinct_players(spark, tables_dir))
    assert len(estimates) == len(pairs_by_group)
    for scope, eco, game_count, player_count in estimates:
        assert game_count == len(pairs_by_group[scope, eco])
        assert player_count == pytest.approx(
            len(set().union(*pairs_by_group[scope, eco])), rel=0.04
        )


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables"])
def test_feature_percentiles_are_within_rank_error_bound(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    matrix_pdf = design_matrix(spark, tables_dir).toArrow().to_pandas()
    quantiles_pdf = (
        approx_feature_quantiles(spark, tables_dir)
        .toArrow()
        .to_pandas()
        .sort_values("pct")
    )
    assert len(quantiles_pdf) == 2 * 22 * 99
    for (split, feature), group in quantiles_pdf.groupby(["split", "feature"]):
        values = np.sort(matrix_pdf.loc[matrix_pdf.split == split, feature].dropna())
        left, right = (
            np.searchsorted(values, group.cut, side) for side in ("left", "right")
        )
        target_rank = len(values) * group.pct / 100
        tolerance = 0.001 * len(values) + 1
        assert (group.n == len(values)).all() and group.cut.is_monotonic_increasing
        assert (
            (left < right)
            & (left + 1 <= target_rank + tolerance)
            & (right >= target_rank - tolerance)
        ).all()


def test_sequences_include_only_consecutive_plies(spark, odd_tables):
    san_by_ply = {
        (game_id, ply): san
        for game_id, _, _, san, _, ply in samples.odd_rows()["moves"]
    }
    trigrams = (
        [san_by_ply.get((game_id, ply + offset)) for offset in range(3)]
        for game_id, ply in san_by_ply
    )
    exact_counts = Counter(
        " ".join(trigram) for trigram in trigrams if None not in trigram
    )

    assert (
        Counter(
            s
            for (s,) in collect_sorted_rows(
                move_sequences(read_moves(spark, odd_tables))
            )
        )
        == exact_counts
    )
    assert collect_sorted_rows(approx_frequent_sequences(spark, odd_tables)) == [
        (sequence, count, exact_counts.total())
        for sequence, count in sorted(exact_counts.items())
    ]


@pytest.mark.parametrize("coalesce_empty_tasks", ["true", "false"])
def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, configure, coalesce_empty_tasks
):
    configure("spark.sql.adaptive.enabled", coalesce_empty_tasks)
    rng, min_support = random.Random(8), 0.004
    values = [str(int(rng.paretovariate(0.15))) for _ in range(200_000)]
    exact_counts = Counter(values)
    threshold = min_support * len(values)
    df = samples.columns(spark, value=values).repartition(5)
    frequent_df = sketches.find_frequent_values(df, "value", min_support)
    estimates = dict(collect_sorted_rows(frequent_df, "value", "occurrences"))

    assert len(exact_counts) > 40_000
    assert all(
        value in estimates
        for value, count in exact_counts.items()
        if count >= threshold
    )
    assert all(exact_counts[value] >= threshold / 2 for value in estimates)
    assert all(
        abs(estimate - exact_counts[value]) <= threshold / 4
        for value, estimate in estimates.items()
    )


@pytest.mark.parametrize("query", [approx_frequent_sequences, approx_feature_quantiles])
def test_empty_input_returns_no_estimates(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
