"""Tests for player pools and fitted strengths against single-machine reference implementations."""

import math
import random

import numpy as np
import pytest

from plyworks.modeling.strength import fit_strengths
from plyworks.operators.lookup import BROADCAST_ROWS_SETTING
from plyworks.operators.pools import find_player_pools
from plyworks.queries.insights import player_pools, player_strength_fit
from tests import samples
from tests.compare import collect_sorted_rows
from tests.samples import RESULTS, game


def reference_pools(games: list[tuple]) -> list[tuple]:
    pools = {
        name: {name}
        for row in games
        for name in row[2:4]
        if name not in ("Unknown", "")
    }
    for _, _, white, black, *_ in games:
        if white in pools and black in pools:
            merged = pools[white] | pools[black]
            pools.update(dict.fromkeys(merged, merged))
    return sorted((name, min(pool), len(pool)) for name, pool in pools.items())


def reference_strengths(games: list[tuple]) -> list[tuple]:
    valid_games = [
        g for g in games if None not in g[4:6] and g[6] in RESULTS and g[2] != g[3]
    ]
    names = sorted({name for row in valid_games for name in row[2:4]})
    incidence = np.array(
        [[(name == row[2]) - (name == row[3]) for name in names] for row in valid_games]
    )
    white_scores = np.array([(1, 0, 0.5)[RESULTS.index(row[6])] for row in valid_games])

    design = np.vstack([incidence, *[np.eye(len(names))] * 20])
    scores = np.append(white_scores, [0.5] * 20 * len(names))
    logits = np.zeros(len(names))
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ logits))
        hessian = design.T * probs * (1 - probs) @ design
        logits += np.linalg.solve(hessian, design.T @ (scores - probs))

    game_counts = np.abs(incidence).sum(axis=0)
    strengths = [
        pytest.approx(1500 + 400 * logit / math.log(10), abs=1e-6) for logit in logits
    ]
    return list(
        zip(
            names,
            game_counts,
            game_counts / 2 + incidence.T @ (white_scores - 0.5),
            strengths,
        )
    )


def test_pools_match_reference_on_edge_cases(spark, odd_tables):
    assert collect_sorted_rows(player_pools(spark, odd_tables)) == reference_pools(
        samples.odd_rows()["games"]
    )


@pytest.mark.parametrize(("few_links", "broadcast_rows"), [(0, 10_000), (100, 0)])
def test_long_chains_and_hubs_form_connected_components(
    spark, configure, few_links, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    pairs = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300) if n != 120]
    pairs += [("hub", f"spoke{n}") for n in range(200)]
    pairs += [
        ("hub", "Unknown"),
        ("Unknown", "chain000"),
        ("", "lonely"),
        ("mirror", "mirror"),
    ]
    games = [game(game_id, *pair) for game_id, pair in enumerate(pairs)]
    pools_df = find_player_pools(
        samples.make_dataframe(spark, "games", games), few_links
    )
    assert collect_sorted_rows(pools_df) == reference_pools(games)


def test_strengths_match_reference_on_edge_cases(spark, odd_tables):
    expected = reference_strengths(samples.odd_rows()["games"])
    assert collect_sorted_rows(player_strength_fit(spark, odd_tables)) == expected


def test_strengths_converge_with_perfect_scores_and_dense_clusters(spark):
    rng = random.Random(6)
    matchups = [("unbeaten", "victim", "1-0")] * 800 + [("victim", "x", "1-0")] * 300
    matchups += [("x", "y", rng.choice(RESULTS)) for _ in range(3000)]
    matchups += [(*rng.sample("abcy", 2), rng.choice(RESULTS)) for _ in range(500)]
    games = [game(game_id, *matchup) for game_id, matchup in enumerate(matchups)]
    assert collect_sorted_rows(
        fit_strengths(samples.make_dataframe(spark, "games", games))
    ) == reference_strengths(games)


@pytest.mark.parametrize("query", [player_pools, player_strength_fit])
def test_empty_input_returns_no_players(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()
