"""Player strengths fitted from game results only, using a Bradley-Terry model with a prior.

The prior gives every player pseudo-draws against a fixed average opponent, which makes the
solution unique and keeps the strength of a player with a perfect score finite. At the solution
each player's expected points equal their actual points.

Each iteration joins the strengths to the player pairs and takes an independent Newton step per
player. Anderson mixing (Walker and Ni, 2011) combines the last few steps to speed up convergence
when groups of players have to move together. Strengths stay distributed; only a few aggregates
are collected to the driver.
"""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.features import ELO_SCALE
from plyworks.functions.outcomes import points
from plyworks.operators.dataset import labelled_games
from plyworks.operators.lookup import HotKeys, LookupTable
from plyworks.operators.star import get_distinct_players
from plyworks.sources.scratch import Materialized, materialize, workspace

AVERAGE_STRENGTH = 1500
PRIOR_DRAWS = 20

_POINTS_PER_LOGIT = ELO_SCALE / math.log(10)
_ANDERSON_HISTORY_SIZE = 10
_MAX_STEP_SIZE = 1.0
# Floating-point error allowed per game when summing a player's expected points.
_ROUNDING_TOLERANCE = 1e-14


def _win_probability(logit_diff: Column) -> Column:
    return 1 / (1 + F.exp(-logit_diff))


def _negative_log_likelihood(
    logit_diff: Column, games: Column, score: Column
) -> Column:
    """Return the negative log-likelihood of `score` points in `games`, given `logit_diff`."""
    return (
        games
        * (F.greatest(logit_diff, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit_diff))))
        - score * logit_diff
    )


def _meetings(games: DataFrame, player_ids: LookupTable) -> DataFrame:
    """Aggregate the game count and the points scored by `a` for each pair of player IDs (a, b)."""
    games_with_ids = games
    for side in ("white", "black"):
        column_mapping = {"username": side, "player": f"{side}_no"}
        games_with_ids = player_ids.attach(
            games_with_ids, column_mapping, keys_from=games
        )
    white = F.col("white_no")
    black = F.col("black_no")
    points_a = F.when(white < black, points("white")).otherwise(points("black"))
    pairs = games_with_ids.groupBy(
        F.least(white, black).alias("a"), F.greatest(white, black).alias("b")
    )
    return pairs.agg(F.count("*").alias("games"), F.sum(points_a).alias("points"))


class _Evaluator:
    """Runs one iteration over the player pairs. Column expressions are built once and reused."""

    def __init__(self, pair_stats: DataFrame, scratch_dir: str):
        self._meetings = pair_stats
        self._folder = scratch_dir
        self._hot_players = {side: HotKeys(pair_stats, [side]) for side in "ab"}
        games = F.col("games")
        score = F.col("points")
        logit = F.col("logit")

        logit_diff = F.col("logit_a") - F.col("logit_b")
        win_prob = _win_probability(logit_diff)
        shared_columns = [
            (games * win_prob * (1 - win_prob)).alias("slope"),
            (_negative_log_likelihood(logit_diff, games, score) / 2).alias("misfit"),
        ]
        side_structs = [
            F.struct(
                F.col(side).alias("player"),
                (sign * (score - games * win_prob)).alias("surplus"),
                *shared_columns,
            )
            for side, sign in (("a", 1), ("b", -1))
        ]
        self._sides = F.inline(F.array(*side_structs))
        self._sums = [
            F.sum(name).alias(name) for name in ("surplus", "slope", "misfit")
        ]

        win_prob_vs_average = _win_probability(logit)
        prior_curvature = PRIOR_DRAWS * win_prob_vs_average * _win_probability(-logit)
        residual = F.col("surplus") + PRIOR_DRAWS * (0.5 - win_prob_vs_average)
        step = residual / F.greatest(
            F.col("slope") + prior_curvature, F.abs(residual) / _MAX_STEP_SIZE
        )
        prior_loss = _negative_log_likelihood(
            logit, F.lit(PRIOR_DRAWS), F.lit(PRIOR_DRAWS / 2)
        )
        self._state = [
            "player",
            "games",
            "points",
            F.array_prepend("logits", logit).alias("logits"),
            F.array_prepend("steps", step).alias("steps"),
            (F.col("misfit") + prior_loss).alias("misfit"),
            # The system is diagonally dominant by the prior's curvature, so this bounds the error.
            F.try_divide(
                F.abs(residual) - _ROUNDING_TOLERANCE * games, prior_curvature
            ).alias("error"),
        ]

        weighted_step = (games + PRIOR_DRAWS) * F.get("steps", 0)
        inner_products = [
            F.sum(weighted_step * F.get("steps", lag))
            for lag in range(_ANDERSON_HISTORY_SIZE)
        ]
        self._measures = {
            "misfit": F.sum("misfit"),
            "error": F.max("error"),
            "overlaps": F.array(*inner_products),
        }

    def __call__(self, players: Materialized) -> Materialized:
        """Evaluate each player's `logit` and prepend it and its Newton step to their history."""
        without_history = replace(players, rows=players.rows.select("player", "logit"))
        logit_lookup = LookupTable(without_history, ["player"])
        pairs = self._meetings
        for side, hot_keys in self._hot_players.items():
            column_mapping = {"player": side, "logit": f"logit_{side}"}
            pairs = logit_lookup.attach(pairs, column_mapping, keys_from=hot_keys)
        player_totals = pairs.select(self._sides).groupBy("player").agg(*self._sums)
        state = player_totals.join(players.rows, "player").select(self._state)
        return materialize(state, self._folder, **self._measures)


def _anderson_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimise the norm of the combined recent steps."""
    norms = np.sqrt(np.diag(gram_matrix))
    correlations = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(correlations, 1 / norms) / norms
    return weights / weights.sum()


def _apply_anderson_mixing(
    state: Materialized, weights: np.ndarray, step_size: float
) -> Materialized:
    """Set each player's logit to the weighted mean of their recent Newton updates."""
    terms = [
        f"{weight:.17e} * (logits[{lag}] + {step_size:e} * steps[{lag}])"
        for lag, weight in enumerate(weights)
    ]
    history_size = min(len(weights), _ANDERSON_HISTORY_SIZE - 1)
    players = state.rows.selectExpr(
        "player",
        "games",
        "points",
        f"{' + '.join(terms)} AS logit",
        f"slice(logits, 1, {history_size}) AS logits",
        f"slice(steps, 1, {history_size}) AS steps",
    )
    return replace(state, rows=players)


def _initialize_strengths(pair_stats: DataFrame) -> DataFrame:
    """Return each player's totals, with their logit initialised from their smoothed win rate."""
    games, score = F.col("games"), F.col("points")
    side_a = pair_stats.select(F.col("a").alias("player"), games, score)
    player_totals = (
        side_a.union(pair_stats.select("b", games, games - score))
        .groupBy("player")
        .agg(F.sum(games).alias("games"), F.sum(score).alias("points"))
    )
    odds = (score + PRIOR_DRAWS / 2) / (games - score + PRIOR_DRAWS / 2)
    empty_history = F.array().cast("array<double>")
    return player_totals.withColumns(
        {"logit": F.log(odds), "logits": empty_history, "steps": empty_history}
    )


def fit_strengths(
    games: DataFrame, tolerance: float = 1e-6, max_iterations: int = 500
) -> DataFrame:
    """Fit (username, games, points, strength) from the clean games, excluding self-play.

    Strengths are on the rating scale and within `tolerance` points of the exact solution.
    """
    valid_games = (
        labelled_games(games)
        .filter("white <> black")
        .select("white", "black", "target")
    )
    with workspace(games.sparkSession) as scratch_dir:
        players = get_distinct_players(valid_games).withColumn(
            "player", F.monotonically_increasing_id()
        )
        player_ids = materialize(players, scratch_dir)
        pair_stats = materialize(
            _meetings(valid_games, LookupTable(player_ids, ["username"])), scratch_dir
        ).rows
        evaluate = _Evaluator(pair_stats, scratch_dir)
        state = evaluate(materialize(_initialize_strengths(pair_stats), scratch_dir))
        gram_matrix, step_size = np.array([state.measures["overlaps"][:1]]), 1.0

        for _ in range(max_iterations):
            if (state.measures["error"] or 0) * _POINTS_PER_LOGIT <= tolerance:
                strength = AVERAGE_STRENGTH + _POINTS_PER_LOGIT * F.get("logits", 0)
                fitted = state.rows.withColumn("strength", strength).join(
                    player_ids.rows, "player"
                )
                return materialize(
                    fitted.select("username", "games", "points", "strength")
                ).rows

            candidate = evaluate(
                _apply_anderson_mixing(state, _anderson_weights(gram_matrix), step_size)
            )
            if candidate.measures["misfit"] <= state.measures["misfit"] * (1 + 1e-12):
                size = min(len(gram_matrix) + 1, _ANDERSON_HISTORY_SIZE)
                gram_matrix = np.pad(gram_matrix[: size - 1, : size - 1], (1, 0))
                gram_matrix[0] = gram_matrix[:, 0] = candidate.measures["overlaps"][
                    :size
                ]
                state, step_size = candidate, 1.0
            else:
                # The loss increased: reset the Anderson history and retry with half the step size.
                gram_matrix, step_size = gram_matrix[:1, :1], step_size / 2
    raise RuntimeError(f"strengths did not settle within {max_iterations} passes")
