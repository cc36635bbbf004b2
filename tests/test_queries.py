"""Tests that each query expressible in SQL matches DuckDB on typical, edge-case and empty tables."""

import pytest

from plyworks.queries import audits, datasets, dumps, insights, models, pairings, runs
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    dumps.frame_game_records: dumps.GAME_RECORDS_SQL,
    dumps.parse_game_tags: dumps.GAME_TAGS_SQL,
    dumps.rejected_records: dumps.REJECTED_RECORDS_SQL,
    dumps.dump_manifest: dumps.DUMP_MANIFEST_SQL,
    dumps.dump_time_order_check: dumps.LATE_GAMES_SQL,
    dumps.append_new_dumps: dumps.APPENDED_GAMES_SQL,
    audits.audit_staged_tables: audits.STAGED_SUMMARY_SQL,
    audits.audit_star_export: audits.EXPORT_SUMMARY_SQL,
    audits.color_balance: audits.COLOR_BALANCE_SQL,
    audits.renumber_moves: audits.RENUMBERED_MOVES_SQL,
    audits.game_first_plies: audits.FIRST_PLIES_SQL,
    audits.star_constraint_report: audits.CONSTRAINT_REPORT_SQL,
    audits.star_orphan_keys: audits.ORPHAN_KEYS_SQL,
    audits.duplicate_opening_keys: audits.DUPLICATE_OPENINGS_SQL,
    audits.elo_diff_histogram: audits.RATING_GAP_HISTOGRAM_SQL,
    datasets.baseline_report: datasets.BASELINES_SQL,
    datasets.training_split: datasets.TRAINING_SPLIT_SQL,
    datasets.outcome_distribution: datasets.OUTCOME_SHARES_SQL,
    datasets.row_features: datasets.ROW_FEATURES_SQL,
    datasets.history_features: datasets.HISTORY_FEATURES_SQL,
    datasets.earlier_points: datasets.PRIOR_POINTS_SQL,
    datasets.player_form_state: datasets.PLAYER_FORM_SQL,
    datasets.category_indicators: datasets.CATEGORY_INDICATORS_SQL,
    datasets.design_matrix: datasets.DESIGN_MATRIX_SQL,
    datasets.balanced_class_weights: datasets.CLASS_WEIGHTS_SQL,
    models.predict_holdout: models.HOLDOUT_PREDICTIONS_SQL,
    models.saved_model_metrics: models.HOLDOUT_METRICS_SQL,
    models.missing_feature_cost: models.MISSING_FEATURE_COST_SQL,
    models.loss_by_round: models.LOSS_CURVE_SQL,
    models.holdout_metrics_by_segment: models.SEGMENT_METRICS_SQL,
    models.score_new_dumps: models.BACKTEST_SQL,
    pairings.request_features: pairings.REQUEST_FEATURES_SQL,
    pairings.request_quality_by_hour: pairings.HOURLY_QUALITY_SQL,
    pairings.score_pairings: pairings.SCORED_PAIRINGS_SQL,
    pairings.score_pairings_with_history: pairings.SCORED_WITH_HISTORY_SQL,
    pairings.train_serve_skew: pairings.TRAINING_SERVING_SKEW_SQL,
    runs.run_metrics: runs.RUN_METRICS_SQL,
    runs.confusion_matrix: runs.CONFUSION_SQL,
    runs.calibration_bins: runs.CALIBRATION_SQL,
    runs.holdout_order_check: runs.RUN_ORDER_SQL,
    insights.opening_outcomes: insights.OPENING_OUTCOMES_SQL,
    insights.player_summary: insights.PLAYER_SUMMARY_SQL,
    insights.top_openings_by_rating: insights.TOP_OPENINGS_SQL,
    insights.head_to_head: insights.HEAD_TO_HEAD_SQL,
    insights.rating_gap_outcomes: insights.RATING_GAP_OUTCOMES_SQL,
    insights.game_length_stats: insights.GAME_LENGTHS_SQL,
    insights.opening_tree: insights.OPENING_TREE_SQL,
    insights.think_time_by_move: insights.THINK_TIMES_SQL,
    insights.time_trouble_outcomes: insights.TIME_TROUBLE_SQL,
}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, tables):
    tables_dir = request.getfixturevalue(tables)
    result_df = query(spark, tables_dir)
    assert_matches_sql(result_df, REFERENCE_SQL_BY_QUERY[query], tables_dir)

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan
