"""Jobs against reference SQL run by DuckDB over the same tables."""

import pytest

from conftest import tables
from oracle import assert_same, duck
from tablegate.plans import arrivals, exploration, exploration_sql, order_lines, order_lines_sql, sales, sales_sql, streams

PAIRS = [
    (order_lines.conformed_order_lines, order_lines_sql.CONFORMED_ORDER_LINES),
    (order_lines.row_verdicts, order_lines_sql.ROW_VERDICTS),
    (order_lines.accepted_order_lines, order_lines_sql.ACCEPTED_ORDER_LINES),
    (order_lines.rejected_order_lines, order_lines_sql.REJECTED_ORDER_LINES),
    (order_lines.lost_order_lines, order_lines_sql.LOST_ORDER_LINES),
    (order_lines.verdict_counts, order_lines_sql.VERDICT_COUNTS),
    (order_lines.rule_failure_counts, order_lines_sql.RULE_FAILURE_COUNTS),
    (order_lines.reconcile_zone_counts, order_lines_sql.RECONCILE_ZONE_COUNTS),
    (order_lines.duplicate_order_lines, order_lines_sql.DUPLICATE_ORDER_LINES),
    (order_lines.latest_delivery_per_file, order_lines_sql.LATEST_DELIVERY_PER_FILE),
    (sales.gold_monthly_sales, sales_sql.GOLD_MONTHLY_SALES),
    (sales.monthly_sales_revisions, sales_sql.MONTHLY_SALES_REVISIONS),
    (sales.build_master_data, sales_sql.BUILD_MASTER_DATA),
    (exploration.column_kinds, exploration_sql.COLUMN_KINDS),
    (exploration.column_profile, exploration_sql.COLUMN_PROFILE),
    (exploration.exact_medians, exploration_sql.EXACT_MEDIANS),
    (exploration.column_modes, exploration_sql.COLUMN_MODES),
    (exploration.distinct_counts, exploration_sql.DISTINCT_COUNTS),
    (exploration.value_frequencies, exploration_sql.VALUE_FREQUENCIES),
    (exploration.top_values, exploration_sql.TOP_VALUES),
    (exploration.bottom_values, exploration_sql.BOTTOM_VALUES),
    (exploration.category_bars, exploration_sql.CATEGORY_BARS),
    (exploration.first_distinct_values, exploration_sql.FIRST_DISTINCT_VALUES),
    (exploration.equal_width_histograms, exploration_sql.EQUAL_WIDTH_HISTOGRAMS),
    (exploration.correlation_pairs, exploration_sql.CORRELATION_PAIRS),
    (exploration.correlation_threshold, exploration_sql.CORRELATION_THRESHOLD),
    (exploration.index_series, exploration_sql.INDEX_SERIES),
    (exploration.target_pairs, exploration_sql.TARGET_PAIRS),
    (exploration.correlation_matrix_square, exploration_sql.CORRELATION_MATRIX_SQUARE),
    (exploration.categorical_report, exploration_sql.CATEGORICAL_REPORT),
    (exploration.suggest_contract_rules, exploration_sql.SUGGEST_CONTRACT_RULES),
    (exploration.functional_dependencies, exploration_sql.FUNCTIONAL_DEPENDENCIES),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def con(scale):
    return duck(tables(scale))


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, scale, con, job, sql):
    assert_same(job(spark, tables(scale)), con, sql)


AUDITS = [
    (order_lines.cast_failures, order_lines_sql.CAST_FAILURES),
    (order_lines.domain_violations, order_lines_sql.DOMAIN_VIOLATIONS),
    (order_lines.null_token_audit, order_lines_sql.NULL_TOKEN_AUDIT),
    (order_lines.null_summary, order_lines_sql.NULL_SUMMARY),
    (order_lines.rule_failures_by_file, order_lines_sql.RULE_FAILURES_BY_FILE),
    (order_lines.quality_scorecard_by_file, order_lines_sql.QUALITY_SCORECARD_BY_FILE),
    (order_lines.noted_rule_violations, order_lines_sql.NOTED_RULE_VIOLATIONS),
    (order_lines.reject_reasons, order_lines_sql.REJECT_REASONS),
    (order_lines.split_preview, order_lines_sql.SPLIT_PREVIEW),
    (order_lines.late_order_lines, order_lines_sql.LATE_ORDER_LINES),
    (order_lines.late_lines_by_file, order_lines_sql.LATE_LINES_BY_FILE),
    (order_lines.rule_failure_trend, order_lines_sql.RULE_FAILURE_TREND),
    (order_lines.rename_by_position_job, order_lines_sql.RENAME_BY_POSITION),
    (order_lines.rejected_order_lines_parity, order_lines_sql.REJECTED_ORDER_LINES_PARITY),
    (order_lines.cleanse_order_lines, order_lines_sql.CLEANSE_ORDER_LINES),
    (order_lines.cleanse_order_lines_parity, order_lines_sql.CLEANSE_ORDER_LINES_PARITY),
    (order_lines.reload_redelivered_files, order_lines_sql.RELOAD_REDELIVERED_FILES),
    (streams.stream_upsert_by_file, order_lines_sql.RELOAD_REDELIVERED_FILES),
    (streams.stream_verdict_counts_by_file, order_lines_sql.STREAM_VERDICT_COUNTS_BY_FILE),
    (streams.stream_value_frequencies, order_lines_sql.STREAM_VALUE_FREQUENCIES),
    (streams.stream_rule_failure_counts, order_lines_sql.RULE_FAILURE_COUNTS),
    (arrivals.route_object_events, order_lines_sql.ROUTE_OBJECT_EVENTS),
    (streams.stream_route_events, order_lines_sql.ROUTE_OBJECT_EVENTS),
]


@pytest.mark.parametrize("job,sql", AUDITS, ids=[j.__name__ for j, _ in AUDITS])
def test_audit_matches_reference_sql(spark, scale, con, job, sql):
    assert_same(job(spark, tables(scale)), con, sql)


def test_split_preview_with_redeliveries(spark):
    # Only the largest table set has files delivered more than once, where the order matters.
    assert_same(order_lines.split_preview(spark, tables("sf0.1")), duck(tables("sf0.1")),
                order_lines_sql.SPLIT_PREVIEW)


def test_redelivery_changes_match_reference_sql(spark):
    # Only the largest table set re-delivers files.
    assert_same(order_lines.redelivery_changes(spark, tables("sf0.1")), duck(tables("sf0.1")),
                order_lines_sql.REDELIVERY_CHANGES)
