"""Physical plans: no Python in the hot path, no single-task windows, pruned scans, bounded top-k."""

import re

import pytest

from conftest import tables
from tablegate.plans import arrivals, exploration, landing, order_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                "MapInArrow", "FlatMapCoGroupsInPandas")

# Jobs that plan without writing anything.
JOBS = [
    order_lines.conformed_order_lines, order_lines.row_verdicts, order_lines.accepted_order_lines,
    order_lines.rejected_order_lines, order_lines.reject_reasons, order_lines.verdict_counts,
    order_lines.rule_failure_counts, order_lines.rule_failures_by_file, order_lines.quality_scorecard_by_file,
    order_lines.cast_failures, order_lines.domain_violations, order_lines.null_token_audit, order_lines.null_summary,
    order_lines.duplicate_order_lines, order_lines.latest_delivery_per_file, order_lines.redelivery_changes,
    order_lines.split_preview, exploration.column_profile, exploration.correlation_pairs,
    exploration.correlation_matrix_square, exploration.top_values, exploration.bottom_values,
    exploration.first_distinct_values, exploration.category_bars, exploration.categorical_report,
    exploration.equal_width_histograms, exploration.index_series, exploration.target_pairs,
    exploration.suggest_contract_rules, exploration.approx_medians, exploration.approx_quantile_summary,
    exploration.approx_distinct_counts, landing.raw_csv_scan, landing.malformed_csv_records,
    landing.inferred_column_types, arrivals.route_object_events, arrivals.ignored_arrivals,
    arrivals.latest_object_state, arrivals.output_path_collisions,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_global_window(spark, job):
    plan = physical(job(spark, tables("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not single_task_window(plan), "window without partitioning runs in one task"


def single_task_window(plan: str) -> bool:
    """Whether a window reads rows that an exchange has gathered in one partition."""
    above = []  # indents of the windows over the current line, each with no exchange between
    for line in plan.splitlines():
        indent = len(line) - len(line.lstrip(" :+-*()0123456789"))
        above = [w for w in above if w < indent]
        if above and "Exchange SinglePartition" in line:
            return True
        if "Exchange" in line:
            above = []
        elif re.search(r"\bWindow \[", line):
            above.append(indent)
    return False


def test_single_task_windows_are_recognised(spark):
    rows = spark.range(9).selectExpr("id", "id % 2 AS k")
    assert single_task_window(physical(rows.selectExpr("sum(id) OVER (ORDER BY id)")))
    assert not single_task_window(physical(rows.selectExpr("sum(id) OVER (PARTITION BY k ORDER BY id)")))


def test_top_values_limit_before_shuffle(spark):
    plan = physical(exploration.top_values(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_domain_audit_reads_only_domain_columns(spark):
    plan = physical(order_lines.domain_violations(spark, tables("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert sorted(c.split("#")[0] for c in columns.split(",")) == ["category", "region", "ship_mode"]


def test_counts_are_partially_aggregated(spark):
    for job in (order_lines.rule_failure_counts, order_lines.verdict_counts, exploration.value_frequencies):
        plan = physical(job(spark, tables("sf0.001")))
        assert "partial_" in plan


def test_accepted_filter_stays_above_conversions(spark):
    plan = physical(order_lines.accepted_order_lines(spark, tables("sf0.001")))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all("RLIKE" not in line for line in filters)
