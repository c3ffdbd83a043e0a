"""Physical plans: built-in expressions only, no pair-forming joins, pruned and pushed-down scans."""

from __future__ import annotations

import re

import pytest

from rankscope.plans import chart_reports as cr
from rankscope.plans import movement_reports as mr
from rankscope.plans import profile_reports as pr
from rankscope.plans import survival_reports as sr

LAZY_REPORTS = [cr.market_frequencies, cr.rank_movement_labels, cr.show_popularity, pr.profile_chart_table,
                pr.exact_quartiles, pr.top_values, pr.duration_density, sr.chart_spells, sr.kaplan_meier_by_market,
                sr.mean_time_to_entry, sr.entry_time_by_country, mr.movement_training_set, mr.baseline_roc_curve,
                mr.one_hot_features]


def plan_of(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("report", LAZY_REPORTS, ids=[r.__name__ for r in LAZY_REPORTS])
def test_no_python_rows_and_no_pair_joins(spark, sf0001, report):
    plan = plan_of(report(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(cr.rank_movement_labels(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s.count(":") <= 5 for s in schemas)


def test_entry_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(sr.first_entries(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(chartRankMove,NEW\)", plan)


@pytest.mark.parametrize("report", [mr.feature_correlations, mr.one_hot_features], ids=lambda r: r.__name__)
def test_feature_reports_build_the_training_set_once(spark, sf0001, report):
    assert "Scan parquet" not in plan_of(report(spark, sf0001))


def test_spells_read_five_columns(spark, sf0001):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan_of(sr.chart_spells(spark, sf0001)))
    assert schemas and all(s.count(":") <= 5 for s in schemas)
