"""Survival reports against their SQL statements, plus curve laws and the AFT fit."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rankscope.operators import aft, survival
from rankscope.plans import survival_reports as sr
from tests.conftest import assert_same_as_sql

CASES = [
    (sr.chart_spells, sr.CHART_SPELLS_SQL),
    (sr.consecutive_runs, sr.CONSECUTIVE_RUNS_SQL),
    (sr.mean_duration_by_market, sr.MEAN_DURATION_BY_MARKET_SQL),
    (sr.entry_cohort, sr.ENTRY_COHORT_SQL),
    (sr.weekly_risk_table, sr.WEEKLY_RISK_TABLE_SQL),
    (sr.life_table, sr.LIFE_TABLE_SQL),
    (sr.life_table_by_market, sr.LIFE_TABLE_BY_MARKET_SQL),
    (sr.show_spells, sr.SHOW_SPELLS_SQL),
    (sr.time_to_entry_by_language, sr.TIME_TO_ENTRY_BY_LANGUAGE_SQL),
    (sr.chart_survival_report, sr.CHART_SURVIVAL_REPORT_SQL),
    (sr.kaplan_meier_curve, sr.KAPLAN_MEIER_CURVE_SQL),
    (sr.kaplan_meier_by_market, sr.KAPLAN_MEIER_BY_MARKET_SQL),
    (sr.time_in_chart_histogram, sr.TIME_IN_CHART_HISTOGRAM_SQL),
    (sr.first_entries, sr.FIRST_ENTRIES_SQL),
    (sr.time_to_entry, sr.TIME_TO_ENTRY_SQL),
    (sr.mean_time_to_entry, sr.MEAN_TIME_TO_ENTRY_SQL),
    (sr.entry_time_by_country, sr.ENTRY_TIME_BY_COUNTRY_SQL),
    (sr.aft_design_matrix, sr.AFT_DESIGN_MATRIX_SQL),
    (sr.drop_out_factors, sr.DROP_OUT_FACTORS_SQL),
    (sr.forecast_chart_stay, sr.FORECAST_CHART_STAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_survival_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_as_sql(query(spark, tables), tables, sql)


def test_risk_table_law_and_monotone_survival(spark, sf001):
    rows = sorted(sr.life_table(spark, sf001).collect(), key=lambda r: r["week"])
    for a, b in zip(rows, rows[1:]):
        assert b["at_risk"] == a["at_risk"] - a["deaths"] - a["censored"]
        assert b["survival"] <= a["survival"] + 1e-12


def test_aft_fit_terms_and_quantiles(spark, sf001):
    fit = sr.fit_time_in_chart(spark, sf001)
    terms = {r["term"]: r["estimate"] for r in fit.coefficients(spark).collect()}
    assert "intercept" in terms and terms["scale"] > 0
    assert all(math.isfinite(v) for v in terms.values())
    scale = terms["scale"]
    for r in fit.predictions().limit(50).collect():
        assert 0 < r["q30"] < r["q60"]
        want = r["prediction"] * (-math.log(0.7)) ** scale
        assert abs(r["q30"] - want) <= 1e-9 * abs(want)


def test_later_queries_load_the_stored_model(spark, sf001, monkeypatch):
    first = {r["term"]: r["estimate"] for r in sr.fit_aft_survival(spark, sf001).collect()}
    monkeypatch.setattr(aft, "fit_aft", lambda design: pytest.fail("fitted again"))
    assert {r["term"]: r["estimate"] for r in sr.fit_aft_survival(spark, sf001).collect()} == first
    scored = sr.predict_survival_quantiles(spark, sf001)
    assert sr.aft_rmse(spark, sf001).first()["n"] == scored.count() > 0


@pytest.mark.parametrize("markets", [1, 5])
def test_sparse_design_equals_the_written_out_one(spark, markets):
    rows = [(f"e{k}", f"m{k % markets}", 1 + k % 9, k % 2, k, 10, 60_000 + k, k % 3 == 0, True, False, "audio", "en" if k % 4 else "de-AT")
            for k in range(40)]
    spells = spark.createDataFrame(rows, "episodeUri string, region string, duration int, event int, first_rank int, show_total_episodes int, "
                                         "duration_ms long, explicit boolean, is_playable boolean, is_externally_hosted boolean, "
                                         "show_media_type string, language string")
    design = aft.design_matrix(spells)
    arrays = {r["episodeUri"]: r["features"] for r in design.rows.collect()}
    vectors = {r["episodeUri"]: r["features"].toArray().tolist() for r in design.vectors().collect()}
    assert arrays == vectors and len(arrays) == 40 and len(arrays["e0"]) == len(design.feature_names())


def test_aft_recovers_known_weibull_with_censored_rows(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 2, 6000).astype(float)
    life = np.exp(1.0 + 0.8 * x + 0.5 * np.log(rng.exponential(size=6000)))
    seen = rng.uniform(0.5, 8.0, 6000)
    rows = [([a], float(min(t, c)), int(t <= c)) for a, t, c in zip(x.tolist(), life, seen)]
    design = spark.createDataFrame(rows, "features array<double>, duration double, event int")
    terms = dict(aft.coefficients(aft.fit_aft(design), ["x"]))
    assert abs(terms["intercept"] - 1.0) < 0.06 and abs(terms["x"] - 0.8) < 0.08 and abs(terms["scale"] - 0.5) < 0.04


def test_rmse_counts_every_row(spark):
    scored = spark.createDataFrame([(3.0, 1.0), (1.0, 1.0), (5.0, 1.0)], "duration double, prediction double")
    row = aft.rmse(scored).first()
    assert row["n"] == 3 and abs(row["rmse"] - math.sqrt(20 / 3)) < 1e-12


def test_log_rank_of_a_hand_worked_example(spark):
    # Two groups of three: events at 1 and 3 in a (one censored at 4), at 2 and 4 in b (one censored at 2).
    rows = [("a", 1, 1), ("a", 3, 1), ("a", 4, 0), ("b", 2, 1), ("b", 2, 0), ("b", 4, 1)]
    spells = spark.createDataFrame(rows, "side string, duration int, event int").selectExpr("*", "'one' AS same", "CAST(NULL AS string) AS none")
    got = {(r["factor"], r["level"]): r for r in survival.log_rank(spells, ["side", "same", "none"]).collect()}
    assert set(got) == {("side", "a"), ("side", "b"), ("same", "one")}
    a = got["side", "a"]
    expected = 3 / 6 + 2 / 5 + 2 / 3 + 1 / 2
    variance = 1 / 4 + 2 / 5 * 3 / 5 + 2 / 3 * 1 / 3 + 1 / 4
    assert (a["n_spells"], a["observed"]) == (3, 2)
    assert abs(a["expected"] - expected) < 1e-12 and abs(a["variance"] - variance) < 1e-12
    assert a["chi_square"] == round((2 - expected) ** 2 / variance, 6)
    assert got["same", "one"]["variance"] == 0 and got["same", "one"]["chi_square"] is None


def test_stay_forecast_never_rises_with_weeks(spark, sf001):
    chances = {}
    for r in sr.forecast_chart_stay(spark, sf001).collect():
        chances.setdefault((r["episodeUri"], r["region"]), []).append((r["weeks"], r["probability"]))
    for listed in chances.values():
        known = [p for _, p in sorted(listed) if p is not None]
        assert len(listed) == 8 and known == sorted(known, reverse=True) and all(0 <= p <= 1 for p in known)
