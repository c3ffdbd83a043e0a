"""Profiling reports against their SQL statements, and sketch error bounds."""

from __future__ import annotations

import pytest

from rankscope.plans import profile_reports as pr
from tests.conftest import assert_same_as_sql, duck_rows

CASES = [
    (pr.table_shape, pr.TABLE_SHAPE_SQL),
    (pr.column_roles, pr.COLUMN_ROLES_SQL),
    (pr.non_null_counts, pr.NON_NULL_COUNTS_SQL),
    (pr.date_profile, pr.DATE_PROFILE_SQL),
    (pr.numeric_profile, pr.NUMERIC_PROFILE_SQL),
    (pr.exact_quartiles, pr.EXACT_QUARTILES_SQL),
    (pr.categorical_profile, pr.CATEGORICAL_PROFILE_SQL),
    (pr.top_values, pr.TOP_VALUES_SQL),
    (pr.text_length_profile, pr.TEXT_LENGTH_PROFILE_SQL),
    (pr.boolean_profile, pr.BOOLEAN_PROFILE_SQL),
    (pr.missing_value_counts, pr.MISSING_VALUE_COUNTS_SQL),
    (pr.placeholder_counts, pr.PLACEHOLDER_COUNTS_SQL),
    (pr.most_missing_columns, pr.MOST_MISSING_COLUMNS_SQL),
    (pr.distinct_counts, pr.DISTINCT_COUNTS_SQL),
    (pr.drop_constant_columns, pr.DROP_CONSTANT_COLUMNS_SQL),
    (pr.duration_histogram, pr.DURATION_HISTOGRAM_SQL),
    (pr.duration_density, pr.DURATION_DENSITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_as_sql(query(spark, tables), tables, sql)


def test_approx_quartiles_within_rank_error(spark, odd):
    got = {r["column_name"]: r for r in pr.approx_quartiles(spark, odd).collect()}
    for col in pr.NUMERIC_COLUMNS:
        _, rows, _ = duck_rows(odd, f'SELECT CAST("{col}" AS DOUBLE) FROM chart_entries '
                                 f'WHERE "{col}" IS NOT NULL ORDER BY 1')
        values = [r[0] for r in rows]
        n = len(values)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = got[col][name]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (col, name, v)
            assert min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1


def test_approx_distinct_within_bound(spark, odd):
    got = {r["column_name"]: r["approx_distinct"] for r in pr.approx_distinct_counts(spark, odd).collect()}
    _, exact, _ = duck_rows(odd, pr.DISTINCT_COUNTS_SQL)
    for name, d in exact:
        assert abs(got[name] - d) <= 0.1 * d + 1, (name, got[name], d)


def test_profile_has_every_column(spark, sf001):
    prof = pr.profile_chart_table(spark, sf001)
    rows = prof.collect()
    assert [r["column_name"] for r in rows] == list(pr.CHART_COLUMNS)
    by_name = {r["column_name"]: r for r in rows}
    assert by_name["rank"]["role"] == "numerical" and by_name["rank"]["q1"] is not None
    assert by_name["chartRankMove"]["role"] == "ordinal"
    assert len(by_name["region"]["top_values"]) <= 5


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chart_depth_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_as_sql(pr.chart_depth(spark, tables), tables, pr.CHART_DEPTH_SQL)


def test_pruned_table_drops_constant_columns(spark, odd, tmp_path):
    report, pruned = pr.prune_constant_columns(spark, odd, str(tmp_path))
    dropped = {r["column_name"] for r in report.collect() if r["dropped"]}
    assert dropped and not dropped & set(pruned.columns)
    assert set(pruned.columns) | dropped == set(pr.CHART_COLUMNS)
