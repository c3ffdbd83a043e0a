"""Chart reports against their SQL statements, on the sample and the odd tables."""

from __future__ import annotations

import pytest

from rankscope.plans import chart_reports as cr
from tests.conftest import assert_same_as_sql

CASES = [
    (cr.market_frequencies, cr.MARKET_FREQUENCIES_SQL),
    (cr.top_shows, cr.TOP_SHOWS_SQL),
    (cr.observation_end, cr.OBSERVATION_END_SQL),
    (cr.episode_age, cr.EPISODE_AGE_SQL),
    (cr.rank_movement_labels, cr.RANK_MOVEMENT_LABELS_SQL),
    (cr.title_appearances, cr.TITLE_APPEARANCES_SQL),
    (cr.show_popularity, cr.SHOW_POPULARITY_SQL),
    (cr.language_mix, cr.LANGUAGE_MIX_SQL),
    (cr.move_by_market_crosstab, cr.MOVE_BY_MARKET_CROSSTAB_SQL),
    (cr.market_display_names, cr.MARKET_DISPLAY_NAMES_SQL),
    (cr.surplus_duplicate_rows, cr.SURPLUS_DUPLICATE_ROWS_SQL),
    (cr.missing_chart_days, cr.MISSING_CHART_DAYS_SQL),
    (cr.show_history, cr.SHOW_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_as_sql(query(spark, tables), tables, sql)
