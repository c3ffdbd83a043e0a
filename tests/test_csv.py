"""Chart tables from CSV files that are made up for the test."""

from __future__ import annotations

import pytest

from rankscope.sources import tables
PLAIN = {"date": "2024-09-02", "rank": "1", "duration_ms": "60000", "explicit": "True", "is_externally_hosted": "false",
         "is_playable": "true", "release_date": "", "show_explicit": "false", "show_is_externally_hosted": "", "show_total_episodes": "12"}


def test_other_keys_survive_a_partitioned_rewrite(spark, tmp_path):
    path = f"{tmp_path}/by_market"
    frame = lambda rows: spark.createDataFrame(rows, "region string, n int")
    tables.write_partitioned(frame([("us", 1), ("de", 2), ("de", 3)]), path, "region")
    tables.write_partitioned(frame([("de", 9)]), path, "region")
    assert sorted((r.region, r.n) for r in tables.read_parquet(spark, path).collect()) == [("de", 9), ("us", 1)]
