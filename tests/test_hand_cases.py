"""Hand-sized inputs with known answers, including the edge cases each option exists for."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rankscope.operators import (charts, cleaning, clustering, features, metrics, profiling, survival,
                                 vectors)

D = dt.date


@pytest.fixture(scope="module")
def mini(spark):
    # A made-up one-market chart: two shows, re-entries, a gap, observation ending on day 4.
    rows = [(D(2024, 1, 1), "A", "a1", 5, "NEW"), (D(2024, 1, 2), "A", "a1", 3, "UP"),
            (D(2024, 1, 2), "A", "a2", 9, "NEW"), (D(2024, 1, 4), "A", "a1", 4, "NEW"),
            (D(2024, 1, 1), "B", "b1", 1, "UNCHANGED"), (D(2024, 1, 3), "B", "b1", 2, "NEW")]
    return spark.createDataFrame(rows, "date date, show_name string, episodeUri string, rank int, "
                                       "chartRankMove string").withColumn("region", F.lit("us")) \
        .withColumn("episodeName", F.col("episodeUri")).withColumn("release_date", F.lit(None).cast("date"))


def test_movement_labels(mini):
    got = {(r["show_name"], r["date"], r["episodeUri"]): (r["prev_rank"], r["rank_movement"])
           for r in charts.with_movement(mini).collect()}
    a = [got[("A", D(2024, 1, 1), "a1")], got[("A", D(2024, 1, 2), "a1")], got[("A", D(2024, 1, 2), "a2")],
         got[("A", D(2024, 1, 4), "a1")]]
    assert a == [(201, 0), (5, 1), (3, 0), (9, 1)]
    up = {(r["show_name"], r["date"]): r["rank_movement"] for r in charts.with_movement(mini, entry_is_up=True)
          .where("episodeUri = 'a1'").collect()}
    assert up[("A", D(2024, 1, 1))] == 1


def test_popularity_squared_and_plain(mini):
    sq = {r["show_name"]: r for r in charts.series_popularity(mini).collect()}["A"]
    assert (sq["n_titles"], sq["total_appearances"], sq["avg_appearances"]) == (2, 10, 5.0)
    plain = {r["show_name"]: r for r in charts.series_popularity(mini, squared=False).collect()}["A"]
    assert (plain["total_appearances"], plain["avg_appearances"]) == (4, 2.0)


def test_entries_spells_and_cohort(mini):
    entries = {r["episodeUri"]: r["entry_date"] for r in survival.first_entries(mini).collect()}
    assert entries == {"a1": D(2024, 1, 1), "a2": D(2024, 1, 2), "b1": D(2024, 1, 3)}
    spells = survival.spells(mini)
    got = {r["episodeUri"]: (r["duration"], r["event"]) for r in spells.collect()}
    assert got == {"a1": (4, 0), "a2": (1, 1), "b1": (3, 1)}
    strict = {r["episodeUri"] for r in survival.entry_cohort(spells, "2024-01-01").collect()}
    assert strict == {"a1"}
    loose = survival.entry_cohort(spells, "2024-01-01", any_entry=True)
    with_entry = loose.join(mini.where("chartRankMove = 'NEW'").select("episodeUri", "region").distinct(),
                            ["episodeUri", "region"], "left_semi")
    assert {r["episodeUri"] for r in with_entry.collect()} == {"a1", "b1"}


def test_runs_split_at_gaps(mini):
    runs = [(r["episodeUri"], r["run_no"], r["length"]) for r in survival.consecutive_runs(mini).collect()]
    assert sorted(runs) == [("a1", 1, 2), ("a1", 2, 1), ("a2", 1, 1), ("b1", 1, 1), ("b1", 2, 1)]


def test_kaplan_meier_and_greenwood_on_six_mp(spark):
    # Remission times of the 6-MP arm (Freireich et al., 1963); event 0 is censored.
    events = [6, 6, 6, 7, 10, 13, 16, 22, 23]
    censored = [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35]
    rows = [(t, 1) for t in events] + [(t, 0) for t in censored]
    spells = spark.createDataFrame(rows, "duration int, event int")
    got = {r["time"]: r for r in survival.kaplan_meier(spells).collect()}
    want = {6: (21, 3, 0.8571, 0.0764), 7: (17, 1, 0.8067, 0.0869), 10: (15, 1, 0.7529, 0.0963),
            13: (12, 1, 0.6902, 0.1068), 16: (11, 1, 0.6275, 0.1141), 22: (7, 1, 0.5378, 0.1282),
            23: (6, 1, 0.4482, 0.1346)}
    assert set(got) == set(want) | {0}
    assert got[0]["survival"] == 1.0 and got[0]["se"] == 0.0 and got[0]["at_risk"] == 21
    for t, (n, d, s, se) in want.items():
        assert (got[t]["at_risk"], got[t]["deaths"]) == (n, d)
        assert abs(got[t]["survival"] - s) < 5e-5 and abs(got[t]["se"] - se) < 5e-5
        assert abs(got[t]["lower"] - (got[t]["survival"] - 1.96 * got[t]["se"])) < 1e-12


def test_survival_reaches_zero_and_stays(spark):
    spells = spark.createDataFrame([(1, 1), (2, 1)], "duration int, event int")
    km = {r["time"]: r for r in survival.kaplan_meier(spells).collect()}
    assert km[2]["survival"] == 0.0 and km[2]["se"] is None and km[2]["lower"] is None
    life = survival.life_table(survival.risk_table(spells, width=1)).collect()
    assert [r["survival"] for r in sorted(life, key=lambda r: r["week"])] == [0.5, 0.0]


def test_life_table_rounding_option(spark):
    spells = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, 1), (3, 1), (4, 0)], "duration int, event int")
    exact = survival.life_table(survival.risk_table(spells, width=1)).orderBy("week").collect()
    rounded = survival.life_table(survival.risk_table(spells, width=1), step_digits=2).orderBy("week").collect()
    assert [r["at_risk"] for r in exact] == [6, 4, 3, 1]
    assert all(round(r["q"], 2) == r["q"] for r in rounded)
    assert abs(exact[1]["survival"] - (5 / 6) * (3 / 4)) < 1e-12


def test_name_collision_is_refused(spark):
    assert cleaning.normalized_names(["a.b", "c"]) == ["a_b", "c"]
    with pytest.raises(ValueError):
        cleaning.normalized_names(["a.b", "a_b"])


def test_exact_quartiles_of_one_to_ten(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "x int")
    r = profiling.exact_quartiles(df, ["x"]).first()
    assert (r["q1"], r["median"], r["q3"], r["iqr"]) == (3.0, 5.0, 8.0, 5.0)


def test_distinct_counts_and_constant_columns(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, None)], "c string, n string")
    prof = {r["column_name"]: r for r in profiling.categorical_profile(df, ["c"]).collect()}
    assert prof["c"]["distinct_with_null"] == 2
    dc = {r["column_name"]: r["distinct_count"] for r in profiling.distinct_counts(df).collect()}
    assert dc == {"c": 1, "n": 0}
    assert profiling.drop_constant(df).columns == ["n"]


def test_missing_and_placeholder_counts(spark):
    num = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert profiling.missing_counts(num).first()["missing"] == 2
    # Made-up text values: a NULL, an empty string, placeholders and a word that merely contains one.
    txt = spark.createDataFrame([(None,), ("",), ("None",), ("Nonetheless",), ("ok",)], "t string")
    r = profiling.placeholder_counts(txt).first()
    assert (r["placeholder_count"], r["exact_count"]) == (4, 3)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,)], "v double")
    assert [r["count"] for r in profiling.histogram(df, "v", 5).orderBy("bin").collect()] == [2, 1, 0, 0, 1]
    flat = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [r["count"] for r in profiling.histogram(flat, "v", 3).orderBy("bin").collect()] == [2, 0, 0]


def test_surplus_copies(spark):
    df = spark.createDataFrame([("x",), ("x",), ("x",), ("y",)], "v string")
    assert sorted(r["v"] for r in cleaning.surplus_rows(df).collect()) == ["x", "x"]
    assert [tuple(r) for r in cleaning.surplus_duplicates(df, ["v"]).collect()] == [("x", 2)]


def test_category_index_ties_and_complete_pair_correlation(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",)], "c string")
    idx = {r["value"]: r["idx"] for r in features.category_indexes(df, ["c"]).collect()}
    assert idx == {"z": 0, "a": 1, "b": 2}
    pairs = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (None, 9.0)], "x double, y double")
    r = features.correlations(pairs, [("x", "y")]).first()
    assert r["n"] == 2 and abs(r["correlation"] - 1.0) < 1e-12
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    assert features.correlations(const, [("x", "y")]).first()["correlation"] is None


def test_weighted_metrics_and_auc(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double") \
        .withColumn("prediction", F.when(F.col("score") >= 0.5, 1).otherwise(0))
    m = metrics.classification_metrics(df).first()
    assert (m["accuracy"], m["recall"]) == (0.75, 0.75)
    assert abs(m["precision"] - 0.8333333) < 1e-6 and abs(m["f1"] - 0.7333333) < 1e-6
    assert metrics.roc_auc(df).first()["auc"] == 0.75
    curve = sorted(metrics.roc_curve(df).collect(), key=lambda r: (r["fpr"], r["tpr"]))
    assert (curve[0]["fpr"], curve[0]["tpr"]) == (0.0, 0.0) and (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)
    ties = spark.createDataFrame([(0, 0.5), (1, 0.5)], "label int, score double")
    assert metrics.roc_auc(ties).first()["auc"] == 0.5


def test_centroid_weights_sentences_times_rows(spark):
    rows = spark.createDataFrame([("m", "e1"), ("m", "e2"), ("m", "e3")], "region string, episodeUri string")
    vecs = spark.createDataFrame([("e1", [[1.0, 0.0], [3.0, 0.0]]), ("e2", [[8.0, 6.0]]), ("e3", [])],
                                 "episodeUri string, description_embedding array<array<float>>")
    r = vectors.group_centroids(rows, vecs, ["region"]).first()
    assert (r["n_rows"], r["n_vectors"], r["centroid"]) == (2, 3, [4.0, 2.0])


def test_mixed_vector_widths_fail(spark):
    rows = spark.createDataFrame([("m", "e1")], "region string, episodeUri string")
    vecs = spark.createDataFrame([("e1", [[1.0, 0.0], [3.0]])], "episodeUri string, description_embedding array<array<float>>")
    with pytest.raises(Exception):
        vectors.group_centroids(rows, vecs, ["region"]).collect()


def test_running_product_with_zero(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.0), (3, 0.5)], "week int, p double")
    from pyspark.sql import Window
    out = df.withColumn("s", F.product("p").over(Window.orderBy("week"))).orderBy("week").collect()
    assert [r["s"] for r in out] == [0.5, 0.0, 0.0]


def test_silhouette_needs_two_clusters(spark):
    df = spark.createDataFrame([("a", 0.0, 0), ("b", 1.0, 0)], "k string, x double, cluster int")
    assert clustering.silhouette(df, ["x"]) is None
    assert not math.isnan(clustering.silhouette(
        spark.createDataFrame([("a", 0.0, 0), ("b", 1.0, 1)], "k string, x double, cluster int"), ["x"]))


def test_mixture_finds_planted_groups(spark):
    rows = [(f"{g}{i}", 20.0 * g + 0.1 * (i % 5), 10.0 * (g % 2) + 0.1 * (i // 5)) for g in range(2) for i in range(20)]
    found = clustering.fit_assign(spark.createDataFrame(rows, "name string, x double, y double"), "name", ["x", "y"], "gmm", 2)
    groups = {(r["name"][0], r["cluster"]) for r in found.collect()}
    assert len(groups) == 2 and len({c for _, c in groups}) == 2
