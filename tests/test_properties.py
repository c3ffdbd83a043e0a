"""Properties that hold for any input: checked on small generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankscope.operators import charts, metrics, profiling, survival

FEW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
spells_st = st.lists(st.tuples(st.integers(1, 40), st.integers(0, 1)), min_size=1, max_size=40)


@FEW
@given(spells_st)
def test_curves_never_rise_and_risk_law_holds(spark, rows):
    df = spark.createDataFrame(rows, "duration int, event int")
    km = sorted(survival.kaplan_meier(df).collect(), key=lambda r: r["time"])
    assert all(b["survival"] <= a["survival"] + 1e-12 for a, b in zip(km, km[1:]))
    risk = sorted(survival.risk_table(df, width=7).collect(), key=lambda r: r["week"])
    assert risk[0]["at_risk"] == len(rows)
    for a, b in zip(risk, risk[1:]):
        assert b["at_risk"] == a["at_risk"] - a["deaths"] - a["censored"]
    assert sum(r["deaths"] + r["censored"] for r in risk) == len(rows)


@FEW
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60), st.integers(1, 12))
def test_histogram_counts_add_up(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    hist = profiling.histogram(df, "v", bins).collect()
    assert len(hist) == bins and sum(r["count"] for r in hist) == len(values)


@FEW
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 10)), min_size=2, max_size=60))
def test_roc_is_monotone(spark, rows):
    df = spark.createDataFrame([(lab, s / 10.0) for lab, s in rows], "label int, score double")
    curve = metrics.roc_curve(df).collect()
    pts = sorted(((r["threshold"] is not None, -(r["threshold"] or 0.0)), r["fpr"], r["tpr"]) for r in curve)
    for (_, f1, t1), (_, f2, t2) in zip(pts, pts[1:]):
        assert f2 >= f1 and t2 >= t1
    auc = metrics.roc_auc(df).first()["auc"]
    assert auc is None or 0.0 <= auc <= 1.0


@FEW
@given(st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["a", "b", None]), st.integers(1, 30)),
                min_size=1, max_size=50, unique_by=lambda t: (t[0], t[2])))
def test_movement_labels_survive_repartitioning(spark, rows):
    df = spark.createDataFrame([(f"2024-01-0{d}", s, r, f"e{r}") for d, s, r in rows],
                               "date string, show_name string, rank int, episodeUri string") \
        .withColumn("date", F.to_date("date")).withColumn("region", F.lit("us"))
    one = sorted(map(tuple, charts.with_movement(df).collect()), key=str)
    many = sorted(map(tuple, charts.with_movement(df.repartition(7)).collect()), key=str)
    assert one == many
