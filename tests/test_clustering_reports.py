"""Sentences, centroids, projection and clustering of markets."""

from __future__ import annotations

import numpy as np
import pytest

from rankscope.operators import clustering, vectors
from rankscope.plans import clustering_reports as kr
from tests.conftest import assert_same_as_sql


@pytest.mark.parametrize("query,sql", [
    (kr.split_description_sentences, kr.SPLIT_DESCRIPTION_SENTENCES_SQL),
    (kr.market_centroids, kr.MARKET_CENTROIDS_SQL),
    (kr.show_market_centroids, kr.SHOW_MARKET_CENTROIDS_SQL),
    (kr.encoder_language_bias, kr.ENCODER_LANGUAGE_BIAS_SQL),
    (kr.market_similarity_beyond_language, kr.MARKET_SIMILARITY_BEYOND_LANGUAGE_SQL),
    (kr.market_topic_words, kr.MARKET_TOPIC_WORDS_SQL),
], ids=["sentences", "market_centroids", "show_market_centroids", "language_bias", "beyond_language", "topic_words"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_text_and_centroids_match_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_as_sql(query(spark, tables), tables, sql)


def test_pca_matches_numpy(spark, odd):
    cent = {r["region"]: r["centroid"] for r in kr.centroids_of(spark, odd).collect()}
    got = {r["region"]: r for r in kr.centroid_pca(spark, odd).collect()}
    regions = sorted(cent)
    x = np.array([cent[r] for r in regions])
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(2):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            vecs[:, j] = -v
    proj = z @ vecs[:, :2]
    for i, r in enumerate(regions):
        assert abs(got[r]["pc1"] - proj[i, 0]) < 1e-6
        assert abs(got[r]["pc2"] - proj[i, 1]) < 1e-6
        assert abs(got[r]["pc1_share"] - vals[0] / vals.sum()) < 1e-6


def test_kmeans_law_and_sweep(spark, odd):
    assigned = {r["region"]: r for r in kr.market_cluster_assignments(spark, odd).collect()}
    pts = {r: np.array([a["pc1"], a["pc2"]]) for r, a in assigned.items()}
    clusters = sorted({a["cluster"] for a in assigned.values()})
    assert clusters == list(range(len(clusters)))
    means = {c: np.mean([pts[r] for r, a in assigned.items() if a["cluster"] == c], axis=0) for c in clusters}
    for r, a in assigned.items():
        own = np.sum((pts[r] - means[a["cluster"]]) ** 2)
        assert all(own <= np.sum((pts[r] - m) ** 2) + 1e-9 for m in means.values())
    board = kr.cluster_sweep(spark, odd).collect()
    assert len(board) == 20
    ok = sorted((r for r in board if r["status"] == "ok"), key=lambda r: r["position"])
    assert [r["position"] for r in ok] == list(range(1, len(ok) + 1))
    assert all(a["silhouette"] >= b["silhouette"] for a, b in zip(ok, ok[1:]))


def test_silhouette_of_small_groups(spark):
    # Points 0 and 2 share a cluster and 10 is alone: squared-distance silhouette 0.6325.
    df = spark.createDataFrame([("a", 0.0, 0), ("b", 2.0, 0), ("c", 10.0, 1)], "k string, x double, cluster int")
    assert abs(clustering.silhouette(df, ["x"]) - 0.6325) < 1e-4


def test_whole_clustering_job(spark, odd, tmp_path):
    run = kr.run_market_clustering(spark, odd, str(tmp_path))
    rows = run.assignments.collect()
    if rows:
        k = rows[0]["k"]
        assert sorted({r["cluster"] for r in rows}) == list(range(k))
        score = clustering.silhouette(run.assignments, ["pc1", "pc2"])
        assert abs(score - rows[0]["silhouette"]) < 1e-9


def test_bisecting_splits_centred_points(spark):
    # Three planted groups whose overall mean is exactly the origin.
    pts = [(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(
        [(-10, 0), (-10.5, 0.5), (-9.5, -0.5), (10, 0), (10.5, 0.5), (9.5, -0.5), (0, 0), (0.2, 0.1), (-0.2, -0.1)])]
    df = spark.createDataFrame(pts, "k string, x double, y double")
    got = {r["k"]: r["cluster"] for r in clustering.fit_assign(df, "k", ["x", "y"], "bisecting", 3).collect()}
    assert len(set(got.values())) == 3
    assert got["p0"] == got["p1"] == got["p2"] and got["p3"] == got["p4"] == got["p5"]


def test_mean_similarity_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(g, (rng.normal(size=4) * 10.0 ** rng.integers(-160, 160)).tolist()) for g in "aaabbc"] + [("c", [0.0] * 4)]
    got = {(r["g_a"], r["g_b"]): (r["n_pairs"], r["mean_cosine"]) for r in
           vectors.mean_similarity(spark.createDataFrame(rows, "g string, v array<double>"), "g", "v").collect()}
    unit = [(g, np.array(v) / max(np.abs(v)) / np.linalg.norm(np.array(v) / max(np.abs(v)))) for g, v in rows[:-1]]
    want = {}
    for i, (g, v) in enumerate(unit):
        for h, w in unit[i + 1:]:
            want.setdefault((g, h), []).append(v @ w)
    assert set(got) == set(want) | {("c", "c")} and got["c", "c"] == (0, None)
    for pair, cosines in want.items():
        assert got[pair][0] == len(cosines) and abs(got[pair][1] - np.mean(cosines)) < 1e-9


def test_show_descriptions_are_embedded_too(spark, odd, tmp_path):
    out = kr.embed_show_descriptions(spark, odd, out_dir=str(tmp_path))
    assert out.count() == kr.chart_rows(spark, odd).count()
    assert not out.where("(show_description IS NULL) <> (show_description_embedding IS NULL)").count()
    assert out.selectExpr("max(size(show_description_embedding))").first()[0] >= 1


@pytest.mark.parametrize("column, embed", [("description", kr.embed_descriptions), ("show_description", kr.embed_show_descriptions)])
def test_rows_of_a_text_are_stored_side_by_side(spark, odd, tmp_path, column, embed):
    from itertools import groupby

    embed(spark, odd, out_dir=str(tmp_path))
    for file in (tmp_path / "embedded_chart").glob("*.parquet"):
        texts = [r[0] for r in spark.read.parquet(str(file)).select(column).coalesce(1).collect()]
        assert len(list(groupby(texts))) == len(set(texts))
