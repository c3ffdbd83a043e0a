"""Projection and clustering of group centroids.

There is one point per market, so the number of points is bounded by the
market dimension; the work that grows with the data is the centroid
aggregation before this step. Projections and fits use MLlib (StandardScaler,
PCA, KMeans, BisectingKMeans, GaussianMixture, ClusteringEvaluator), and
the projected points are persisted once and reused by every fit of a sweep.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
# Methods of a sweep with the k values tried for each, in tie-break order.
SWEEP = (("kmeans", range(2, 9)), ("bisecting", range(3, 9)), ("gmm", range(2, 9)))


@dataclass
class Projection:
    points: DataFrame
    shares: list[float]


def project(df: DataFrame, key: str, col: str = "centroid", k: int = 2) -> Projection:
    """Standardise each dimension across points (sample sd; a constant one
    becomes 0), project onto the top-k principal components and report each
    component's share of variance. Each component's largest-magnitude loading
    is made positive."""
    from pyspark.ml.feature import PCA, StandardScaler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    vec = df.select(key, array_to_vector(col).alias("_raw"))
    scaler = StandardScaler(inputCol="_raw", outputCol="_std", withMean=True, withStd=True).fit(vec)
    scaled = scaler.transform(vec)
    pca = PCA(k=k, inputCol="_std", outputCol="_pc").fit(scaled)
    loadings = pca.pc.toArray()
    signs = []
    for j in range(k):
        column = loadings[:, j]
        top = max(range(len(column)), key=lambda i: abs(column[i]))
        signs.append(1.0 if column[top] >= 0 else -1.0)
    shares = [float(v) for v in pca.explainedVariance.toArray()]
    points = pca.transform(scaled).select(
        key, *[(F.get(vector_to_array("_pc"), j) * F.lit(signs[j])).alias(f"pc{j + 1}") for j in range(k)])
    return Projection(points, shares)


def _estimator(method: str, k: int, seed: int = SEED):
    from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
    if method == "kmeans":
        return KMeans(k=k, seed=seed, maxIter=1000, tol=0.0, featuresCol="features")
    if method == "bisecting":
        return BisectingKMeans(k=k, seed=seed, minDivisibleClusterSize=2.0, featuresCol="features")
    if method == "gmm":
        return GaussianMixture(k=k, seed=seed, featuresCol="features")
    raise ValueError(f"unknown clustering method {method!r}")


def features_of(points: DataFrame, cols: Sequence[str]) -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return points.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))


def _off_origin(data: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Translate the points so their mean is not the origin.

    Bisecting k-means seeds a split by perturbing the parent centre in
    proportion to its norm; centred points (such as principal coordinates)
    have a zero root centre and would never split. Shifting every point by
    the same vector changes no distance, assignment or silhouette.
    """
    from pyspark.ml.functions import array_to_vector
    reach = data.agg(F.greatest(*[F.max(F.abs(F.col(c))) for c in cols]).alias("m")).select("m").scalar()
    shift = F.coalesce(reach, F.lit(0.0)) + F.lit(1.0)
    return data.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") + shift for c in cols])))


def renumber(assigned: DataFrame, key: str, raw: str = "_raw", out: str = "cluster") -> DataFrame:
    """Cluster ids 0..k-1 in order of first appearance with points sorted by key."""
    first = Window.partitionBy(raw)
    by_key = Window.orderBy(key)
    staged = assigned.withColumn("_rn", F.row_number().over(by_key))
    staged = staged.withColumn("_first", F.min("_rn").over(first))
    # One row per point: the ordering windows see the market-sized table only.
    return staged.withColumn(out, (F.dense_rank().over(Window.orderBy("_first")) - 1).cast("int")) \
        .drop("_rn", "_first")


def fit_assign(points: DataFrame, key: str, cols: Sequence[str], method: str, k: int,
               seed: int = SEED) -> DataFrame:
    """key, the point columns, cluster (renumbered) and, for mixtures, the
    winning posterior."""
    from pyspark.ml.functions import vector_to_array

    data = features_of(points, cols)
    if method == "bisecting":
        data = _off_origin(data, cols)
    model = _estimator(method, k, seed).fit(data)
    pred = model.transform(data)
    cols_out = [key, *cols, F.col("prediction").alias("_raw")]
    if method == "gmm":
        cols_out.append(F.array_max(vector_to_array("probability")).alias("probability"))
    return renumber(pred.select(*cols_out), key).drop("_raw")


def silhouette(assigned: DataFrame, cols: Sequence[str], cluster: str = "cluster") -> float | None:
    """Mean silhouette of points given as columns; see ``silhouette_of``."""
    return silhouette_of(features_of(assigned, cols), cluster)


def silhouette_of(data: DataFrame, cluster: str, features: str = "features") -> float | None:
    """Mean silhouette with squared Euclidean distance (a singleton scores 0);
    None with fewer than two clusters. MLlib computes it from per-cluster
    sums, so no pairs of points are formed."""
    from pyspark.ml.evaluation import ClusteringEvaluator

    data = data.withColumn("_c", F.col(cluster).cast("double"))
    if data.select("_c").distinct().limit(2).count() < 2:
        return None
    ev = ClusteringEvaluator(featuresCol=features, predictionCol="_c", metricName="silhouette",
                             distanceMeasure="squaredEuclidean")
    return float(ev.evaluate(data))


def sweep(points: DataFrame, key: str, cols: Sequence[str], plan=SWEEP, seed: int = SEED,
          parallelism: int = 8) -> list[tuple]:
    """(method, k, status, silhouette) for every fit of ``plan``. A fit with
    more clusters than points, or one that raises, is 'failed'; one that uses
    fewer than two clusters is 'single_cluster'. No failure stops the others.
    Fits are independent, so up to ``parallelism`` of them run as concurrent
    Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    n_points = points.count()

    def one(task: tuple[str, int]) -> tuple:
        method, k = task
        if k > n_points:
            return (method, k, "failed", None)
        try:
            assigned = fit_assign(points, key, cols, method, k, seed)
            score = silhouette(assigned, cols)
        except Exception:
            return (method, k, "failed", None)
        return (method, k, "ok" if score is not None else "single_cluster", score)

    tasks = [(method, k) for method, ks in plan for k in ks]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(inheritable_thread_target(one), tasks))


def leaderboard(spark, results: list[tuple], plan=SWEEP) -> DataFrame:
    """The sweep as rows, ok fits ranked by silhouette; ties to the earlier
    method, then the smaller k."""
    order = {m: i for i, (m, _) in enumerate(plan)}
    ok = sorted((r for r in results if r[2] == "ok"), key=lambda r: (-r[3], order[r[0]], r[1]))
    pos = {(r[0], r[1]): i + 1 for i, r in enumerate(ok)}
    rows = [(m, k, s, sil, pos.get((m, k))) for m, k, s, sil in results]
    return spark.createDataFrame(rows, "method string, k int, status string, silhouette double, position int")
