"""Group centroids of sentence vectors.

A chart row contributes every sentence vector of its episode, so a text
weighs by its sentence count times its chart appearances. Nothing is
exploded per chart row: sentence vectors are summed once per episode, chart
rows are counted per (group, episode), and the two small tables are joined
and summed per group with MLlib's vector ``Summarizer`` (partial sums per
task, one vector per group after the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankscope.operators.relational import small_dimension
from rankscope.session import checkpoint_dir


def episode_vector_sums(vectors: DataFrame, key: str = "episodeUri",
                        col: str = "description_embedding") -> DataFrame:
    """Per episode: element-wise sum and count of its sentence vectors, over
    the distinct vector rows. Fails when sentence vectors differ in width."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    sentences = vectors.distinct().select(key, F.explode(col).alias("_v"))
    widths = sentences.agg(F.min(F.size("_v")).alias("lo"), F.max(F.size("_v")).alias("hi"))
    lo, hi = widths.select("lo").scalar(), widths.select("hi").scalar()
    checked = sentences.withColumn(
        "_v", F.when(lo == hi, F.col("_v")).otherwise(F.raise_error(F.lit("sentence vectors differ in width"))))
    sums = checked.groupBy(key).agg(Summarizer.sum(array_to_vector("_v")).alias("_sum"),
                                    F.count(F.lit(1)).alias("_cnt"))
    return sums.select(key, vector_to_array("_sum").alias("vec_sum"), F.col("_cnt").alias("n_vectors"))


def group_centroids(rows: DataFrame, vectors: DataFrame, by: Sequence[str], key: str = "episodeUri",
                    col: str = "description_embedding") -> DataFrame:
    """Per group of ``by``: chart rows with at least one vector, vectors
    contributed, and the element-wise mean vector (doubles). ``rows`` are the
    (distinct) chart rows; groups without vectors give no row."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    by = list(by)
    counted = rows.groupBy(*by, key).agg(F.count(F.lit(1)).alias("_rows"))
    sums = episode_vector_sums(vectors, key, col)
    joined = counted.join(sums, key, "inner")
    weighted = joined.select(
        *by, "_rows", (F.col("_rows") * F.col("n_vectors")).alias("_nv"),
        array_to_vector(F.transform("vec_sum", lambda x: x * F.col("_rows"))).alias("_ws"))
    per = weighted.groupBy(*by).agg(F.sum("_rows").alias("n_rows"), F.sum("_nv").alias("n_vectors"),
                                    Summarizer.sum(F.col("_ws")).alias("_total"))
    return per.select(*by, F.col("n_rows").cast("bigint").alias("n_rows"),
                      F.col("n_vectors").cast("bigint").alias("n_vectors"),
                      F.transform(vector_to_array("_total"), lambda x: x / F.col("n_vectors")).alias("centroid"))


def _dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def unit_vectors(df: DataFrame, col: str) -> DataFrame:
    """The same rows with ``col`` scaled to length 1; rows with an all-zero vector are left out.

    Vectors are divided by their largest entry first, so very short and very
    long ones keep their direction.
    """
    largest = F.array_max(F.transform(col, F.abs))
    scaled = df.withColumn("_largest", largest).where(F.col("_largest") > 0) \
        .withColumn(col, F.transform(col, lambda x: x / F.col("_largest")))
    norm = scaled.withColumn("_norm", F.sqrt(_dot(col, col)))
    return norm.withColumn(col, F.transform(col, lambda x: x / F.col("_norm"))).drop("_largest", "_norm")


def mean_similarity(df: DataFrame, group: str, col: str) -> DataFrame:
    """Mean cosine similarity over all pairs of rows, within each group and between every two.

    No pair of rows is formed: the similarities of all pairs between two groups
    add up to the product of the groups' summed unit vectors. Within a group
    half of what exceeds the rows' own products is theirs. Only those sums, one
    per group, are paired. Gives group_a <= group_b, n_pairs and mean_cosine
    (NULL without pairs).
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    units = unit_vectors(df, col).select(group, array_to_vector(col).alias("_v"), _dot(col, col).alias("_own"))
    sums = units.groupBy(F.col(group).alias("g")).agg(F.count(F.lit(1)).alias("n"), F.sum("_own").alias("own"),
                                                     Summarizer.sum(F.col("_v")).alias("_s"))
    checkpoint_dir(df.sparkSession)
    sums = sums.select("g", "n", "own", vector_to_array("_s").alias("s")).checkpoint()
    a, b = sums.alias("a"), small_dimension(sums).alias("b")
    same = F.col("a.g") == F.col("b.g")
    pairs = F.when(same, F.col("a.n") * (F.col("a.n") - 1) / 2).otherwise(F.col("a.n") * F.col("b.n")).cast("bigint")
    total = _dot("a.s", "b.s")
    total = F.when(same, (total - F.col("a.own")) / 2).otherwise(total)
    return a.join(b, F.col("a.g") <= F.col("b.g")).select(
        F.col("a.g").alias(f"{group}_a"), F.col("b.g").alias(f"{group}_b"), pairs.alias("n_pairs"),
        F.try_divide(total, pairs).alias("mean_cosine"))


def weighted_mean(df: DataFrame, by: Sequence[str], col: str, weight: str) -> DataFrame:
    """Per group of ``by``: the element-wise mean of ``col``, each row counting ``weight`` times."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    scaled = df.select(*by, F.col(weight).alias("_w"), array_to_vector(F.transform(col, lambda x: x * F.col(weight))).alias("_v"))
    sums = scaled.groupBy(*by).agg(F.sum("_w").alias("_n"), Summarizer.sum(F.col("_v")).alias("_s"))
    return sums.select(*by, F.transform(vector_to_array("_s"), lambda x: x / F.col("_n")).alias(col))


#: Means shorter than this are rounding noise and have no direction.
SHORTEST_MEAN = 1e-6


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity, NULL if either vector is shorter than ``SHORTEST_MEAN``."""
    norms = [F.sqrt(_dot(v, v)) for v in (a, b)]
    return F.when((norms[0] >= SHORTEST_MEAN) & (norms[1] >= SHORTEST_MEAN), _dot(a, b) / (norms[0] * norms[1]))


def without_group_means(df: DataFrame, unit: str, group: str, col: str, weight: str) -> DataFrame:
    """Per ``unit`` its mean vector ``mean``, and ``beyond``: the same once each
    ``group``'s overall mean is taken out of its vectors.

    ``df`` has one mean vector and the number of vectors behind it per (unit,
    group); taking a constant out of vectors takes it out of their mean.
    """
    groups = weighted_mean(df, [group], col, weight).withColumnRenamed(col, "_overall")
    rest = df.join(small_dimension(groups), group).withColumn("_rest", F.zip_with(col, "_overall", lambda x, m: x - m))
    return (weighted_mean(df, [unit], col, weight).withColumnRenamed(col, "mean")
            .join(weighted_mean(rest, [unit], "_rest", weight).withColumnRenamed("_rest", "beyond"), unit))
