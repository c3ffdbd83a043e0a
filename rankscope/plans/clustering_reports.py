"""Which markets chart similar content?

Descriptions are split into sentences and encoded once per distinct text;
saved sentence vectors are averaged per market (and per show and market),
the market centroids are standardised and projected onto two principal
components, and k-means, bisecting k-means and Gaussian mixtures are swept
over k and ranked by silhouette.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import base_language
from rankscope.operators import clustering, text, vectors
from rankscope.operators.relational import label_codes, small_dimension
from rankscope.plans.chart_reports import chart_rows
from rankscope.session import checkpoint_dir, work_dir
from rankscope.sources.models import stored_model
from rankscope.sources.tables import (CHART_ENTRIES, COUNTRIES, MARKETS, TEXT_VECTORS, compact, read_table,
                                      write_partitioned)

PC_COLUMNS = ("pc1", "pc2")
CENTROID_SCHEMA = "n_rows bigint, n_vectors bigint, centroid array<double>, region string"

SPLIT_DESCRIPTION_SENTENCES_SQL = r"""
WITH d AS (SELECT DISTINCT episodeUri, description FROM chart_entries WHERE description IS NOT NULL),
marked AS (SELECT episodeUri, description,
                  string_split(regexp_replace(description, '([.!?。])[ \t\n\r\f\v]+', '\1' || chr(1), 'g'),
                               chr(1)) AS pieces FROM d),
trimmed AS (SELECT episodeUri, description,
                   list_filter(list_transform(pieces, lambda p: regexp_replace(p, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$',
                                                                         '', 'g')),
                               lambda p: length(p) > 0) AS s FROM marked)
SELECT episodeUri, description, CAST(i AS INT) AS sentence_no, s[i] AS sentence
FROM trimmed, LATERAL (SELECT unnest(range(1, len(s) + 1)) AS i)
"""


def split_description_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered sentences of each distinct (episode, description)."""
    pairs = (read_table(spark, tables_dir, CHART_ENTRIES).select("episodeUri", "description")
             .where(F.col("description").isNotNull()).distinct())
    return text.split_sentences(pairs, ["episodeUri"], "description")


def embed_texts_of(spark: SparkSession, tables_dir: str, column: str, out_dir: str, dim: int = 64) -> DataFrame:
    """Chart rows with the sentence vectors of one text column, saved as a table.

    The encoder is learned from the column's own texts and stored, so it is
    trained once for each state of the chart table. Each distinct text is
    encoded once and joined back to its rows. Rows of a text are stored side by
    side, where their equal vectors take little space.
    """
    from pyspark.ml.feature import Word2VecModel

    rows = chart_rows(spark, tables_dir)
    chart = read_table(spark, tables_dir, CHART_ENTRIES)
    texts = chart.select(column)
    model, _ = stored_model(chart, f"word-vectors-{column}-{dim}", Word2VecModel.load,
                            lambda: (text.fit_word_vectors(texts, column, dim), []))
    path = f"{out_dir}/embedded_chart"
    text.embed_columns(rows, [column], dim, models={column: model}, together=True).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def embed_descriptions(spark: SparkSession, tables_dir: str, dim: int = 64, out_dir: str | None = None) -> DataFrame:
    """Chart rows with the sentence vectors of their episode description."""
    return embed_texts_of(spark, tables_dir, "description", out_dir or work_dir(spark, "embed_descriptions"), dim)


def embed_show_descriptions(spark: SparkSession, tables_dir: str, dim: int = 64, out_dir: str | None = None) -> DataFrame:
    """Chart rows with the sentence vectors of their show description."""
    return embed_texts_of(spark, tables_dir, "show_description", out_dir or work_dir(spark, "embed_show_descriptions"), dim)


def centroids_of(spark: SparkSession, tables_dir: str, by=("region",)) -> DataFrame:
    rows = chart_rows(spark, tables_dir)
    return vectors.group_centroids(rows, read_table(spark, tables_dir, TEXT_VECTORS), list(by))


@dataclass
class CentroidTables:
    partitioned: str
    merged: str
    table: DataFrame


def write_market_centroids(spark: SparkSession, tables_dir: str, out_dir: str) -> CentroidTables:
    """Write market centroids as one folder per market, then merge them into
    one file; both steps read nothing but the saved sentence vectors."""
    cent = centroids_of(spark, tables_dir)
    partitioned, merged = f"{out_dir}/centroids_by_market", f"{out_dir}/centroids"
    write_partitioned(cent, partitioned, "region")
    compact(spark, partitioned, merged, CENTROID_SCHEMA)
    table = spark.read.schema(CENTROID_SCHEMA).parquet(merged).select("region", "n_rows", "n_vectors", "centroid")
    return CentroidTables(partitioned, merged, table)


MARKET_CENTROIDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM chart_entries),
v AS (SELECT DISTINCT * FROM text_vectors),
s AS (SELECT episodeUri, unnest(description_embedding) AS vec FROM v),
hits AS (SELECT r.region, s.vec FROM r JOIN s ON s.episodeUri = r.episodeUri),
cnt AS (SELECT region, COUNT(*) AS n_vectors FROM hits GROUP BY region),
nr AS (SELECT region, COUNT(*) AS n_rows FROM r WHERE episodeUri IN (SELECT episodeUri FROM s) GROUP BY region),
el AS (SELECT region, i, SUM(CAST(x AS DOUBLE)) AS t
       FROM (SELECT region, generate_subscripts(vec, 1) AS i, unnest(vec) AS x FROM hits) GROUP BY region, i)
SELECT c.region, nr.n_rows, c.n_vectors, list(el.t / c.n_vectors ORDER BY el.i) AS centroid
FROM cnt c JOIN nr USING (region) JOIN el USING (region) GROUP BY c.region, nr.n_rows, c.n_vectors
"""


def market_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentence vector of each market's charted descriptions."""
    return write_market_centroids(spark, tables_dir, work_dir(spark, "market_centroids")).table


SHOW_MARKET_CENTROIDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM chart_entries),
v AS (SELECT DISTINCT * FROM text_vectors),
s AS (SELECT episodeUri, unnest(description_embedding) AS vec FROM v),
hits AS (SELECT r.showUri, r.region, s.vec FROM r JOIN s ON s.episodeUri = r.episodeUri),
cnt AS (SELECT showUri, region, COUNT(*) AS n_vectors FROM hits GROUP BY showUri, region),
nr AS (SELECT showUri, region, COUNT(*) AS n_rows FROM r WHERE episodeUri IN (SELECT episodeUri FROM s)
       GROUP BY showUri, region),
el AS (SELECT showUri, region, i, SUM(CAST(x AS DOUBLE)) AS t
       FROM (SELECT showUri, region, generate_subscripts(vec, 1) AS i, unnest(vec) AS x FROM hits)
       GROUP BY showUri, region, i)
SELECT c.showUri, c.region, nr.n_rows, c.n_vectors, list(el.t / c.n_vectors ORDER BY el.i) AS centroid
FROM cnt c JOIN nr ON nr.showUri IS NOT DISTINCT FROM c.showUri AND nr.region = c.region
JOIN el ON el.showUri IS NOT DISTINCT FROM c.showUri AND el.region = c.region
GROUP BY c.showUri, c.region, nr.n_rows, c.n_vectors
"""


def show_market_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentence vector of each show's charted descriptions per market."""
    return centroids_of(spark, tables_dir, ("showUri", "region"))


def show_languages(rows: DataFrame) -> DataFrame:
    """showUri and the base language most of its chart rows have, the first in code-point order if several do."""
    counts = (rows.select("showUri", base_language("language").alias("language")).where(F.col("showUri").isNotNull() & F.col("language").isNotNull())
              .groupBy("showUri", "language").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("showUri").agg(F.min(F.struct(-F.col("n"), "language"))["language"].alias("language"))


ENCODER_LANGUAGE_BIAS_SQL = """
WITH r AS (SELECT DISTINCT * FROM chart_entries),
v AS (SELECT DISTINCT * FROM text_vectors),
s AS (SELECT episodeUri, unnest(description_embedding) AS vec FROM v),
el AS (SELECT r.showUri, i, AVG(CAST(x AS DOUBLE)) AS m
       FROM (SELECT episodeUri, generate_subscripts(vec, 1) AS i, unnest(vec) AS x FROM s) e
       JOIN r ON r.episodeUri = e.episodeUri GROUP BY r.showUri, i),
spoken AS (SELECT showUri, split_part(language, '-', 1) AS language, COUNT(*) AS n FROM r WHERE language IS NOT NULL GROUP BY ALL),
own AS (SELECT showUri, language FROM spoken
        QUALIFY ROW_NUMBER() OVER (PARTITION BY showUri ORDER BY n DESC, language) = 1),
shows AS (SELECT showUri, own.language, list(m ORDER BY i) AS vec FROM el JOIN own USING (showUri)
          GROUP BY showUri, own.language HAVING SUM(m * m) > 0),
pairs AS (SELECT a.language AS x, b.language AS y, list_cosine_similarity(a.vec, b.vec) AS c
          FROM shows a JOIN shows b ON a.language < b.language OR (a.language = b.language AND a.showUri < b.showUri)),
means AS (SELECT x, y, COUNT(*) AS n, AVG(c) AS c FROM pairs GROUP BY x, y),
l AS (SELECT DISTINCT language FROM shows)
SELECT a.language AS language_a, b.language AS language_b, COALESCE(n, 0) AS n_pairs, c AS mean_cosine
FROM l a JOIN l b ON a.language <= b.language LEFT JOIN means ON x = a.language AND y = b.language
"""


def encoder_language_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the sentence encoder groups shows by language: mean similarity of
    all pairs of shows within each language and between every two languages."""
    rows = chart_rows(spark, tables_dir)
    shows = centroids_of(spark, tables_dir, ("showUri",)).join(show_languages(rows), "showUri")
    return vectors.mean_similarity(shows.select("language", "centroid"), "language", "centroid")


MARKET_SIMILARITY_BEYOND_LANGUAGE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM chart_entries WHERE language IS NOT NULL),
v AS (SELECT DISTINCT * FROM text_vectors),
s AS (SELECT episodeUri, unnest(description_embedding) AS vec FROM v),
cells AS (SELECT region, split_part(language, '-', 1) AS lang, i, CAST(x AS DOUBLE) AS x
          FROM (SELECT episodeUri, generate_subscripts(vec, 1) AS i, unnest(vec) AS x FROM s) e JOIN r USING (episodeUri)),
lm AS (SELECT lang, i, AVG(x) AS m FROM cells GROUP BY lang, i),
rm AS (SELECT region, i, AVG(x) AS m, AVG(x - lm.m) AS d FROM cells JOIN lm USING (lang, i) GROUP BY region, i),
regions AS (SELECT region, list(m ORDER BY i) AS m, list(d ORDER BY i) AS d, sqrt(SUM(m * m)) AS nm, sqrt(SUM(d * d)) AS nd
            FROM rm GROUP BY region)
SELECT a.region AS region_a, b.region AS region_b, ma.language = mb.language AS same_language,
       CASE WHEN least(a.nm, b.nm) >= {vectors.SHORTEST_MEAN} THEN list_dot_product(a.m, b.m) / (a.nm * b.nm) END AS cosine,
       CASE WHEN least(a.nd, b.nd) >= {vectors.SHORTEST_MEAN} THEN list_dot_product(a.d, b.d) / (a.nd * b.nd) END AS cosine_beyond_language
FROM regions a JOIN regions b ON a.region < b.region
LEFT JOIN markets ma ON ma.market = a.region LEFT JOIN markets mb ON mb.market = b.region
"""


def market_similarity_beyond_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of every two markets' descriptions, before and after taking
    each language's mean vector out: do markets group by content, or only by language?"""
    rows = chart_rows(spark, tables_dir).where(F.col("language").isNotNull()).withColumn("spoken", base_language("language"))
    checkpoint_dir(spark)
    cells = vectors.group_centroids(rows, read_table(spark, tables_dir, TEXT_VECTORS), ["region", "spoken"]).checkpoint()
    means = vectors.without_group_means(cells, "region", "spoken", "centroid", "n_vectors")
    markets = read_table(spark, tables_dir, MARKETS).select(F.col("market").alias("region"), F.col("language").alias("of"))
    means = means.join(small_dimension(markets), "region", "left").checkpoint()
    # One row per market on either side: the pairs are the report itself.
    a, b = means.alias("a"), small_dimension(means).alias("b")
    return a.join(b, F.col("a.region") < F.col("b.region")).select(
        F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b"), (F.col("a.of") == F.col("b.of")).alias("same_language"),
        vectors.cosine("a.mean", "b.mean").alias("cosine"), vectors.cosine("a.beyond", "b.beyond").alias("cosine_beyond_language"))


MARKET_TOPIC_WORDS_SQL = r"""
WITH rows AS (SELECT DISTINCT region, split_part(language, '-', 1) AS lang, episodeUri, description FROM chart_entries
              WHERE language IS NOT NULL AND description IS NOT NULL AND description <> 'None'),
items AS (SELECT DISTINCT region, lang, episodeUri FROM rows),
words AS (SELECT DISTINCT region, lang, episodeUri, lower(unnest(regexp_extract_all(description, '\p{L}[\p{L}\p{M}]*'))) AS word FROM rows),
own AS (SELECT region, lang, word, COUNT(*) AS a FROM words GROUP BY region, lang, word),
n AS (SELECT region, lang, COUNT(*) AS n, SUM(COUNT(*)) OVER (PARTITION BY lang) - COUNT(*) AS k FROM items GROUP BY region, lang),
both_sides AS (SELECT own.*, n.n, n.k, SUM(a) OVER (PARTITION BY lang, word) - a AS b FROM own JOIN n USING (region, lang)),
scored AS (SELECT *, (a + b) / CAST(n + k AS DOUBLE) AS e FROM both_sides WHERE k > 0 AND a * k > b * n),
s AS (SELECT *, 2 * (a * ln(a / (n * e)) + CASE WHEN b > 0 THEN b * ln(b / (k * e)) ELSE 0 END) AS score FROM scored)
SELECT region, lang AS base_language,
       CAST(ROW_NUMBER() OVER (PARTITION BY region, lang ORDER BY round(score, 6) DESC, word) AS INT) AS position,
       word, a AS n_episodes, score
FROM s QUALIFY position <= 20
"""


def market_topic_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words that most set each market's episode descriptions apart
    from other markets' in the same language."""
    chart = read_table(spark, tables_dir, CHART_ENTRIES).where(F.col("language").isNotNull() & (F.col("description") != "None"))
    items = chart.groupBy("region", base_language("language").alias("base_language"), "episodeUri").agg(
        F.collect_set("description").alias("texts"))
    return text.telling_words(items, "region", "base_language", "texts").withColumnRenamed("n_items", "n_episodes")


def market_points(spark: SparkSession, tables_dir: str, centroids: DataFrame | None = None):
    """Market centroids projected on two principal components, checkpointed
    so every later fit reads the small projected table, not its lineage."""
    checkpoint_dir(spark)
    cent = (centroids if centroids is not None else centroids_of(spark, tables_dir)).checkpoint(eager=True)
    proj = clustering.project(cent, "region", "centroid", 2)
    points = proj.points.checkpoint(eager=True).persist()
    return points, proj.shares


def centroid_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised market centroids on their first two principal components."""
    points, shares = market_points(spark, tables_dir)
    return points.select("region", "pc1", "pc2", F.lit(shares[0]).alias("pc1_share"),
                         F.lit(shares[1] if len(shares) > 1 else None).cast("double").alias("pc2_share"))


def _assign(spark: SparkSession, tables_dir: str, method: str, k: int) -> DataFrame:
    points, _ = market_points(spark, tables_dir)
    n = points.count()
    return clustering.fit_assign(points, "region", PC_COLUMNS, method, min(k, n))


def kmeans_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three k-means clusters of markets in the projected space."""
    return _assign(spark, tables_dir, "kmeans", 3).select("region", "cluster")


def bisecting_kmeans_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three divisive k-means clusters of markets."""
    return _assign(spark, tables_dir, "bisecting", 3).select("region", "cluster")


def gmm_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-component Gaussian mixture of markets, with the winning posterior."""
    return _assign(spark, tables_dir, "gmm", 3).select("region", "cluster", "probability")


def market_continents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """region -> continent via the market's country code; markets without
    exactly one continent are left out."""
    markets = read_table(spark, tables_dir, MARKETS).select(F.col("market").alias("region"), "iso_a2")
    countries = small_dimension(read_table(spark, tables_dir, COUNTRIES).select("iso_a2", "continent"))
    joined = markets.join(countries, "iso_a2")
    per = joined.groupBy("region").agg(F.count_distinct("continent").alias("_n"), F.min("continent").alias("continent"))
    return per.where(F.col("_n") == 1).select("region", "continent")


def continent_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of markets grouped by continent in centroid space."""
    from pyspark.ml.functions import array_to_vector

    cent = centroids_of(spark, tables_dir)
    grouped = cent.join(small_dimension(market_continents(spark, tables_dir)), "region")
    data = grouped.select("region", "continent", array_to_vector("centroid").alias("features"))
    # One row per market: the numbering window sees the market-sized table only.
    data = data.withColumn("_g", F.dense_rank().over(Window.orderBy("continent")) - 1)
    checkpoint_dir(spark)
    data = data.checkpoint(eager=True)
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("continent").alias("g")).first()
    score = clustering.silhouette_of(data, "_g") if counts["g"] >= 2 else None
    return spark.createDataFrame([(int(counts["n"]), int(counts["g"]), score)],
                                 "n_markets bigint, n_groups bigint, silhouette double")


def cluster_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of 20 clustering fits ranked by silhouette."""
    points, _ = market_points(spark, tables_dir)
    return clustering.leaderboard(spark, clustering.sweep(points, "region", PC_COLUMNS))


def market_display_names_of(spark: SparkSession, tables_dir: str, regions: DataFrame) -> DataFrame:
    markets = read_table(spark, tables_dir, MARKETS)
    return label_codes(regions, markets, "region", "market", "display_name")


def market_cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market: display name, principal coordinates and k-means cluster."""
    assigned = _assign(spark, tables_dir, "kmeans", 3)
    named = market_display_names_of(spark, tables_dir, assigned.select("region", "pc1", "pc2", "cluster"))
    return named.select("region", "display_name", "pc1", "pc2", "cluster")


@dataclass
class ClusteringRun:
    centroids: CentroidTables
    leaderboard_path: str
    assignments: DataFrame


def run_market_clustering(spark: SparkSession, tables_dir: str, out_dir: str) -> ClusteringRun:
    """Whole job: centroids from the saved sentence vectors (never re-encoded),
    written per market and merged; projection; sweep saved as a leaderboard;
    the best fit's market groups with display names."""
    cents = write_market_centroids(spark, tables_dir, out_dir)
    points, _ = market_points(spark, tables_dir, cents.table)
    board = clustering.leaderboard(spark, clustering.sweep(points, "region", PC_COLUMNS))
    board_path = f"{out_dir}/leaderboard"
    board.coalesce(1).write.mode("errorifexists").parquet(board_path)
    best = spark.read.parquet(board_path).where(F.col("position") == 1).collect()
    schema = ("region string, display_name string, pc1 double, pc2 double, cluster int, method string, "
              "k int, silhouette double")
    if not best:
        return ClusteringRun(cents, board_path, spark.createDataFrame([], schema))
    method, k, score = best[0]["method"], best[0]["k"], best[0]["silhouette"]
    assigned = clustering.fit_assign(points, "region", PC_COLUMNS, method, k)
    named = market_display_names_of(spark, tables_dir, assigned.select("region", "pc1", "pc2", "cluster"))
    out = named.select("region", "display_name", "pc1", "pc2", "cluster", F.lit(method).alias("method"),
                       F.lit(k).cast("int").alias("k"), F.lit(score).cast("double").alias("silhouette"))
    return ClusteringRun(cents, board_path, out)


def market_embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-ranked clustering of markets from saved sentence vectors."""
    return run_market_clustering(spark, tables_dir, work_dir(spark, "market_clusters")).assignments
