"""Movement prediction: will a show's episode climb the chart?

The training set has one row per (show, episode title) with the climb
label of its earliest chart row and whole-period popularity features. The
job persists it (after a reliable checkpoint, so a lost executor does not
replay the feature lineage), splits it by a seeded key hash, fits logistic,
tree and forest pipelines on the train side only, and scores the test side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.operators import charts, classify, features, metrics
from rankscope.plans.chart_reports import chart_rows
from rankscope.session import checkpoint_dir, work_dir

# The fixed baseline: previous rank scaled by one below a full chart.
BASELINE_SCALE = 201.0
BASELINE_CUT = 0.5
CORRELATION_PAIRS = (("region_idx", "rank_movement"), ("show_media_type_idx", "rank_movement"),
                     ("base_language_idx", "rank_movement"), ("region_idx", "base_language_idx"))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training row per (show, episode title)."""
    return charts.movement_dataset(chart_rows(spark, tables_dir))


TRAINING_CTE = """
r AS (SELECT DISTINCT * FROM chart_entries),
k AS (SELECT DISTINCT date, region, rank, episodeUri, show_name FROM r),
lagged AS (SELECT *, LAG(rank) OVER (PARTITION BY region, show_name ORDER BY date, rank, episodeUri) AS p FROM k),
labels AS (SELECT date, region, rank, episodeUri, show_name, CAST(COALESCE(p, 201) AS INT) AS prev_rank,
                  CAST(CASE WHEN p IS NOT NULL AND rank < p THEN 1 ELSE 0 END AS INT) AS rank_movement
           FROM lagged),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY show_name, episodeName ORDER BY
                  date NULLS FIRST, rank NULLS FIRST, region NULLS FIRST, episodeUri NULLS FIRST,
                  duration_ms NULLS FIRST, show_total_episodes NULLS FIRST, release_date NULLS FIRST,
                  explicit NULLS FIRST, show_explicit NULLS FIRST, show_media_type NULLS FIRST,
                  language NULLS FIRST) AS rn,
                  COUNT(*) OVER (PARTITION BY show_name, episodeName) AS times FROM r),
pairs AS (SELECT show_name, episodeName, COUNT(*) AS a FROM r GROUP BY show_name, episodeName),
pop AS (SELECT show_name, COUNT(episodeName) AS n_titles, CAST(SUM(a * a) AS BIGINT) AS total,
               CASE WHEN COUNT(episodeName) > 0 THEN
                 FLOOR((200.0 * SUM(a * a) + COUNT(episodeName)) / (2.0 * COUNT(episodeName))) / 100 END AS avg
        FROM pairs GROUP BY show_name),
training AS (
  SELECT f.show_name, f.episodeName AS episode_name, l.rank_movement, l.prev_rank, f.duration_ms,
         f.show_total_episodes, CAST(f.date - f.release_date AS INT) AS released_since_days, f.explicit,
         f.show_explicit, f.region, f.show_media_type, split_part(f.language, '-', 1) AS base_language,
         f.times AS times_in_top_200_episode, p.n_titles AS total_episodes_per_show,
         p.total AS total_times_in_top_200, p.avg AS avg_times_in_top_200_per_show
  FROM ranked f
  JOIN labels l ON l.date = f.date AND l.region = f.region AND l.rank = f.rank AND l.episodeUri = f.episodeUri
                AND l.show_name IS NOT DISTINCT FROM f.show_name
  JOIN pop p ON p.show_name IS NOT DISTINCT FROM f.show_name
  WHERE f.rn = 1),
cells AS (SELECT 'region' AS column_name, region AS value FROM training WHERE region IS NOT NULL
          UNION ALL SELECT 'show_media_type', show_media_type FROM training WHERE show_media_type IS NOT NULL
          UNION ALL SELECT 'base_language', base_language FROM training WHERE base_language IS NOT NULL),
indexes AS (SELECT column_name, value, COUNT(*) AS n,
                   CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY COUNT(*) DESC, value) - 1 AS INT) AS idx
            FROM cells GROUP BY column_name, value),
preds AS (SELECT rank_movement AS label, CAST(prev_rank AS DOUBLE) / CAST(201.0 AS DOUBLE) AS score,
                 CASE WHEN CAST(prev_rank AS DOUBLE) / CAST(201.0 AS DOUBLE) >= 0.5 THEN 1 ELSE 0 END AS prediction
          FROM training)
"""

MOVEMENT_TRAINING_SET_SQL = f"WITH {TRAINING_CTE} SELECT * FROM training"


def movement_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_set(spark, tables_dir)


CATEGORY_INDEXES_SQL = f"WITH {TRAINING_CTE} SELECT column_name, value, n, idx FROM indexes"


def category_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of region, media type and base language numbered by frequency."""
    return features.category_indexes(training_set(spark, tables_dir))


FEATURE_CORRELATIONS_SQL = f"""
WITH {TRAINING_CTE},
ix AS (SELECT t.rank_movement, ir.idx AS region_idx, im.idx AS show_media_type_idx, il.idx AS base_language_idx
       FROM training t
       LEFT JOIN indexes ir ON ir.column_name = 'region' AND ir.value = t.region
       LEFT JOIN indexes im ON im.column_name = 'show_media_type' AND im.value = t.show_media_type
       LEFT JOIN indexes il ON il.column_name = 'base_language' AND il.value = t.base_language),
pairs_xy AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM ix "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL" for a, b in CORRELATION_PAIRS)}),
grouped AS (SELECT feature_a, feature_b, COUNT(*) AS n, COVAR_SAMP(x, y) AS c,
                   STDDEV_SAMP(x) * STDDEV_SAMP(y) AS s FROM pairs_xy GROUP BY feature_a, feature_b),
names AS ({" UNION ALL ".join(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b" for a, b in CORRELATION_PAIRS)})
SELECT names.feature_a, names.feature_b, COALESCE(g.n, 0) AS n,
       CASE WHEN g.n >= 2 AND g.s > 0 THEN g.c / g.s END AS correlation
FROM names LEFT JOIN grouped g ON g.feature_a = names.feature_a AND g.feature_b = names.feature_b
"""


def indexed_training_set(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The training set's keys, label and categories, and the category indexes,
    both checkpointed: the size checks and joins that follow don't build them again."""
    checkpoint_dir(spark)
    train = (training_set(spark, tables_dir)
             .select(*features.ROW_KEY, features.LABEL, *features.CATEGORY_COLUMNS).checkpoint())
    return train, features.category_indexes(train).checkpoint()


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among category indexes and the climb label."""
    return features.correlations(features.with_indexes(*indexed_training_set(spark, tables_dir)), CORRELATION_PAIRS)


TEXT_SCREEN_PAIRS = (("show_name", "rank_movement"), ("show_publisher", "rank_movement"))
LANGUAGE_SCREEN_PAIRS = (("language", "languages"), ("language", "show_languages"))

SCREEN_TEXT_COLUMNS_SQL = f"""
WITH {TRAINING_CTE},
titles AS (SELECT f.show_name, l.rank_movement,
                  (SELECT MIN(r.show_publisher) FROM r
                   WHERE r.date = f.date AND r.rank = f.rank AND r.region = f.region AND r.episodeUri = f.episodeUri
                     AND r.show_name IS NOT DISTINCT FROM f.show_name
                     AND r.episodeName IS NOT DISTINCT FROM f.episodeName) AS show_publisher
           FROM ranked f JOIN labels l ON l.date = f.date AND l.region = f.region AND l.rank = f.rank
            AND l.episodeUri = f.episodeUri AND l.show_name IS NOT DISTINCT FROM f.show_name WHERE f.rn = 1),
{", ".join(f"""ix_{c} AS (SELECT {c} AS v, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c}) - 1 AS i
                           FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})"""
           for t, c in (("titles", "show_name"), ("titles", "show_publisher"), ("r", "language"), ("r", "languages"),
                        ("r", "show_languages")))},
pairs_xy AS (
{" UNION ALL ".join(f"SELECT '{a}_idx' AS feature_a, 'rank_movement' AS feature_b, CAST(ia.i AS DOUBLE) AS x, "
                    f"CAST(rank_movement AS DOUBLE) AS y FROM titles LEFT JOIN ix_{a} ia ON ia.v = {a}"
                    for a, _ in TEXT_SCREEN_PAIRS)} UNION ALL
{" UNION ALL ".join(f"SELECT '{a}_idx', '{b}_idx', CAST(ia.i AS DOUBLE), CAST(ib.i AS DOUBLE) FROM r "
                    f"LEFT JOIN ix_{a} ia ON ia.v = {a} LEFT JOIN ix_{b} ib ON ib.v = {b}"
                    for a, b in LANGUAGE_SCREEN_PAIRS)}),
grouped AS (SELECT feature_a, feature_b, COUNT(*) AS n, COVAR_SAMP(x, y) AS c, STDDEV_SAMP(x) * STDDEV_SAMP(y) AS s
            FROM pairs_xy WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY feature_a, feature_b),
names AS (SELECT DISTINCT feature_a, feature_b FROM pairs_xy)
SELECT feature_a, feature_b, COALESCE(n, 0) AS n, CASE WHEN n >= 2 AND s > 0 THEN c / s END AS correlation
FROM names LEFT JOIN grouped USING (feature_a, feature_b)
"""


def screen_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether show and publisher go with the climb label, and the language
    columns with each other: columns that say nothing, or the same, can go."""
    rows = chart_rows(spark, tables_dir)
    titles = charts.labelled_titles(rows, also=[charts.at_earliest("show_publisher")])
    return features.screened(titles.select("show_name", "show_publisher", features.LABEL), TEXT_SCREEN_PAIRS, numeric=[features.LABEL]).unionByName(
        features.screened(rows.select("language", "languages", "show_languages"), LANGUAGE_SCREEN_PAIRS))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'train' or 'test' for every training row, from a seeded key hash."""
    return training_set(spark, tables_dir).select(*features.ROW_KEY, features.split_side().alias("split"))


ONE_HOT_FEATURES_SQL = f"""
WITH {TRAINING_CTE},
sizes AS (SELECT column_name, COUNT(*) AS k FROM indexes GROUP BY column_name)
{" UNION ALL ".join(f'''
SELECT t.show_name, t.episode_name, '{c}' AS column_name, i.idx,
       CASE WHEN i.idx IS NULL THEN NULL ELSE
         list_transform(range(sz.k - 1), lambda x: CASE WHEN x = i.idx THEN CAST(1.0 AS DOUBLE)
                                                   ELSE CAST(0.0 AS DOUBLE) END) END AS one_hot
FROM training t LEFT JOIN indexes i ON i.column_name = '{c}' AND i.value = t.{c}
LEFT JOIN sizes sz ON sz.column_name = '{c}' ''' for c in features.CATEGORY_COLUMNS)}
"""


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k - 1 indicator slots per category column and training row."""
    return features.one_hot_rows(*indexed_training_set(spark, tables_dir))


STANDARDIZED_FEATURES_SQL = f"""
WITH {TRAINING_CTE},
m AS (SELECT {", ".join(f"AVG(CAST({c} AS DOUBLE)) AS m_{c}, STDDEV_SAMP(CAST({c} AS DOUBLE)) AS s_{c}"
                        for c in features.NUMERIC_FEATURES)} FROM training)
SELECT show_name, episode_name,
       {", ".join(f"CASE WHEN s_{c} > 0 THEN (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS z_{c}"
                  for c in features.NUMERIC_FEATURES)}
FROM training, m
"""


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric movement features centred and scaled over all training rows."""
    return features.standardized(training_set(spark, tables_dir))


def baseline_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label, score = prev_rank / 201 and prediction = score >= 0.5."""
    score = F.col("prev_rank").cast("double") / F.lit(BASELINE_SCALE)
    return training_set(spark, tables_dir).select(
        F.col("rank_movement").alias("label"), score.alias("score"),
        F.when(score >= BASELINE_CUT, 1).otherwise(0).alias("prediction"))


BASELINE_CLASSIFICATION_METRICS_SQL = f"""
WITH {TRAINING_CTE},
c AS (SELECT label, prediction, COUNT(*) AS n FROM preds GROUP BY label, prediction),
cls AS (SELECT label AS c, n AS t, 0 AS pr, CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM c
        UNION ALL SELECT prediction, 0, n, 0 FROM c),
s AS (SELECT c, SUM(t) AS tc, SUM(pr) AS pc, SUM(tp) AS tpc FROM cls GROUP BY c),
m AS (SELECT *, CASE WHEN pc > 0 THEN CAST(tpc AS DOUBLE) / pc ELSE 0.0 END AS p,
                CASE WHEN tc > 0 THEN CAST(tpc AS DOUBLE) / tc ELSE 0.0 END AS r FROM s),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2.0 * p * r / (p + r) ELSE 0.0 END AS f FROM m)
SELECT CAST(SUM(tc) AS BIGINT) AS n, CAST(SUM(tpc) AS DOUBLE) / SUM(tc) AS accuracy,
       SUM(tc * p) / SUM(tc) AS precision, SUM(tc * r) / SUM(tc) AS recall, SUM(tc * f) / SUM(tc) AS f1
FROM f
"""


def baseline_classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the previous-rank rule."""
    return metrics.classification_metrics(baseline_predictions(spark, tables_dir))


ROC_CTE = f"""{TRAINING_CTE},
sc AS (SELECT score AS threshold, COUNT(*) FILTER (WHERE label = 1) AS pos,
              COUNT(*) FILTER (WHERE label <> 1) AS neg FROM preds GROUP BY score),
cum AS (SELECT *, SUM(pos) OVER (ORDER BY threshold DESC) AS cp, SUM(neg) OVER (ORDER BY threshold DESC) AS cn
        FROM sc),
tot AS (SELECT SUM(pos) AS P, SUM(neg) AS N FROM sc)
"""

BASELINE_ROC_CURVE_SQL = f"""
WITH {ROC_CTE}
SELECT CAST(NULL AS DOUBLE) AS threshold, CAST(0.0 AS DOUBLE) AS fpr, CAST(0.0 AS DOUBLE) AS tpr
FROM tot WHERE P > 0 AND N > 0
UNION ALL
SELECT threshold, CAST(cn AS DOUBLE) / N AS fpr, CAST(cp AS DOUBLE) / P AS tpr FROM cum, tot WHERE P > 0 AND N > 0
"""


def baseline_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of the previous-rank score at every distinct score."""
    return metrics.roc_curve(baseline_predictions(spark, tables_dir))


BASELINE_ROC_AUC_SQL = f"""
WITH {ROC_CTE}
SELECT CAST(ANY_VALUE(P) AS BIGINT) AS positives, CAST(ANY_VALUE(N) AS BIGINT) AS negatives,
       CASE WHEN ANY_VALUE(P) > 0 AND ANY_VALUE(N) > 0 THEN
         CAST(SUM(neg * (2 * cp - pos)) AS DOUBLE)
         / (2.0 * CAST(ANY_VALUE(P) AS DOUBLE) * CAST(ANY_VALUE(N) AS DOUBLE)) END AS auc
FROM cum, tot
"""


def baseline_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of the previous-rank score."""
    return metrics.roc_auc(baseline_predictions(spark, tables_dir))


BASELINE_CONFUSION_MATRIX_SQL = f"""
WITH {TRAINING_CTE}
SELECT l.label, COUNT(p.label) FILTER (WHERE p.prediction = 0) AS pred_0,
       COUNT(p.label) FILTER (WHERE p.prediction = 1) AS pred_1
FROM (SELECT 0 AS label UNION ALL SELECT 1) l LEFT JOIN preds p ON p.label = l.label
GROUP BY l.label ORDER BY l.label
"""


def baseline_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True against predicted class of the previous-rank rule, zero-filled."""
    return metrics.confusion_matrix(baseline_predictions(spark, tables_dir))


MODEL_NAMES = ("logistic", "tree_base", "tree_tuned", "forest_base", "forest_tuned")


@dataclass
class MovementJob:
    """Feature table, sides, fitted models and their hold-out scores."""
    table: DataFrame
    train: DataFrame
    test: DataFrame
    bins_floor: int
    models: dict = field(default_factory=dict)

    @classmethod
    def prepare(cls, spark: SparkSession, tables_dir: str) -> "MovementJob":
        """Build the feature table with its split, cut its lineage with a
        reliable checkpoint and keep it in memory for the fits."""
        checkpoint_dir(spark)
        table = training_set(spark, tables_dir).withColumn("split", features.split_side())
        table = table.checkpoint(eager=True).persist()
        train = table.where(F.col("split") == "train")
        test = table.where(F.col("split") == "test")
        return cls(table, train, test, classify.category_bins(train))

    def pipeline(self, name: str):
        if name == "logistic":
            return classify.logistic_pipeline()
        kind, setting = name.split("_")
        params = {("tree", "base"): classify.TREE_BASE, ("tree", "tuned"): classify.TREE_TUNED,
                  ("forest", "base"): classify.FOREST_BASE, ("forest", "tuned"): classify.FOREST_TUNED}
        return classify.tree_pipeline(kind, params[(kind, setting)], self.bins_floor)

    def fit(self, name: str):
        if name not in self.models:
            self.models[name] = classify.fit(self.pipeline(name), self.train)
        return self.models[name]

    def scored(self, name: str) -> DataFrame:
        return classify.score(self.fit(name), self.test)

    def usable_train_rows(self) -> DataFrame:
        cols = (*features.NUMERIC_FEATURES, "prev_rank", *features.FLAG_FEATURES)
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return self.train.where(cond).agg(F.count(F.lit(1)).alias("n_train"))

    def report(self, name: str) -> DataFrame:
        """One row of hold-out scores for one model."""
        scored = self.scored(name)
        m = metrics.classification_metrics(scored, features.LABEL, "prediction")
        if name == "logistic":
            auc = metrics.roc_auc(scored, features.LABEL, "p_up").select("auc").scalar()
        else:
            auc = F.lit(None).cast("double")
        n_train = self.usable_train_rows().select("n_train").scalar()
        return m.select(F.lit(name).alias("model"), n_train.alias("n_train"), F.col("n").alias("n_test"),
                        "accuracy", "precision", "recall", "f1", auc.alias("auc"))

    def fit_all(self, names) -> None:
        """Fit several models at once: each fit is a chain of short jobs that leaves most cores idle."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            list(pool.map(inheritable_thread_target(self.fit), names))

    def reports(self, names=MODEL_NAMES) -> DataFrame:
        self.fit_all(names)
        out = None
        for name in names:
            r = self.report(name)
            out = r if out is None else out.unionByName(r)
        return out


def train_movement_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out scores of the logistic, tree and forest models."""
    return MovementJob.prepare(spark, tables_dir).reports()


def fit_logistic_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MovementJob.prepare(spark, tables_dir).reports(("logistic",))


def fit_tree_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MovementJob.prepare(spark, tables_dir).reports(("tree_base", "tree_tuned")).drop("auc")


def fit_forest_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MovementJob.prepare(spark, tables_dir).reports(("forest_base", "forest_tuned")).drop("auc")


def score_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows scored by the tuned forest."""
    scored = MovementJob.prepare(spark, tables_dir).scored("forest_tuned")
    return scored.select("show_name", "episode_name", F.col(features.LABEL).alias("label"),
                         "prediction", "p_up")


def tree_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each named feature in the tuned tree."""
    model = MovementJob.prepare(spark, tables_dir).fit("tree_tuned")
    return spark.createDataFrame(classify.feature_importances(model), "feature string, importance double")


def tune_tree_grid(spark: SparkSession, tables_dir: str, folds: int = 5, parallelism: int = 8,
                   rows_per_partition: int = 200_000) -> DataFrame:
    """Five-fold cross-validated accuracy of 108 tree settings on the train side.

    The category indexer and the assembler are fitted once on the train side
    and the assembled rows are persisted, so each fit trains only a tree.
    Folds are a seeded hash of the row key.
    """
    from pyspark.ml import Pipeline

    job = MovementJob.prepare(spark, tables_dir)
    stages = classify.tree_pipeline("tree", {}, job.bins_floor).getStages()
    encode = Pipeline(stages=stages[:-1]).fit(classify.numeric_inputs(job.train))
    fold = F.pmod(F.xxhash64(F.lit("fold-42"), *[F.col(k) for k in features.ROW_KEY]), F.lit(folds)).cast("int")
    assembled = (encode.transform(classify.numeric_inputs(job.train)).withColumn("fold", fold)
                 .select("features", features.LABEL, "fold"))
    # Each tree level is one job over every partition: size the partitions to
    # the data so small inputs do not pay for hundreds of empty tasks.
    parts = max(1, -(-job.train.count() // rows_per_partition))
    rows = assembled.repartition(parts).persist()
    scores = classify.cross_validated_trees(rows, job.bins_floor, work_dir(spark, "tree_grid"), folds, parallelism)
    rows.unpersist()
    best = min(scores, key=lambda setting: (-scores[setting], setting))
    out = [(*setting, float(accuracy), setting == best) for setting, accuracy in scores.items()]
    return spark.createDataFrame(out, "max_depth int, max_bins int, min_instances int, min_gain double, "
                                      "cv_accuracy double, best boolean")
