"""Movement classifiers as MLlib pipelines.

Every encoder, scaler and model is fitted on the train side only. Category
columns are indexed with ``handleInvalid="keep"``, so values unseen in
training (and NULL) get an index of their own rather than failing. Rows
with a NULL numeric or flag feature cannot be placed in a feature vector
and are skipped by the assembler, on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.functions.columns import positive_probability
from rankscope.operators.features import CATEGORY_COLUMNS, FLAG_FEATURES, LABEL, NUMERIC_FEATURES

# The classifier features in order; categories count as one feature each.
TREE_FEATURES = (*NUMERIC_FEATURES, "prev_rank", *FLAG_FEATURES, *CATEGORY_COLUMNS)

# Named settings of the tree and forest models.
TREE_BASE = {"maxDepth": 5}
TREE_TUNED = {"maxDepth": 15, "maxBins": 128, "minInstancesPerNode": 5, "minInfoGain": 0.0}
FOREST_BASE = {"numTrees": 50, "maxDepth": 10}
FOREST_TUNED = {"numTrees": 100, "maxDepth": 15, "maxBins": 128, "minInstancesPerNode": 5,
                "minInfoGain": 0.0, "featureSubsetStrategy": "sqrt"}
SEED = 42


def _indexer(cols: Sequence[str] = CATEGORY_COLUMNS):
    from pyspark.ml.feature import StringIndexer
    return StringIndexer(inputCols=list(cols), outputCols=[f"{c}_index" for c in cols],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def numeric_inputs(df: DataFrame) -> DataFrame:
    """Cast numeric and flag features to double so the assembler accepts them."""
    return df.withColumns({c: F.col(c).cast("double") for c in (*NUMERIC_FEATURES, "prev_rank", *FLAG_FEATURES)})


def logistic_pipeline(max_iter: int = 10):
    """Standardised numeric features, raw previous rank, 0/1 flags and
    one-hot categories into an unregularised logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler

    numeric = VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="_numeric", handleInvalid="skip")
    scaler = StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True)
    onehot = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
                           outputCols=[f"{c}_onehot" for c in CATEGORY_COLUMNS], dropLast=True,
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["_scaled", "prev_rank", *FLAG_FEATURES,
                                          *[f"{c}_onehot" for c in CATEGORY_COLUMNS]],
                               outputCol="features", handleInvalid="skip")
    model = LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=max_iter, regParam=0.0,
                               elasticNetParam=0.0, family="binomial")
    return Pipeline(stages=[numeric, scaler, _indexer(), onehot, assemble, model])


def category_bins(train: DataFrame, requested: int = 32) -> int:
    """Bins enough for every category's values plus the unseen slot."""
    widest = train.agg(*[F.count_distinct(c).alias(c) for c in CATEGORY_COLUMNS]).first()
    return max(requested, max(int(widest[c] or 0) for c in CATEGORY_COLUMNS) + 2)


def tree_pipeline(kind: str, params: dict, bins_floor: int):
    """Gini tree or forest on unscaled features with categories as indexes."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    assemble = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "prev_rank", *FLAG_FEATURES,
                                          *[f"{c}_index" for c in CATEGORY_COLUMNS]],
                               outputCol="features", handleInvalid="skip")
    settings = dict(params)
    settings["maxBins"] = max(settings.get("maxBins", 32), bins_floor)
    cls = DecisionTreeClassifier if kind == "tree" else RandomForestClassifier
    model = cls(featuresCol="features", labelCol=LABEL, impurity="gini", seed=SEED, **settings)
    return Pipeline(stages=[_indexer(), assemble, model])


def fit(pipeline, train: DataFrame):
    return pipeline.fit(numeric_inputs(train))


def score(model, df: DataFrame) -> DataFrame:
    """Predicted class and probability of class 1 for every scorable row."""
    scored = model.transform(numeric_inputs(df))
    return scored.withColumn("p_up", positive_probability("probability")) \
                 .withColumn("prediction", F.col("prediction").cast("int"))


def feature_importances(model, names: Sequence[str] = TREE_FEATURES) -> list[tuple[str, float]]:
    """Impurity importance per named input feature of a fitted tree pipeline."""
    values = model.stages[-1].featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(names, values)]


GRID_DEPTHS, GRID_BINS, GRID_ROWS_PER_NODE, GRID_GAINS = (3, 5, 10, 15), (32, 64, 128), (1, 5, 10), (0.0, 0.01, 0.1)


def hits_by_depth(model, rows: DataFrame, depths: Sequence[int], path: str, label: str = LABEL) -> dict[int, int]:
    """Correct predictions on ``rows`` of a fitted tree cut off at each depth.

    Trees grow greedily, so a tree fitted with a smaller depth is the top of a
    deeper one. A row's leaf tells which node it reaches at any depth: rows are
    counted per leaf and label, and each leaf's counts go to its ancestors. The
    model is written to ``path``, since only a stored one shows its inner nodes.
    """
    model.write().save(path)
    nodes = {n["id"]: n for n in rows.sparkSession.read.parquet(f"{path}/data")
             .select("id", "prediction", "leftChild", "rightChild").collect()}
    at_depth, stack = [], [(0, [])]
    while stack:
        node, above = stack.pop()
        line = [*above, nodes[node]["prediction"]]
        if nodes[node]["leftChild"] < 0:
            at_depth.append([line[min(d, len(line) - 1)] for d in depths])
        else:
            stack += [(nodes[node]["rightChild"], line), (nodes[node]["leftChild"], line)]
    hits = dict.fromkeys(depths, 0)
    scored = model.copy().setLeafCol("leaf").transform(rows)
    for r in scored.groupBy(F.col("leaf").cast("int").alias("leaf"), F.col(label).alias("label")).count().collect():
        for d, prediction in zip(depths, at_depth[r["leaf"]]):
            hits[d] += r["count"] * (prediction == r["label"])
    return hits


def cross_validated_trees(rows: DataFrame, bins_floor: int, path: str, folds: int = 5, parallelism: int = 8,
                          label: str = LABEL) -> dict[tuple, float]:
    """Mean accuracy over ``folds`` of every (depth, bins, rows per node, gain) of the grid.

    ``rows`` have ``features``, the label and their ``fold``. One fit with the
    largest depth serves all depths. Settings whose bins come to the same once
    raised to ``bins_floor`` share their fits too. Fits run as concurrent jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target
    from pyspark.ml.classification import DecisionTreeClassifier

    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}

    def one(task: tuple[int, int, int, float]) -> dict[int, float]:
        fold, bins, per_node, gain = task
        tree = DecisionTreeClassifier(featuresCol="features", labelCol=label, impurity="gini", seed=SEED, maxDepth=max(GRID_DEPTHS),
                                      maxBins=bins, minInstancesPerNode=per_node, minInfoGain=gain)
        model = tree.fit(rows.where(F.col("fold") != fold))
        hits = hits_by_depth(model, rows.where(F.col("fold") == fold), GRID_DEPTHS, f"{path}/{fold}-{bins}-{per_node}-{gain}", label)
        return {d: n / sizes[fold] for d, n in hits.items()}

    bins_of = {b: max(b, bins_floor) for b in GRID_BINS}
    tasks = [(f, b, m, g) for f in sorted(sizes) for b in sorted(set(bins_of.values())) for m in GRID_ROWS_PER_NODE for g in GRID_GAINS]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        found = dict(zip(tasks, pool.map(inheritable_thread_target(one), tasks)))
    return {(d, b, m, g): sum(found[f, bins_of[b], m, g][d] for f in sizes) / len(sizes)
            for d in GRID_DEPTHS for b in GRID_BINS for m in GRID_ROWS_PER_NODE for g in GRID_GAINS}
