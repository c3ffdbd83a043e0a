"""Weibull accelerated failure time models of time in chart.

The design matrix is built with Spark SQL arrays: first-row covariates of
each spell, then one-hot slots for base language and market indexed by
spell count (most frequent first, ties by code point, last index all zeros
so the slots are not collinear with the intercept). The category tables
are one row per language or market, so they are broadcast after a size
check. The fit is MLlib's ``AFTSurvivalRegression``, whose ``censorCol``
is 1 when the drop-out was observed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import base_language, flag
from rankscope.operators.relational import small_dimension

NUMERIC_NAMES = ("rank", "show_total_episodes", "duration_ms", "explicit", "is_playable",
                 "is_externally_hosted", "is_audio")


def numeric_covariates() -> list[tuple[str, Column]]:
    """Numeric covariates of a spell, in design order, as (name, expression)."""
    return [
        ("rank", F.col("first_rank").cast("double")),
        ("show_total_episodes", F.col("show_total_episodes").cast("double")),
        ("duration_ms", F.col("duration_ms").cast("double")),
        ("explicit", flag("explicit")),
        ("is_playable", flag("is_playable")),
        ("is_externally_hosted", flag("is_externally_hosted")),
        ("is_audio", (F.col("show_media_type") == "audio").cast("double")),
    ]


CATEGORICAL_COVARIATES = ("base_language", "region")


def category_index(df: DataFrame, col: str) -> DataFrame:
    """value, n, idx, k for one column: idx 0 for the most frequent value,
    ties in code-point order; k is the number of values. NULL gets no row."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(col).asc())
    # One row per distinct value of a category column, not per input row.
    return counts.select(F.col(col).alias("value"), "n",
                         (F.row_number().over(w) - 1).cast("int").alias("idx"),
                         F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("k"))


def one_hot_array(idx: Column, k: Column) -> Column:
    """k - 1 slots, 1.0 at ``idx`` unless it is the last index; NULL idx gives NULL."""
    slots = F.transform(F.sequence(F.lit(0), k - 2), lambda i: F.when(i == idx, 1.0).otherwise(0.0))
    empty = F.array().cast("array<double>")
    return F.when(idx.isNull(), F.lit(None).cast("array<double>")) \
        .when(k > 1, slots).otherwise(empty)


def design_inputs(spell_df: DataFrame) -> DataFrame:
    """Spells with every covariate input present."""
    staged = spell_df.withColumn("base_language", base_language("language"))
    cond = F.lit(True)
    for _, e in numeric_covariates():
        cond = cond & e.isNotNull()
    for c in CATEGORICAL_COVARIATES:
        cond = cond & F.col(c).isNotNull()
    return staged.where(cond)


@dataclass
class Design:
    """Spells with their numeric covariates and category numbers, and the values behind those."""
    spells: DataFrame
    indexes: dict[str, DataFrame]
    keys: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """Per spell: duration, event and the covariates as one array, one-hot slots written out."""
        slots = [one_hot_array(F.col(f"_{c}_idx"), F.col(f"_{c}_k")) for c in CATEGORICAL_COVARIATES]
        return self.spells.select(*self.keys, "duration", "event", F.concat("numeric", *slots).alias("features"))

    def vectors(self) -> DataFrame:
        """Per spell: duration, event and the same covariates as a sparse vector,
        whose size doesn't grow with the number of markets and languages."""
        from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSizeHint
        from pyspark.ml.functions import array_to_vector

        # A category with a single value has no slot.
        sizes = self.spells.agg(*[F.max(f"_{c}_k").alias(c) for c in CATEGORICAL_COVARIATES]).first()
        coded = [c for c in CATEGORICAL_COVARIATES if (sizes[c] or 0) > 1]
        staged = self.spells.withColumn("_numeric", array_to_vector("numeric"))
        if coded:
            encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in coded], outputCols=[f"_{c}_slots" for c in coded], dropLast=True)
            staged = encoder.fit(staged).transform(staged)
        assembler = VectorAssembler(inputCols=["_numeric", *[f"_{c}_slots" for c in coded]], outputCol="features")
        # The assembler asks for the width of the first vector, so it is stated here.
        sized = VectorSizeHint(inputCol="_numeric", size=len(NUMERIC_NAMES)).transform(staged)
        return assembler.transform(sized).select(*self.keys, "duration", "event", "features")

    def feature_names(self) -> list[str]:
        """Covariate names in design order; one-hot slots as column=value."""
        names = list(NUMERIC_NAMES)
        for c in CATEGORICAL_COVARIATES:
            vals = self.indexes[c].orderBy("idx").select("value").collect()
            names.extend(f"{c}={r['value']}" for r in vals[:-1])
        return names


def design_matrix(spell_df: DataFrame, keys: Sequence[str] = ("episodeUri", "region")) -> Design:
    """Per spell: duration, event and the covariates, numeric ones first."""
    rows = design_inputs(spell_df)
    indexes = {c: category_index(rows, c) for c in CATEGORICAL_COVARIATES}
    staged = rows
    for c in CATEGORICAL_COVARIATES:
        dim = small_dimension(indexes[c].select(F.col("value").alias(c), F.col("idx").alias(f"_{c}_idx"),
                                                F.col("k").alias(f"_{c}_k")))
        staged = staged.join(dim, c, "left")
    numbers = [f"_{c}_{part}" for c in CATEGORICAL_COVARIATES for part in ("idx", "k")]
    out = staged.select(*keys, F.col("duration").cast("double").alias("duration"), F.col("event").cast("int").alias("event"),
                        F.array(*[e for _, e in numeric_covariates()]).alias("numeric"), *numbers)
    return Design(out, indexes, tuple(keys))


def _as_vector(design: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    is_array = design.schema["features"].dataType.typeName() == "array"
    return design.withColumn("features", array_to_vector("features")) if is_array else design


def fit_aft(design: DataFrame, max_iter: int = 100, quantiles: Sequence[float] = (0.3, 0.6)):
    """Fit ``ln T = b + x·β + σε`` with Weibull errors on arrays or vectors of
    ``features``; returns the MLlib model."""
    from pyspark.ml.regression import AFTSurvivalRegression

    train = _as_vector(design).select("features", F.col("duration").alias("label"), F.col("event").cast("double").alias("censor"))
    est = AFTSurvivalRegression(featuresCol="features", labelCol="label", censorCol="censor",
                                maxIter=max_iter, quantileProbabilities=list(quantiles),
                                quantilesCol="quantiles")
    return est.fit(train)


def coefficients(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """Named terms: intercept, each covariate, and the scale σ."""
    terms = [("intercept", float(model.intercept))]
    terms += [(n, float(v)) for n, v in zip(names, model.coefficients.toArray())]
    terms.append(("scale", float(model.scale)))
    return terms


def predict(model, design: DataFrame, keys: Sequence[str] = ("episodeUri", "region")) -> DataFrame:
    """prediction = exp(b + x·β) and its 30% and 60% quantiles per design row."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_as_vector(design))
    q = vector_to_array("quantiles")
    return scored.select(*keys, "duration", "event", "prediction",
                         F.get(q, 0).alias("q30"), F.get(q, 1).alias("q60"))


def rmse(scored: DataFrame, label: str = "duration", prediction: str = "prediction") -> DataFrame:
    """Root mean squared error over all rows (censored included)."""
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))
