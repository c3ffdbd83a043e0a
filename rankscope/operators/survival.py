"""Survival analysis of chart stays.

A spell is one item's stay in one market's chart, from its first to its
last chart day. Spells come from a single ``groupBy`` (the first row is the
minimum of a struct ordered by date and rank, so no window or self-join is
needed). Every curve is computed from counts per (stratum, time): the data
are aggregated first, and the ordered windows that follow see one row per
distinct duration, never one row per spell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import ratio_half_up, ratio_to_step
from rankscope.operators.relational import join_null_safe, small_dimension
from rankscope.session import checkpoint_dir

SPELL_KEYS = ("episodeUri", "region")
# Covariates taken from a spell's first row.
FIRST_ROW_FIELDS = ("rank", "show_total_episodes", "duration_ms", "explicit", "is_playable",
                    "is_externally_hosted", "show_media_type", "language", "release_date")


def observation_end(df: DataFrame, date: str = "date") -> Column:
    """The last observed date, as a scalar subquery column."""
    return df.agg(F.max(date)).scalar()


def spells(df: DataFrame, keys: Sequence[str] = SPELL_KEYS, date: str = "date", rank: str = "rank",
           move: str = "chartRankMove", entry: str = "NEW", end: Column | None = None,
           fields: Sequence[str] = FIRST_ROW_FIELDS, also: Sequence[Column] = ()) -> DataFrame:
    """One row per key: first and last date, duration with holes, distinct
    days charted, drop-out event, and the first row's rank, entry flag and
    covariates.

    ``event`` is 1 when the last date is before ``end`` (by default the
    table's last date), else 0 (censored). The first row is the row on the
    first date with the smallest rank; an entry row wins ties. Rows with a
    NULL key are dropped. Covariates in ``fields`` are carried when present;
    ``also`` adds named aggregates over all rows of the key.
    """
    keys = list(keys)
    end = observation_end(df, date) if end is None else end
    not_entry = ~F.coalesce(F.col(move) == F.lit(entry), F.lit(False))
    extra = [f for f in fields if f != rank and f in df.columns]
    first = F.struct(F.col(date).alias("d"), F.col(rank).alias("first_rank"), not_entry.alias("_not_entry"),
                     *[F.col(f) for f in extra])
    base = df.where(_all_not_null(keys))
    agg = base.groupBy(*keys).agg(
        F.min(date).alias("first_date"), F.max(date).alias("last_date"),
        F.size(F.collect_set(date)).alias("days_on_chart"), F.min(first).alias("_first"), *also)
    added = agg.columns[len(agg.columns) - len(also):]
    return agg.select(
        *keys, "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("duration"),
        F.col("days_on_chart").cast("int").alias("days_on_chart"),
        F.when(F.col("last_date") < end, 1).otherwise(0).alias("event"),
        F.col("_first.first_rank").alias("first_rank"),
        (~F.col("_first._not_entry")).alias("first_is_new"),
        *[F.col(f"_first.{f}").alias(f) for f in extra], *added)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def consecutive_runs(df: DataFrame, keys: Sequence[str] = SPELL_KEYS, date: str = "date",
                     max_gap: int = 1, end: Column | None = None) -> DataFrame:
    """Split each key's chart days into runs; a step longer than ``max_gap``
    days starts a new run. ``event`` is 1 when the run ends before ``end``.

    One window (lag and running count share its ordering) over the key's
    distinct days, then one aggregate per run.
    """
    keys = list(keys)
    end = observation_end(df, date) if end is None else end
    days = df.where(_all_not_null(keys)).select(*keys, date).distinct()
    w = Window.partitionBy(*keys).orderBy(date)
    starts = F.when(F.lag(date).over(w).isNull()
                    | (F.datediff(F.col(date), F.lag(date).over(w)) > max_gap), 1).otherwise(0)
    flagged = days.withColumn("_start", starts)
    numbered = flagged.withColumn("run_no", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    runs = numbered.groupBy(*keys, "run_no").agg(F.min(date).alias("start_date"),
                                                   F.max(date).alias("end_date"))
    return runs.select(*keys, "run_no", "start_date", "end_date",
                       (F.datediff("end_date", "start_date") + 1).alias("length"),
                       F.when(F.col("end_date") < end, 1).otherwise(0).alias("event"))


def entry_cohort(spell_df: DataFrame, start, any_entry: bool = False) -> DataFrame:
    """Spells that begin on ``start`` as new entries.

    By default the spell's first row must be an entry; ``any_entry`` only asks
    for the first date (the caller then filters entry rows itself).
    """
    cohort = spell_df.where(F.col("first_date") == F.lit(start).cast("date"))
    return cohort if any_entry else cohort.where(F.col("first_is_new"))


def first_entries(df: DataFrame, keys: Sequence[str] = SPELL_KEYS, date: str = "date",
                  rank: str = "rank", move: str = "chartRankMove", entry: str = "NEW",
                  released: str = "release_date", also: Sequence[str] = ()) -> DataFrame:
    """The earliest entry row per key: entry date, its smallest rank, and the
    smallest release date (and value of each column in ``also``) among that
    day's entry rows. Later re-entries are ignored; keys without entry rows
    are absent."""
    keys = list(keys)
    rows = df.where((F.col(move) == F.lit(entry)) & _all_not_null(keys))
    per_day = rows.groupBy(*keys, date).agg(F.min(rank).alias("r"), F.min(released).alias("rel"),
                                             *[F.min(c).alias(c) for c in also])
    first = per_day.groupBy(*keys).agg(F.min(F.struct(date, "r", "rel", *also)).alias("_f"))
    return first.select(*keys, F.col(f"_f.{date}").alias("entry_date"),
                        F.col("_f.r").alias("entry_rank"), F.col("_f.rel").alias(released), *[F.col(f"_f.{c}").alias(c) for c in also])


def with_time_to_entry(entries: DataFrame, released: str = "release_date") -> DataFrame:
    """Days from release to first entry; negative kept, NULL when unknown."""
    return entries.withColumn("days_to_entry", F.datediff("entry_date", released))


def mean_by_group_and_overall(df: DataFrame, by: Column, value: str, count_name: str, mean_name: str,
                              rounded_name: str, steps: int | None = 2,
                              decimals: int | None = None) -> DataFrame:
    """Mean of ``value`` per group of ``by`` and over all rows (NULL group),
    via one rollup. The rounded mean is half-up in exact arithmetic: to a
    multiple of ``1/steps``, or to ``decimals`` places."""
    vals = df.where(F.col(value).isNotNull()).select(by.alias("_g"), F.col(value).alias("_v"))
    agg = vals.rollup("_g").agg(F.count(F.lit(1)).alias(count_name), F.avg("_v").alias(mean_name),
                                F.sum("_v").alias("_sum"), F.grouping("_g").alias("_total"))
    rounded_col = (ratio_to_step("_sum", count_name, steps) if decimals is None
                   else ratio_half_up("_sum", count_name, decimals))
    return agg.select(F.when(F.col("_total") == 0, F.col("_g")).alias("_g"), count_name, mean_name,
                      rounded_col.alias(rounded_name))


def risk_table(spell_df: DataFrame, width: int = 7, by: Sequence[str] = (),
               duration: str = "duration", event: str = "event") -> DataFrame:
    """Per interval t = 1..W of ``width`` days: spells at risk (duration >
    width·(t-1)), drop-outs and censored spells with duration in
    (width·(t-1), width·t]. Every interval up to the longest spell is a row.
    """
    by = list(by)
    per = spell_df.select(*by, F.ceil(F.col(duration) / F.lit(width)).cast("int").alias("week"),
                          F.col(event))
    counts = per.groupBy(*by, "week").agg(F.count_if(F.col(event) == 1).alias("deaths"),
                                          F.count_if(F.col(event) != 1).alias("censored"),
                                          F.count(F.lit(1)).alias("_n"))
    span = counts.groupBy(*by).agg(F.max("week").alias("_w"))
    grid = span.select(*by, F.explode(F.sequence(F.lit(1), F.col("_w"))).alias("week"))
    full = grid.join(counts, by + ["week"], "left").fillna(0, ["deaths", "censored", "_n"])
    later = Window.partitionBy(*by).orderBy(F.col("week").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return full.select(*by, "week", F.sum("_n").over(later).cast("bigint").alias("at_risk"),
                       F.col("deaths").cast("bigint").alias("deaths"),
                       F.col("censored").cast("bigint").alias("censored"))


def life_table(risk: DataFrame, by: Sequence[str] = (), step_digits: int | None = None) -> DataFrame:
    """q = deaths / at risk, p = 1 - q, survival = product of p so far (a true
    product, so p = 0 makes survival 0). ``step_digits`` rounds q, p and
    survival at every step instead."""
    by = list(by)
    q = F.try_divide(F.col("deaths").cast("double"), F.col("at_risk").cast("double"))
    out = risk.withColumn("q", q if step_digits is None else F.round(q, step_digits))
    out = out.withColumn("p", 1.0 - F.col("q") if step_digits is None else F.round(1.0 - F.col("q"), step_digits))
    upto = Window.partitionBy(*by).orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    surv = F.product("p").over(upto)
    return out.withColumn("survival", surv if step_digits is None else F.round(surv, step_digits))


def with_greenwood(df: DataFrame, by: Sequence[str] = (), time: str = "time", z: float = 1.96) -> DataFrame:
    """Product-limit survival and Greenwood bands over rows of (at_risk,
    deaths) in ``time`` order per ``by`` group: S_t = S_(t-1)·(N_t - D_t)/N_t,
    SE_t = S_t·sqrt(sum D_i / (N_i (N_i - D_i))) (NULL once S is 0), bounds
    S ± z·SE, unclipped. Rows are expected one per (group, time), as counts."""
    by = list(by)
    upto = Window.partitionBy(*by).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, d = F.col("at_risk").cast("double"), F.col("deaths").cast("double")
    step = F.when(F.col("at_risk") > 0, (n - d) / n).otherwise(1.0)
    term = F.when(F.col("deaths") > 0, F.try_divide(d, n * (n - d))).otherwise(0.0)
    out = (df.withColumn("survival", F.product(step).over(upto))
           .withColumn("_gw", F.sum(term).over(upto)))
    se = F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("_gw"))
    return (out.withColumn("se", se)
            .withColumn("lower", F.col("survival") - F.lit(z) * F.col("se"))
            .withColumn("upper", F.col("survival") + F.lit(z) * F.col("se"))
            .drop("_gw"))


def weekly_curve(risk: DataFrame, cohort_size: DataFrame, by: Sequence[str] = (), z: float = 1.96) -> DataFrame:
    """Interval Kaplan-Meier curve with Greenwood bands over a risk table.

    Week 0 has everyone at risk, survival 1 and SE 0. Then S_t = S_(t-1) ·
    (N_t - D_t) / N_t and SE_t = S_t · sqrt(sum D_i / (N_i (N_i - D_i))), NULL
    once S reaches 0; bounds are S ± z·SE, unclipped.
    """
    by = list(by)
    zero = cohort_size.select(*by, F.lit(0).alias("week"), F.col("n").cast("bigint").alias("at_risk"),
                              F.lit(0).cast("bigint").alias("deaths"), F.lit(0).cast("bigint").alias("censored"))
    rows = zero.unionByName(risk.select(*by, "week", "at_risk", "deaths", "censored"))
    return with_greenwood(rows, by, "week", z).select(
        *by, "week", "at_risk", "deaths", "censored", "survival", "se", "lower", "upper")


def kaplan_meier(spell_df: DataFrame, by: Sequence[str] = (), duration: str = "duration",
                 event: str = "event", z: float = 1.96) -> DataFrame:
    """Product-limit curve at each distinct event time, with Greenwood bands.

    N_t counts spells with duration >= t (a spell censored at t is still at
    risk at t). A first row t = 0 has every spell at risk and S = 1.
    """
    by = list(by)
    counts = spell_df.groupBy(*by, F.col(duration).alias("time")).agg(
        F.count_if(F.col(event) == 1).alias("deaths"), F.count_if(F.col(event) != 1).alias("censored"),
        F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(*by).orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("_n").over(later).cast("bigint"))
    events = at_risk.where(F.col("deaths") > 0).select(
        *by, F.col("time").cast("int").alias("time"), "at_risk",
        F.col("deaths").cast("bigint").alias("deaths"), F.col("censored").cast("bigint").alias("censored"))
    totals = counts.groupBy(*by).agg(F.sum("_n").cast("bigint").alias("at_risk"))
    zero = totals.select(*by, F.lit(0).alias("time"), "at_risk", F.lit(0).cast("bigint").alias("deaths"),
                         F.lit(0).cast("bigint").alias("censored"))
    curve = with_greenwood(zero.unionByName(events), by, "time", z)
    return curve.select(*by, "time", "at_risk", "deaths", "censored", "survival", "se", "lower", "upper")


def first_level(value: Column, name: str, date: str = "date", rank: str = "rank") -> Column:
    """A spell's level of a factor: the smallest non-NULL ``value`` among its
    rows on the first date at that day's smallest rank."""
    return F.min(F.struct(F.col(date).alias("d"), F.col(rank).alias("r"), value.isNull().alias("n"), value.alias("v")))["v"].alias(name)


def log_rank(spell_df: DataFrame, factors: Sequence[str], duration: str = "duration", event: str = "event") -> DataFrame:
    """Log-rank comparison of each level of each factor with all other spells.

    Per (factor, level): spells, observed events, and the events expected if
    the level dropped out like the factor's other spells, with their variance
    and chi-square (NULL without variance). Spells with a NULL level don't
    count for that factor. Spells are counted once per (factor, level,
    duration); all else works on those counts, so the joins and windows see
    one row per level and duration.
    """
    levels = spell_df.select(duration, event, *[F.col(f).cast("string").alias(f) for f in factors]) \
        .unpivot([duration, event], list(factors), "factor", "level").where(F.col("level").isNotNull())
    counts = levels.groupBy("factor", "level", F.col(duration).alias("t")).agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col(event) == 1).alias("d"))
    checkpoint_dir(spell_df.sparkSession)
    counts = counts.checkpoint()
    later = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    times = counts.groupBy("factor", "t").agg(F.sum("c").alias("c"), F.sum("d").alias("all_events"))
    times = times.select("factor", F.col("t").alias("time"), "all_events",
                         F.sum("c").over(later.partitionBy("factor")).alias("all_at_risk")).where("all_events > 0")
    # A level's spells at risk stay the same between two of its own durations.
    own = Window.partitionBy("factor", "level")
    at_risk = counts.select("factor", "level", "t", F.coalesce(F.lag("t").over(own.orderBy("t")), F.lit(0)).alias("after"),
                            F.sum("c").over(later.partitionBy("factor", "level")).alias("at_risk"))
    at_times = at_risk.join(small_dimension(times), "factor").where((F.col("time") > F.col("after")) & (F.col("time") <= F.col("t")))
    d, n = F.col("all_events"), F.col("all_at_risk")
    share = F.col("at_risk") / n
    spread = F.when(n > 1, d * share * (1 - share) * (n - d) / (n - 1)).otherwise(0.0)
    tested = at_times.groupBy("factor", "level").agg(F.sum(d * share).alias("expected"), F.sum(spread).alias("variance"))
    totals = counts.groupBy("factor", "level").agg(F.sum("c").alias("n_spells"), F.sum("d").alias("observed"))
    chi = F.round(F.pow(F.col("observed") - F.col("expected"), 2) / F.col("variance"), 6)
    return totals.join(tested, ["factor", "level"], "left").fillna(0.0, ["expected", "variance"]).select(
        "factor", "level", "n_spells", "observed", "expected", "variance", F.when(F.col("variance") > 0, chi).alias("chi_square"))


def stay_forecast(spell_df: DataFrame, by: Sequence[str], weeks: int = 8, duration: str = "duration", event: str = "event") -> DataFrame:
    """For each spell that is still running, the chance that it lasts ``k`` weeks longer, k = 1 to ``weeks``.

    The chance is S(d + 7k - 1) / S(d - 1), with d the days so far and S the
    product-limit curve of the spell's ``by`` group. It is NULL past the
    group's longest duration, unless S is 0 by then. Chances are worked out per
    group and duration, and joined to the spells.
    """
    by = list(by)
    checkpoint_dir(spell_df.sparkSession)
    counts = spell_df.groupBy(*by, F.col(duration).alias("d")).agg(
        F.count_if(F.col(event) == 1).alias("deaths"), F.count_if(F.col(event) != 1).alias("running")).checkpoint()
    upto = Window.partitionBy(*by).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum(F.col("deaths") + F.col("running")).over(
        Window.partitionBy(*by).orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = counts.withColumn("p", (at_risk - F.col("deaths")) / at_risk).select(*by, "d", F.product("p").over(upto).alias("s"))
    steps = curve.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("d", "s"))).alias("steps"))

    def at(day: Column) -> Column:
        passed = F.filter("steps", lambda step: step["d"] <= day)
        return F.coalesce(F.try_element_at(passed, F.lit(-1))["s"], F.lit(1.0))

    ends = F.col("d") + 7 * F.col("weeks") - 1
    known = (ends <= F.element_at("steps", -1)["d"]) | (F.element_at("steps", -1)["s"] == 0)
    chances = (join_null_safe(counts.where("running > 0").select(*by, "d"), steps, by)
               .withColumn("weeks", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
               .select(*by, F.col("d").alias(duration), "weeks", F.when(known, at(ends) / at(F.col("d") - 1)).alias("probability")))
    running = spell_df.where(F.col(event) != 1)
    return join_null_safe(running, small_dimension(chances), [*by, duration])
