"""Learned and statistical results: follow-up risk, weekly forecasts, attendance anomalies."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.functions.exprs import exact_mean_tenths, week_start
from progmon.operators.prepare import HELD
from progmon.operators.schools import followup_from_pairs, pair_stats, school_rollup
from progmon.operators.scope import Scope, held_scope
from progmon.plans.storage import storage_root

YEAR = "academic_year"
RISK_FEATURES = ["held_sessions", "log_rows", "held_share", "avg_rate", "rate_missing",
                 "low_rate", "no_session", "max_session", "distinct_sessions", "years_active",
                 "ht_rate", "active_weeks"]


def next_year(year: str) -> str:
    start = int(year.split("/")[0]) + 1
    return f"{start}/{start + 1}"


def _year_number(col):
    return F.split(F.col(col), "/")[0].cast("int")


def pair_features(facts: DataFrame, year: str) -> DataFrame:
    """Features of every (school, region) pair of ALL in ``year``, using that year and the
    years before it only."""
    held = F.col("held_status") == HELD
    this_year = facts.where(F.col(YEAR) == year)
    base = (this_year.withColumn("_held", held).groupBy("school", "region")
            .agg(F.count_if(F.col("_held")).alias("held_sessions"),
                 F.count(F.lit(1)).alias("rows"),
                 exact_mean_tenths("participation_pct", F.col("_held")).alias("avg_rate"),
                 F.max(F.when(F.col("_held"), F.col("session_num"))).alias("max_session"),
                 F.count_distinct(F.when(F.col("_held"), F.col("session_clean"))).alias("distinct_sessions"),
                 F.avg(F.when(F.col("_held"), F.col("headteacher_present").cast("double"))).alias("ht_rate"),
                 F.count_distinct(F.when(F.col("_held"), week_start("session_date"))).alias("active_weeks")))
    history = (facts.where(F.col(YEAR).isNotNull() & (_year_number(YEAR) <= int(year.split("/")[0])))
               .groupBy("school", "region").agg(F.count_distinct(YEAR).alias("years_active")))
    keys = [base["school"].eqNullSafe(history["school"]), base["region"].eqNullSafe(history["region"])]
    joined = base.join(history, keys, "left").select(base["*"], history["years_active"])
    return joined.select(
        "school", "region",
        F.col("held_sessions").cast("double").alias("held_sessions"),
        F.log1p(F.col("rows").cast("double")).alias("log_rows"),
        (F.col("held_sessions") / F.col("rows")).alias("held_share"),
        F.coalesce(F.col("avg_rate"), F.lit(0.0)).alias("avg_rate"),
        F.col("avg_rate").isNull().cast("double").alias("rate_missing"),
        F.coalesce(F.col("avg_rate") < 50, F.lit(False)).cast("double").alias("low_rate"),
        (F.col("held_sessions") == 0).cast("double").alias("no_session"),
        F.coalesce(F.col("max_session"), F.lit(-1)).cast("double").alias("max_session"),
        F.col("distinct_sessions").cast("double").alias("distinct_sessions"),
        F.coalesce(F.col("years_active"), F.lit(1)).cast("double").alias("years_active"),
        F.coalesce(F.col("ht_rate"), F.lit(0.0)).alias("ht_rate"),
        F.col("active_weeks").cast("double").alias("active_weeks"))


def followup_labels(facts: DataFrame, year: str) -> DataFrame:
    """(school, region, label) for pairs of ALL in ``year + 1``: 1 when on its follow-up list."""
    following = next_year(year)
    scope = Scope(year=following)
    present = facts.where(F.col(YEAR) == following).select("school", "region").distinct()
    listed = followup_from_pairs(pair_stats(facts, scope)).select("school", "region") \
        .withColumn("label", F.lit(1.0))
    keys = [present["school"].eqNullSafe(listed["school"]), present["region"].eqNullSafe(listed["region"])]
    return present.join(listed, keys, "left").select(
        present["school"], present["region"], F.coalesce(listed["label"], F.lit(0.0)).alias("label"))


def _with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    keys = [features["school"].eqNullSafe(labels["school"]),
            features["region"].eqNullSafe(labels["region"])]
    return features.join(labels, keys, "inner").select(features["*"], labels["label"])


def train_followup_risk(facts: DataFrame, train_year: str = "2023/2024"):
    """Logistic regression on pairs of ``train_year`` labelled by the next year's list."""
    storage_root(facts.sparkSession)
    # Fitting reads the rows several times; without the checkpoint each time would clean all reports again.
    data = _with_labels(pair_features(facts, train_year), followup_labels(facts, train_year)).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    return pipeline.fit(data)


def followup_risk_model(facts: DataFrame, train_year: str = "2023/2024",
                        score_year: str = "2024/2025") -> DataFrame:
    """Risk that each (school, region) held in ``score_year`` needs follow-up next year."""
    model = train_followup_risk(facts, train_year)
    scored_pairs = school_rollup(facts, Scope(year=score_year)).select("school", "region")
    feats = pair_features(facts, score_year)
    keys = [scored_pairs["school"].eqNullSafe(feats["school"]),
            scored_pairs["region"].eqNullSafe(feats["region"])]
    rows = scored_pairs.join(feats, keys, "inner").select(feats["*"])
    return (model.transform(rows)
            .select("school", "region", vector_to_array("probability")[1].alias("risk")))


FORECAST_WEEKS = 4
TRAILING_WEEKS = 8


def forecast_weekly_sessions(facts: DataFrame, scope: Scope = Scope(),
                             horizon: int = FORECAST_WEEKS, trailing: int = TRAILING_WEEKS) -> DataFrame:
    """Held sessions per region for each of the next ``horizon`` weeks after the scope's last week.

    A region's mean over its last ``trailing`` weeks (empty weeks as 0) is scaled by the season:
    how the same coming weeks of all earlier years compared with the weeks before them, over all
    regions. ``facts`` must hold the whole history; without earlier years the mean stays as it is.
    """
    history = held_scope(facts, Scope(year=None, region=scope.region, session=scope.session))
    in_scope = F.lit(True) if scope.year is None else F.col("academic_year") == scope.year
    weekly = (history.where(F.col("region").isNotNull() & F.col("session_date").isNotNull())
              .groupBy("region", week_start("session_date").alias("week"))
              .agg(F.count(F.lit(1)).alias("n"), F.bool_or(in_scope).alias("in_scope")))
    aged = (weekly.withColumn("last", weekly.where("in_scope").agg(F.max("week")).scalar())
            .withColumn("age", (F.datediff("last", "week") / 7).cast("int")).where("age >= 0"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))

    # Seasons are 52 weeks long; season k began 52 * k weeks before the last week.
    national = aged.groupBy("age").agg(F.sum("n").alias("n"))
    before = (national.where((F.col("age") >= 52) & (F.col("age") % 52 < trailing))
              .groupBy(F.floor(F.col("age") / 52).alias("season")).agg((F.sum("n") / trailing).alias("usual")))
    after = national.select(F.ceil(F.col("age") / 52).alias("season"), F.pmod(-F.col("age"), F.lit(52)).alias("step"), "n")
    factors = (before.select("season", "usual", steps.alias("step")).join(after, ["season", "step"], "left")
               .groupBy("step").agg((F.sum(F.coalesce("n", F.lit(0))) / F.sum("usual")).alias("factor")))

    level = F.sum(F.when(F.col("age") < trailing, F.col("n")).otherwise(0)) / trailing
    regions = aged.groupBy("region", "last").agg(level.alias("level"), F.bool_or("in_scope").alias("in_scope")).where("in_scope")
    return (regions.select("region", "last", "level", steps.alias("step")).join(F.broadcast(factors), "step", "left")
            .select("region", F.date_add("last", F.col("step") * 7).alias("week_start"), F.col("step").cast("int").alias("weeks_ahead"),
                    F.round(F.col("level") * F.coalesce("factor", F.lit(1.0)), 2).alias("forecast_sessions"),
                    F.round("level", 2).alias("recent_mean")))


ANOMALY_MAD_LIMIT = 5.0


def participation_anomalies(facts: DataFrame, limit: float = ANOMALY_MAD_LIMIT) -> DataFrame:
    """Reports of the whole history whose attendance is implausible.

    A report is flagged when a head count is negative or attended exceeds enrolled, whatever
    its status and even without a school name; a held report also when its attendance lies
    more than ``limit`` median absolute deviations from its school's median. Medians come
    from one count for each school and attendance, so a school with very many reports is
    reduced before anything is shuffled, and reports are joined to them once.
    """
    counts = (facts.where((F.col("held_status") == "Held") & F.col("school").isNotNull() & F.col("total_attended").isNotNull())
              .groupBy("school", "total_attended").agg(F.count(F.lit(1)).alias("n")))
    medians = counts.groupBy("school").agg(F.expr("percentile(total_attended, 0.5, n)").alias("school_median"))
    spreads = (counts.join(medians, "school")
               .groupBy("school", "school_median")
               .agg(F.expr("percentile(abs(total_attended - school_median), 0.5, n)").alias("school_mad")))
    rows = facts.join(spreads, "school", "left")
    dev = F.when(F.col("held_status") == "Held", F.abs(F.col("total_attended") - F.col("school_median")))
    spread = F.greatest(F.col("school_mad"), F.lit(1.0))
    score = dev / spread
    negative = (F.col("male_attended") < 0) | (F.col("female_attended") < 0) | \
        (F.col("male_enrolled") < 0) | (F.col("female_enrolled") < 0)
    reason = (F.when(F.coalesce(negative, F.lit(False)), "negative_count")
              .when(F.col("total_attended") > F.col("total_enrolled"), "attended_over_enrolled")
              .when(score > limit, "far_from_school_median"))
    return (rows.withColumn("score", score).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("submission_id", "school", "region", "session_date", "total_enrolled",
                    "total_attended", "school_median", "school_mad",
                    F.round("score", 2).alias("score"), "reason"))
