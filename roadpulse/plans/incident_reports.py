"""Incident reports: every post gets one label from the ordered phrase rules
(``functions.classify``); the reports count non-accident labels per city and
study period.  Posts are counted individually - updates are not merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import rules as R
from roadpulse.functions.aliases import canonical_expr, load_aliases
from roadpulse.functions.classify import (NON_INCIDENT_LABELS, incident_labels, label_expr,
                                          load_rules)
from roadpulse.functions.timefmt import HOUR, fixed_local_epoch
from roadpulse.operators.periods import (INCIDENT_RUSH_DIVISOR, STUDY_PERIODS, fixed_utc_band,
                                         period_array, study_period)
from roadpulse.operators.ranking import competition_rank, with_average, zero_filled
from roadpulse.plans.labels import human_labels
from roadpulse.sources.accounts import cities
from roadpulse.sources.archive import city_posts, once_per_id

# The fixed-band rush report counts weekday posts whose UTC time of day lies
# strictly between 08:00 and 11:00.
FIXED_RUSH_BAND = (8 * HOUR, 11 * HOUR)


def _timed_posts(spark: SparkSession, base: str) -> DataFrame:
    """City posts (copies included) with fixed-shift local seconds."""
    return (city_posts(spark, base).select("id", "city", "ts", "text")
            .withColumn("local_s", fixed_local_epoch("ts")))


def _count_incidents(posts: DataFrame, rules) -> DataFrame:
    """Label the posts, keep each id once and count non-accident labels.
    Labels are computed before the de-duplicating shuffle, so it moves a
    label rather than the post text."""
    labelled = posts.select("id", "city", label_expr(rules, "text").alias("label"))
    return (once_per_id(labelled.where(~F.col("label").isin(*NON_INCIDENT_LABELS)))
            .groupBy("city", "label").agg(F.count(F.lit(1)).alias("n")))


def _incidents_in(spark, base, period_name: str) -> DataFrame:
    rules = load_rules(spark, base)
    posts = _timed_posts(spark, base).where(study_period(period_name).contains(F.col("local_s")))
    return _count_incidents(posts, rules)


def incident_types_week(spark: SparkSession, base: str) -> DataFrame:
    """Non-accident incident mentions per city over the study week."""
    return _incidents_in(spark, base, "week").select("city", "label", "n")


def incident_types_week_avg(spark: SparkSession, base: str) -> DataFrame:
    """The weekly incident counts with their daily average."""
    return with_average(_incidents_in(spark, base, "week"), 7.0).select("city", "label", "n", "avg")


def incident_types_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Non-accident incident mentions per city over weekdays, with a daily average."""
    return with_average(_incidents_in(spark, base, "weekday"), 5.0).select("city", "label", "n", "avg")


def incident_types_weekend(spark: SparkSession, base: str) -> DataFrame:
    """Non-accident incident mentions per city over the weekend, with a daily average."""
    return with_average(_incidents_in(spark, base, "weekend"), 2.0).select("city", "label", "n", "avg")


def incident_types_rush(spark: SparkSession, base: str) -> DataFrame:
    """Incident mentions on weekdays inside the fixed UTC band 08:00-11:00 (exclusive)."""
    rules = load_rules(spark, base)
    posts = (_timed_posts(spark, base)
             .where(study_period("weekday").contains(F.col("local_s"))
                    & fixed_utc_band(F.unix_seconds("ts"), *FIXED_RUSH_BAND)))
    return with_average(_count_incidents(posts, rules), INCIDENT_RUSH_DIVISOR).select(
        "city", "label", "n", "avg")


def incident_types_rush_local(spark: SparkSession, base: str) -> DataFrame:
    """Incident mentions in local weekday rush hours, averaged per weekday."""
    return with_average(_incidents_in(spark, base, "rush"), INCIDENT_RUSH_DIVISOR).select(
        "city", "label", "n", "avg")


def city_incident_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Each non-accident label's mentions per city side by side for the four
    study periods, with the city's rank within (period, label)."""
    rules = load_rules(spark, base)
    names = incident_labels(rules)
    posts = _timed_posts(spark, base).withColumn(
        "periods", period_array(F.col("local_s"), STUDY_PERIODS))
    posts = posts.where(F.size("periods") > 0).withColumn("label", label_expr(rules, "text"))
    counts = (once_per_id(posts.where(F.col("label").isin(*names)).select("id", "city", "label", "periods"))
              .select("city", "label", F.explode("periods").alias("period"))
              .groupBy("period", "label", "city").agg(F.count(F.lit(1)).alias("n")))
    grid = (cities(spark, base)
            .select("city", F.explode(F.array(*[F.lit(p.name) for p in STUDY_PERIODS])).alias("period"))
            .select("city", "period", F.explode(F.array(*[F.lit(x) for x in names])).alias("label")))
    out = zero_filled(grid, counts, ["period", "label", "city"])
    out = competition_rank(out, ["period", "label"], "n", "city_rank")
    return out.select("period", "label", "city", "n", F.col("city_rank").cast("int"))


def message_labels(spark: SparkSession, base: str) -> DataFrame:
    """Every city post with its phrase-rule label."""
    rules = load_rules(spark, base)
    return once_per_id(city_posts(spark, base).select(
        "id", "city", label_expr(rules, "text").alias("label")))


def accident_rule_flags(spark: SparkSession, base: str) -> DataFrame:
    """Which accident, incident and clearance rules accept each post, and its label."""
    rules = load_rules(spark, base)
    return once_per_id(city_posts(spark, base).select(
        "id", "city",
        R.batch_accident("text").alias("batch_accident"),
        R.live_accident("text").alias("live_accident"),
        R.live_incident("text").alias("live_incident"),
        R.clearance("text").alias("clearance"),
        label_expr(rules, "text").alias("label")))


def location_label_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Posts per city, canonical location and label."""
    rules = load_rules(spark, base)
    aliases = load_aliases(spark, base)
    p = once_per_id(city_posts(spark, base).select(
        "id", "city", "location", label_expr(rules, "text").alias("label")))
    p = p.select("city", canonical_expr(aliases, "city", "location").alias("location"), "label")
    return p.groupBy("city", "location", "label").agg(F.count(F.lit(1)).alias("n"))


def rule_label_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Agreement of the phrase rules with human labels, per human label."""
    rules = load_rules(spark, base)
    human = human_labels(spark, base, rules)
    p = once_per_id(city_posts(spark, base).select(
        "id", label_expr(rules, "text").alias("rule_label")))
    joined = human.join(p, human["message_id"] == p["id"])
    return (joined.groupBy("human_label")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("rule_label") == F.col("human_label"), 1)).alias("agree"))
            .withColumn("accuracy", F.col("agree") / F.col("n")))
