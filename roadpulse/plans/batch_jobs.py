"""The two whole batch jobs, each one pass over the archive.

``accident_reports_batch`` builds the distinct-accident table once, cuts its
lineage with a reliable checkpoint, tags each accident with the study periods
containing it and derives every ranking and total from that one table.
``incident_reports_batch`` labels each post once, tags it with its periods
and counts all period x city x label cells in a single aggregation.
Both return one long table with a ``report`` and ``period`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.classify import NON_INCIDENT_LABELS, label_expr, load_rules
from roadpulse.functions.timefmt import fixed_local_epoch
from roadpulse.operators.periods import (INCIDENT_RUSH_DIVISOR, STUDY_PERIODS, fixed_utc_band,
                                         period_array, study_period)
from roadpulse.operators.ranking import top_k, zero_filled
from roadpulse.plans.common import asc_nulls_first, canonical_accidents
from roadpulse.plans.incident_reports import FIXED_RUSH_BAND
from roadpulse.session import work_root
from roadpulse.sources.accounts import cities
from roadpulse.sources.archive import city_posts, once_per_id

ACCIDENT_REPORT_COLUMNS = ["report", "period", "city", "rank", "location", "road", "n", "avg"]
INCIDENT_REPORT_COLUMNS = ["report", "city", "label", "n", "avg"]


def _divisor_map(pairs) -> F.Column:
    return F.create_map(*[x for name, d in pairs for x in (F.lit(name), F.lit(float(d)))])


def accident_reports_batch(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Top locations, top roads and totals for the four study periods."""
    work_root(spark)
    acc = canonical_accidents(spark, base).checkpoint()
    tagged = acc.select("city", "location", "road",
                        F.explode(period_array(F.col("local_s"), STUDY_PERIODS)).alias("period"))
    typed = lambda c, t: F.lit(None).cast(t).alias(c)

    loc = tagged.groupBy("period", "city", "location").agg(F.count(F.lit(1)).alias("n"))
    loc = top_k(loc, ["period", "city"], [F.col("n").desc(), asc_nulls_first("location")], k)
    loc = loc.select(F.lit("top_locations").alias("report"), "period", "city",
                     F.col("rank").cast("int"), "location", typed("road", "string"), "n",
                     typed("avg", "double"))

    road = (tagged.where(F.col("road").isNotNull())
            .groupBy("period", "city", "location", "road").agg(F.count(F.lit(1)).alias("n")))
    road = top_k(road, ["period", "city"], [F.col("n").desc(), asc_nulls_first("location"),
                                            asc_nulls_first("road")], k)
    road = road.select(F.lit("top_roads").alias("report"), "period", "city",
                       F.col("rank").cast("int"), "location", "road", "n", typed("avg", "double"))

    counts = tagged.groupBy("period", "city").agg(F.count(F.lit(1)).alias("n"))
    grid = cities(spark, base).select(
        "city", F.explode(F.array(*[F.lit(p.name) for p in STUDY_PERIODS])).alias("period"))
    totals = zero_filled(grid, counts, ["period", "city"])
    divisors = _divisor_map([(p.name, p.divisor) for p in STUDY_PERIODS])
    totals = totals.select(F.lit("accident_totals").alias("report"), "period", "city",
                           typed("rank", "int"), typed("location", "string"), typed("road", "string"),
                           "n", (F.col("n") / divisors[F.col("period")]).alias("avg"))
    return loc.unionByName(road).unionByName(totals).select(*ACCIDENT_REPORT_COLUMNS)


def incident_reports_batch(spark: SparkSession, base: str) -> DataFrame:
    """Non-accident incident counts per city for the week, weekdays, weekend,
    the fixed UTC rush band and local rush hours, with averages."""
    rules = load_rules(spark, base)
    posts = (city_posts(spark, base).select("id", "city", "ts", "text")
             .withColumn("local_s", fixed_local_epoch("ts")))
    names = F.array(
        F.when(study_period("week").contains(F.col("local_s")), F.lit("incident_types_week")),
        F.when(study_period("weekday").contains(F.col("local_s")), F.lit("incident_types_weekday")),
        F.when(study_period("weekend").contains(F.col("local_s")), F.lit("incident_types_weekend")),
        F.when(study_period("weekday").contains(F.col("local_s"))
               & fixed_utc_band(F.unix_seconds("ts"), *FIXED_RUSH_BAND), F.lit("incident_types_rush")),
        F.when(study_period("rush").contains(F.col("local_s")), F.lit("incident_types_rush_local")))
    tagged = posts.withColumn("reports", F.filter(names, lambda x: x.isNotNull()))
    tagged = tagged.where(F.size("reports") > 0).withColumn("label", label_expr(rules, "text"))
    # Labels are computed before the de-duplicating shuffle, which then moves
    # (id, city, label, reports) rather than the post text.
    kept = once_per_id(tagged.where(~F.col("label").isin(*NON_INCIDENT_LABELS))
                       .select("id", "city", "label", "reports"))
    counts = (kept.select("city", "label", F.explode("reports").alias("report"))
              .groupBy("report", "city", "label").agg(F.count(F.lit(1)).alias("n")))
    divisors = _divisor_map([("incident_types_week", 7), ("incident_types_weekday", 5),
                             ("incident_types_weekend", 2),
                             ("incident_types_rush", INCIDENT_RUSH_DIVISOR),
                             ("incident_types_rush_local", INCIDENT_RUSH_DIVISOR)])
    return counts.withColumn("avg", F.col("n") / divisors[F.col("report")]).select(*INCIDENT_REPORT_COLUMNS)
