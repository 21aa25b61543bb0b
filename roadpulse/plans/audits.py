"""Audits of the archive: post validity, page consistency, place spellings,
annotation coverage, period membership and a reproducible review sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.aliases import canonical_expr, load_aliases, matched_order_expr
from roadpulse.functions.timefmt import fixed_local_epoch, parse_created_at
from roadpulse.operators.periods import STUDY_PERIODS
from roadpulse.sources.accounts import accounts
from roadpulse.sources.archive import city_posts, once_per_id, page_elements, pages


def canonical_locations(spark: SparkSession, base: str) -> DataFrame:
    """Each location spelling of a city with its canonical name and matching alias rule."""
    aliases = load_aliases(spark, base)
    p = once_per_id(city_posts(spark, base).select("id", "city", "location"))
    counts = (p.where(F.col("location").isNotNull())
              .groupBy("city", "location").agg(F.count(F.lit(1)).alias("n_posts")))
    return counts.select("city", "location",
                         canonical_expr(aliases, "city", "location").alias("canonical"),
                         matched_order_expr(aliases, "city", "location").cast("int").alias("rule_order"),
                         "n_posts")


def annotation_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of each city's posts with 0, 1, 2 or 3+ place annotations."""
    p = once_per_id(city_posts(spark, base).select("id", "city", "n_annotations"))
    bucket = (F.when(F.col("n_annotations") >= 3, F.lit("3+"))
              .otherwise(F.col("n_annotations").cast("string")))
    counts = p.groupBy("city", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("city").agg(F.sum("n").alias("total"))
    return (counts.join(totals, "city")
            .select("city", "bucket", "n", (F.col("n") / F.col("total")).alias("share")))


def message_periods(spark: SparkSession, base: str) -> DataFrame:
    """Each post's time, fixed-shift local time and study-period flags."""
    p = once_per_id(city_posts(spark, base).select("id", "city", "ts"))
    local_s = fixed_local_epoch("ts")
    flags = [p_.contains(local_s).alias(f"in_{p_.name}") for p_ in STUDY_PERIODS]
    return p.select("id", "city", "ts",
                    (F.col("ts") - F.expr("INTERVAL 5 HOURS")).alias("local_ts"), *flags)


SAMPLE_SALT = "roadpulse-audit-sample"
SAMPLE_BUCKETS = 10_000


def sampled_post_audit(spark: SparkSession, base: str, fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of city posts: a post is kept when a seeded hash
    of its id falls below ``fraction``, so reruns draw the same posts."""
    p = once_per_id(city_posts(spark, base).select("id", "city", "text"))
    bucket = F.pmod(F.xxhash64(F.lit(SAMPLE_SALT), F.col("id")), F.lit(SAMPLE_BUCKETS))
    return p.where(bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS)))).select("id", "city", "text")


def invalid_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every page element failing validation, with the first failing reason."""
    el = page_elements(pages(spark, base)).withColumn("ts", parse_created_at("created_at"))
    acc = accounts(spark, base).select("author_id", F.lit(True).alias("known"), "city_code")
    el = el.join(acc, "author_id", "left")
    reason = (F.when(F.col("id").isNull(), "null_id")
              .when(F.col("text").isNull(), "null_text")
              .when(F.col("ts").isNull(), "bad_time")
              .when(F.col("known").isNull(), "unknown_author")
              .when(F.col("city_code").isNull(), "no_city")
              .when(F.col("location").isNull(), "no_location"))
    return (el.select("page_id", F.col("position").cast("int"), "id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def archive_page_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per page: post count, whether paging metadata agrees with the posts,
    the earlier page it duplicates and how many of its posts overlap pages
    with a different content."""
    pg = pages(spark, base).select(
        "page_id", "meta",
        F.transform(F.coalesce(F.col("data"), F.array()), lambda m: m["id"]).alias("ids"))
    num = lambda c: c.try_cast("decimal(20,0)")
    pg = pg.withColumn("n_posts", F.size("ids").cast("int"))
    nums = F.transform("ids", lambda x: num(x))
    meta_ok = ((F.col("meta.result_count") == F.col("n_posts"))
               & ((F.col("n_posts") == 0)
                  | ((num(F.col("meta.newest_id")) == F.array_max(nums))
                     & (num(F.col("meta.oldest_id")) == F.array_min(nums)))))
    pg = pg.withColumn("meta_ok", F.coalesce(meta_ok, F.lit(False)))

    firsts = (pg.where(F.col("n_posts") > 0).groupBy("ids")
              .agg(F.min("page_id").alias("first_page")))
    pg = pg.join(firsts, "ids", "left").withColumn(
        "duplicate_of", F.when(F.col("first_page") < F.col("page_id"), F.col("first_page")))

    members = (pg.select("page_id", "ids", F.explode(F.array_distinct("ids")).alias("id"))
               .where(F.col("id").isNotNull()))
    lists_per_id = members.groupBy("id").agg(F.countDistinct("ids").alias("n_lists"))
    overlap = (members.join(lists_per_id.where(F.col("n_lists") > 1), "id")
               .groupBy("page_id").agg(F.count(F.lit(1)).alias("overlap_posts")))
    return (pg.join(overlap, "page_id", "left")
            .select("page_id", "n_posts", "meta_ok", "duplicate_of",
                    F.coalesce(F.col("overlap_posts"), F.lit(0)).cast("int").alias("overlap_posts")))
