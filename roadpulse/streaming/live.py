"""Live traffic jobs.

Every job reads newly landed feed files as a stream, parses each line with the
declared envelope schema, routes posts to cities by author and keeps each
post id once (streaming de-duplication), then:

* small totals and leaderboards aggregate in complete mode and refresh a
  snapshot table after every micro-batch (state: one row per group);
* counts per headline or location write only the rows that changed;
* report/clearance pairs join two branches of the stream in append mode
  (``streaming.clearances`` has the pairs within three hours and the
  durations);
* business-day counts sum posts per city and local day.

``LiveRun`` holds where a run reads from and where it keeps output and
checkpoints; ``start_*`` functions start one query each, and the job
functions run them until the available files are consumed (``availableNow``)
and return the resulting table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import rules as R
from roadpulse.functions.classify import incident_labels, label_expr, load_rules
from roadpulse.functions.roads import pairing_road
from roadpulse.functions.timefmt import DAY, date_of_epoch
from roadpulse.operators.ranking import competition_rank, top_k, zero_filled
from roadpulse.session import new_work_dir
from roadpulse.sources import feed as FD
from roadpulse.sources.accounts import cities, city_accounts
from roadpulse.sources.json_files import stream_json_feed
from roadpulse.streaming import sinks as S
from roadpulse.streaming.once import SeenPosts

# How often a run looks for failed queries and for its time limit.
POLL_SECONDS = 0.5


@dataclass
class LiveRun:
    """Where one run of the live jobs reads from and writes to.

    ``base`` holds the dimension tables (accounts, incident_rules).  The feed
    defaults to the dataset's own ``feed_lines`` table; ``source``/``glob``
    point at a folder where the collector lands files.  ``work`` is the
    shared folder for outputs and checkpoints - re-using it resumes the
    queries from their checkpoints.
    """
    spark: SparkSession
    base: str
    source: str | None = None
    glob: str | None = None
    work: str | None = None
    max_files_per_trigger: int | None = None
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    # How long the jobs that store their posts also remember ids in the stream.
    forget_seconds: int = DAY
    # "parquet" for landed feed_lines files, "json" for raw JSON-lines files.
    source_format: str = "parquet"

    def __post_init__(self):
        if self.source is None:
            self.source, self.glob = self.base, "feed_lines.parquet"
        if self.glob is None:
            self.glob = "*.parquet"
        if self.work is None:
            self.work = new_work_dir(self.spark, "live")

    def lines(self) -> DataFrame:
        if self.source_format == "json":
            return stream_json_feed(self.spark, self.source, self.max_files_per_trigger)
        return FD.feed_stream(self.spark, self.source, self.glob, self.max_files_per_trigger)

    def output(self, name: str) -> str:
        return f"{self.work}/{name}/output"

    def checkpoint(self, name: str) -> str:
        return f"{self.work}/{name}/checkpoint"

    def posts(self, keep: Column | None = None, columns: list | None = None, dedupe: bool = True) -> DataFrame:
        """Live posts of city accounts; each id once when ``dedupe``.

        An id always carries the same content, so posts are filtered by
        ``keep`` and cut to ``columns`` before their ids are remembered.
        """
        d = FD.deliveries(self.lines())
        d = d.join(city_accounts(self.spark, self.base), "author_id")
        d = d if keep is None else d.where(keep)
        d = d if columns is None else d.select("id", *columns)
        return d.dropDuplicates(["id"]) if dedupe else d

    def start(self, df: DataFrame, name: str, mode: str, foreach=None,
              partition_by: list[str] | None = None) -> StreamingQuery:
        w = (df.writeStream.outputMode(mode)
             .option("checkpointLocation", self.checkpoint(name))
             .trigger(**self.trigger))
        if foreach is not None:
            return w.foreachBatch(foreach).start()
        if partition_by:
            w = w.partitionBy(*partition_by)
        return w.format("parquet").start(self.output(name))


def start_console(run: LiveRun, df: DataFrame, name: str, mode: str, rows: int = 20) -> StreamingQuery:
    """Print every micro-batch of ``df`` untruncated (for watching a stream)."""
    return (df.writeStream.outputMode(mode).format("console")
            .option("numRows", rows).option("truncate", False)
            .option("checkpointLocation", run.checkpoint(name)).trigger(**run.trigger).start())


def run_all(queries: list[StreamingQuery], seconds: float | None = None) -> None:
    """Wait until every query has ended, at most ``seconds``.

    When the time is up, or as soon as any query fails, all of them are
    stopped; a failure is raised.  Stopped queries resume from their
    checkpoints in the next run.
    """
    end = None if seconds is None else time.monotonic() + seconds
    try:
        while True:
            active = [q for q in queries if q.isActive]
            failed = next((q for q in queries if q.exception() is not None), None)
            if failed is not None:
                raise failed.exception()
            left = POLL_SECONDS if end is None else min(POLL_SECONDS, end - time.monotonic())
            if not active or left <= 0:
                return
            active[0].awaitTermination(left)
    finally:
        for q in queries:
            q.stop()


# ---------------------------------------------------------------- running totals

ACCIDENT_COUNT_SCHEMA = "city string, n bigint"
INCIDENT_COUNTS_SCHEMA = "city string, headline string, n bigint"
ACCIDENT_LOCATIONS_SCHEMA = "city string, location string, n bigint"
TOP_LOCATIONS_SCHEMA = "city string, rank int, location string, n bigint"
CITY_RANKING_SCHEMA = "city string, n bigint, rank int"
INCIDENT_TYPES_SCHEMA = "city string, label string, n bigint"
APPROX_LOCATIONS_SCHEMA = "city string, n_est double"
WINDOW_COUNTS_SCHEMA = "city string, window_start timestamp, window_end timestamp, n bigint"


def _accident_city_counts(run: LiveRun) -> DataFrame:
    return (run.posts(R.live_accident("text"), ["city"])
            .groupBy("city").agg(F.count(F.lit(1)).alias("n")))


def _accident_location_counts(run: LiveRun) -> DataFrame:
    return (run.posts(R.live_accident("text"), ["city", "location"])
            .groupBy("city", "location").agg(F.count(F.lit(1)).alias("n")))


def start_accident_count(run: LiveRun, name: str = "live_accident_count") -> StreamingQuery:
    grid = cities(run.spark, run.base)

    def finalize(df: DataFrame) -> DataFrame:
        return zero_filled(grid, df, ["city"]).select("city", "n")
    return run.start(_accident_city_counts(run), name, "complete",
                     foreach=S.snapshot_writer(run.output(name), finalize))


def start_city_ranking(run: LiveRun, name: str = "live_city_ranking") -> StreamingQuery:
    grid = cities(run.spark, run.base)

    def finalize(df: DataFrame) -> DataFrame:
        full = zero_filled(grid, df, ["city"])
        return competition_rank(full, [], "n").select("city", "n", F.col("rank").cast("int"))
    return run.start(_accident_city_counts(run), name, "complete",
                     foreach=S.snapshot_writer(run.output(name), finalize))


def start_incident_counts(run: LiveRun, name: str = "live_incident_counts") -> StreamingQuery:
    counts = (run.posts(R.live_incident("text"), ["city", R.headline("text").alias("headline")])
              .groupBy("city", "headline")
              .agg(F.count(F.lit(1)).alias("n")))
    return run.start(counts, name, "update", foreach=_incident_log(run, name).write)


def _incident_log(run: LiveRun, name: str) -> S.UpdateLog:
    return S.UpdateLog(run.output(name), ("city", "headline"), INCIDENT_COUNTS_SCHEMA)


def read_incident_counts(run: LiveRun, name: str = "live_incident_counts") -> DataFrame:
    return _incident_log(run, name).read(run.spark)


def start_accident_locations(run: LiveRun, name: str = "live_accident_locations") -> StreamingQuery:
    return run.start(_accident_location_counts(run), name, "update", foreach=_location_log(run, name).write)


def _location_log(run: LiveRun, name: str) -> S.UpdateLog:
    return S.UpdateLog(run.output(name), ("city", "location"), ACCIDENT_LOCATIONS_SCHEMA)


def read_accident_locations(run: LiveRun, name: str = "live_accident_locations") -> DataFrame:
    return _location_log(run, name).read(run.spark)


def start_top_locations(run: LiveRun, name: str = "live_top_locations", k: int = 5) -> StreamingQuery:
    def finalize(df: DataFrame) -> DataFrame:
        ranked = top_k(df, ["city"], [F.col("n").desc(), F.col("location").asc_nulls_first()], k)
        return ranked.select("city", F.col("rank").cast("int"), "location", "n")
    return run.start(_accident_location_counts(run), name, "complete",
                     foreach=S.snapshot_writer(run.output(name), finalize))


def start_incident_types(run: LiveRun, name: str = "live_incident_types") -> StreamingQuery:
    rules = load_rules(run.spark, run.base)
    labelled = run.posts(columns=["city", label_expr(rules, "text").alias("label")], dedupe=False)
    counts = (labelled.where(F.col("label").isin(*incident_labels(rules))).dropDuplicates(["id"])
              .groupBy("city", "label").agg(F.count(F.lit(1)).alias("n")))
    return run.start(counts, name, "complete", foreach=S.snapshot_writer(run.output(name)))


def start_approx_distinct_locations(run: LiveRun, name: str = "live_approx_distinct_locations",
                                    rsd: float = 0.01) -> StreamingQuery:
    # A distinct count is unaffected by repeated deliveries, so no
    # de-duplication state is needed: state is one HLL sketch per city.
    est = (run.posts(dedupe=False)
           .where(R.live_accident("text") & F.col("location").isNotNull())
           .groupBy("city")
           .agg(F.approx_count_distinct("location", rsd).cast("double").alias("n_est")))
    return run.start(est, name, "complete", foreach=S.snapshot_writer(run.output(name)))


def _window_counts(run: LiveRun, duration: str, slide: str | None) -> DataFrame:
    w = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    return (run.posts(R.live_accident("text") & F.col("ts").isNotNull(), ["city", "ts"])
            .groupBy("city", w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select("city", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n"))


def start_hourly_accidents(run: LiveRun, name: str = "live_hourly_accidents") -> StreamingQuery:
    # No watermark: late posts still count, and state is one row per window.
    return run.start(_window_counts(run, "1 hour", None), name, "complete",
                     foreach=S.snapshot_writer(run.output(name)))


def start_sliding_accident_rate(run: LiveRun, name: str = "live_sliding_accident_rate") -> StreamingQuery:
    return run.start(_window_counts(run, "1 hour", "15 minutes"), name, "complete",
                     foreach=S.snapshot_writer(run.output(name)))


# ---------------------------------------------------------------- business hours

BUSINESS_START = 8 * 3600
BUSINESS_END = 17 * 3600


BUSINESS_DAY_SCHEMA = "city string, local_date date, n bigint"
BUSINESS_POST_SCHEMA = "id string, city string, local_date date, ts timestamp"


def _business_day_log(run: LiveRun, name: str) -> S.UpdateLog:
    return S.UpdateLog(run.output(name), ("city", "local_date"), BUSINESS_DAY_SCHEMA)


def start_business_day_counts(run: LiveRun, name: str = "live_business_day_counts") -> StreamingQuery:
    """Counts per city and local day of accident posts made in business hours.

    The stream forgets a post's id ``run.forget_seconds`` after its arrival; a
    post that lands weeks late, or again, or carries a date far ahead is
    checked against the stored ids of its date (``streaming.once``).
    """
    local = F.unix_seconds(F.from_utc_timestamp("ts", F.col("time_zone")))
    second = F.pmod(local, F.lit(86400))
    keep = R.live_accident("text") & (second >= BUSINESS_START) & (second < BUSINESS_END)
    posts = run.posts(keep, ["city", date_of_epoch(local).alias("local_date"), "ts"], dedupe=False)
    seen = SeenPosts(f"{run.work}/{name}/posts", BUSINESS_POST_SCHEMA, run.forget_seconds)
    log = _business_day_log(run, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = seen.add(batch, batch_id).groupBy("city", "local_date").agg(F.count(F.lit(1)).alias("new"))
        before = log.before(batch.sparkSession, batch_id).select("city", "local_date", "n")
        totals = new.join(before, ["city", "local_date"], "left").select(
            "city", "local_date", (F.col("new") + F.coalesce("n", F.lit(0))).alias("n"))
        log.write(totals, batch_id)

    return run.start(seen.arrivals(posts), name, "append", foreach=write)


def read_business_day_counts(run: LiveRun, name: str = "live_business_day_counts") -> DataFrame:
    return _business_day_log(run, name).read(run.spark)


# ---------------------------------------------------------------- clearance pairs

PAIRS_SCHEMA = ("city string, location string, road string, report_id string, "
                "clearance_id string, accident_time string, cleared_time string")


def _pair_sides(posts: DataFrame):
    located = posts.where(F.col("location").isNotNull())
    is_clear = R.clearance("text")
    reports = located.where(~is_clear).select(
        F.col("city").alias("r_city"), F.col("location").alias("r_location"),
        F.col("id").alias("report_id"), F.col("text").alias("report_text"),
        F.col("created_at").alias("accident_time"))
    clears = located.where(is_clear).select(
        "city", "location", pairing_road("text").alias("road"),
        F.col("id").alias("clearance_id"), F.col("created_at").alias("cleared_time"))
    return reports, clears


def start_clearance_pairs(run: LiveRun, name: str = "live_clearance_pairs") -> StreamingQuery:
    """Every report with every clearance of its location whose road its text
    contains, in either time order; both sides are kept for the life of the
    stream, as the pairing is defined without a time bound."""
    reports, clears = _pair_sides(run.posts())
    cond = ((F.col("r_city") == F.col("city")) & (F.col("r_location") == F.col("location"))
            & F.col("report_text").contains(F.col("road")))
    pairs = reports.join(clears, cond).select(
        "city", "location", "road", "report_id", "clearance_id", "accident_time", "cleared_time")
    return run.start(pairs, name, "append")


def read_parquet_output(run: LiveRun, name: str, schema: str) -> DataFrame:
    return S.read_snapshot(run.spark, run.output(name), schema)


# ---------------------------------------------------------------- jobs

def _snapshot_job(starter, schema: str, name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        run = LiveRun(spark, base)
        run_all([starter(run)])
        return S.read_snapshot(spark, run.output(name), schema)
    job.__name__ = name
    return job


live_accident_count = _snapshot_job(start_accident_count, ACCIDENT_COUNT_SCHEMA, "live_accident_count")
live_accident_count.__doc__ = "Running count of live accident posts per city (every city gets a row)."
live_city_ranking = _snapshot_job(start_city_ranking, CITY_RANKING_SCHEMA, "live_city_ranking")
live_city_ranking.__doc__ = "Cities ranked by their running count of live accident posts."
live_top_locations = _snapshot_job(start_top_locations, TOP_LOCATIONS_SCHEMA, "live_top_locations")
live_top_locations.__doc__ = "Five locations with the most live accident posts per city."
live_incident_types = _snapshot_job(start_incident_types, INCIDENT_TYPES_SCHEMA, "live_incident_types")
live_incident_types.__doc__ = "Running count of live posts per city and phrase-rule incident type."
live_approx_distinct_locations = _snapshot_job(start_approx_distinct_locations, APPROX_LOCATIONS_SCHEMA,
                                               "live_approx_distinct_locations")
live_approx_distinct_locations.__doc__ = "Running HLL estimate of distinct accident locations per city."
live_hourly_accidents = _snapshot_job(start_hourly_accidents, WINDOW_COUNTS_SCHEMA, "live_hourly_accidents")
live_hourly_accidents.__doc__ = "Live accident posts per city in tumbling one-hour windows."
live_sliding_accident_rate = _snapshot_job(start_sliding_accident_rate, WINDOW_COUNTS_SCHEMA,
                                           "live_sliding_accident_rate")
live_sliding_accident_rate.__doc__ = "Live accident posts per city in one-hour windows sliding by 15 minutes."


def live_incident_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running count of live incident posts per city and headline."""
    run = LiveRun(spark, base)
    run_all([start_incident_counts(run)])
    return read_incident_counts(run)


def live_accident_locations(spark: SparkSession, base: str) -> DataFrame:
    """Running count of live accident posts per city and location."""
    run = LiveRun(spark, base)
    run_all([start_accident_locations(run)])
    return read_accident_locations(run)


def live_business_day_counts(spark: SparkSession, base: str) -> DataFrame:
    """Live accident posts per city and local day during local business hours."""
    run = LiveRun(spark, base)
    run_all([start_business_day_counts(run)])
    return read_business_day_counts(run)


def live_clearance_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every live report paired with each matching clearance of its location."""
    run = LiveRun(spark, base)
    run_all([start_clearance_pairs(run)])
    return read_parquet_output(run, "live_clearance_pairs", PAIRS_SCHEMA)


def live_traffic_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """The whole live job: accident count, incident counts, accident
    locations and clearance pairs on one feed, then one summary row per city."""
    run = LiveRun(spark, base)
    run_all([start_accident_count(run), start_incident_counts(run),
             start_accident_locations(run), start_clearance_pairs(run)])
    acc = S.read_snapshot(spark, run.output("live_accident_count"), ACCIDENT_COUNT_SCHEMA)
    inc = (read_incident_counts(run)
           .groupBy("city").agg(F.sum("n").cast("bigint").alias("incident_posts")))
    loc = (read_accident_locations(run)
           .groupBy("city").agg(F.count(F.lit(1)).alias("accident_locations")))
    pairs = (read_parquet_output(run, "live_clearance_pairs", PAIRS_SCHEMA)
             .groupBy("city").agg(F.count(F.lit(1)).alias("clearance_pairs")))
    out = acc.withColumnRenamed("n", "accident_posts")
    for part, col in [(inc, "incident_posts"), (loc, "accident_locations"), (pairs, "clearance_pairs")]:
        out = zero_filled(out, part, ["city"], col)
    return out.select("city", "accident_posts", "incident_posts", "accident_locations", "clearance_pairs")
