"""Live clearances: how long accidents last, which are still open, and which
clearance answers which report within three hours.

Posts can land weeks late or carry a date far ahead, so nothing here depends
on a watermark on their dates or on the order of landing.  The posts that matter are kept as short events in a table, one
folder per micro-batch, and every micro-batch works out again what its own
posts can change:

* durations and open accidents: the episodes of the roads it mentions;
* pairs: its reports with the clearances of the three hours after them, and
  its clearances with the reports of the three hours before.

A micro-batch that is run again after a failure rewrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import rules as R
from roadpulse.functions.roads import pairing_road
from roadpulse.operators import episodes as E
from roadpulse.plans.clearance_reports import episode_events
from roadpulse.streaming import sinks as S
from roadpulse.streaming.live import LiveRun, run_all
from roadpulse.streaming.once import SeenPosts

EVENT_SCHEMA = ("id string, city string, location string, ts timestamp, road string, "
                "is_clearance boolean, is_accident boolean, batch int")
EPISODE_SCHEMA = ("city string, location string, road string, episode bigint, opened timestamp, "
                  "last_seen timestamp, n_accidents bigint, cleared timestamp, clearance_id string, batch int")

PAIR_SECONDS = 3 * 3600
PAIR_POST_SCHEMA = "id string, city string, location string, ts timestamp, road string, text string"
PAIR_SCHEMA = ("city string, location string, road string, report_id string, "
               "clearance_id string, report_ts timestamp, cleared_ts timestamp")


# ---------------------------------------------------------------- episodes

def start_episodes(run: LiveRun, name: str = "live_clearance_durations") -> StreamingQuery:
    """Keep the clearance episodes of every road current."""
    events = episode_events(run.posts(dedupe=False)).dropDuplicates(["id"])
    seen_path = f"{run.work}/{name}/events"

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{seen_path}/{S.BATCH_COL}={batch_id}")
        seen = S.read_snapshot(df.sparkSession, seen_path, EVENT_SCHEMA)
        touched = seen.where(F.col(S.BATCH_COL) == batch_id).select(*E.EPISODE_KEY).distinct()
        found = E.episodes(seen.join(touched, E.EPISODE_KEY, "left_semi"))
        found.write.mode("overwrite").parquet(f"{run.output(name)}/{S.BATCH_COL}={batch_id}")

    return run.start(events, name, "append", foreach=write)


def read_episodes(run: LiveRun, name: str = "live_clearance_durations") -> DataFrame:
    """Each road's episodes as its newest micro-batch left them."""
    return S.read_latest_groups(run.spark, run.output(name), E.EPISODE_KEY, EPISODE_SCHEMA)


def live_clearance_durations(spark: SparkSession, base: str) -> DataFrame:
    """Time from an accident's first live report to its clearance."""
    run = LiveRun(spark, base)
    run_all([start_episodes(run)])
    return E.durations(read_episodes(run))


def live_open_accidents(spark: SparkSession, base: str) -> DataFrame:
    """Accidents reported live and not yet cleared, per city, location and road."""
    run = LiveRun(spark, base)
    run_all([start_episodes(run, "live_open_accidents")])
    return E.open_episodes(read_episodes(run, "live_open_accidents"))


# ---------------------------------------------------------------- pairs within three hours

def _pairs(reports: DataFrame, clearances: DataFrame) -> DataFrame:
    """Reports with the clearances of their place in the three hours after
    them.  Joining on time slots of that length keeps a busy place spread."""
    slot = F.floor(F.unix_seconds("ts") / PAIR_SECONDS)
    r = reports.select("city", "location", F.col("id").alias("report_id"), F.col("text").alias("report_text"),
                       F.col("ts").alias("report_ts"), F.explode(F.array(slot, slot + 1)).alias("slot"))
    c = clearances.select("city", "location", "road", F.col("id").alias("clearance_id"),
                          F.col("ts").alias("cleared_ts"), slot.alias("slot"))
    wait = F.unix_seconds("cleared_ts") - F.unix_seconds("report_ts")
    return (r.join(c, ["city", "location", "slot"])
            .where(wait.between(0, PAIR_SECONDS) & F.col("report_text").contains(F.col("road")))
            .select("city", "location", "road", "report_id", "clearance_id", "report_ts", "cleared_ts"))


def start_clearance_pairs_bounded(run: LiveRun, name: str = "live_clearance_pairs_bounded") -> StreamingQuery:
    """Pairs whose clearance comes within three hours after the report, each once.

    The stream forgets a post's id ``run.forget_seconds`` after its arrival;
    late and repeated posts are checked against the stored posts of their date.
    """
    is_clear = R.clearance("text")
    posts = run.posts(F.col("location").isNotNull() & F.col("ts").isNotNull() & F.col("text").isNotNull(),
                      ["city", "location", "ts", F.when(is_clear, pairing_road("text")).alias("road"),
                       F.when(~is_clear, F.col("text")).alias("text")], dedupe=False)
    seen = SeenPosts(f"{run.work}/{name}/posts", PAIR_POST_SCHEMA, run.forget_seconds)

    def write(df: DataFrame, batch_id: int) -> None:
        new = seen.add(df, batch_id)
        # Only the days that new posts can reach are read again.
        days = new.select(F.explode(F.array(F.date_sub("date", 1), "date", F.date_add("date", 1))).alias("date")).distinct()
        old = seen.read(df.sparkSession).where(F.col(S.BATCH_COL) < batch_id).join(days, "date", "left_semi")
        reports, clearances = F.col("text").isNotNull(), F.col("road").isNotNull()
        found = (_pairs(new.where(reports), new.where(clearances))
                 .unionByName(_pairs(new.where(reports), old.where(clearances)))
                 .unionByName(_pairs(old.where(reports), new.where(clearances))))
        found.write.mode("overwrite").parquet(f"{run.output(name)}/{S.BATCH_COL}={batch_id}")

    return run.start(seen.arrivals(posts), name, "append", foreach=write)


def read_clearance_pairs_bounded(run: LiveRun, name: str = "live_clearance_pairs_bounded") -> DataFrame:
    return S.read_snapshot(run.spark, run.output(name), PAIR_SCHEMA).drop(S.BATCH_COL)


def live_clearance_pairs_bounded(spark: SparkSession, base: str) -> DataFrame:
    """Live pairs with the clearance within three hours after the report."""
    run = LiveRun(spark, base)
    run_all([start_clearance_pairs_bounded(run)])
    return read_clearance_pairs_bounded(run)
