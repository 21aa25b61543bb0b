"""Documents packed into shards of near-equal size, copies kept together.

Documents with the same text are one group that no shard boundary divides.
Groups are packed best-fit-decreasing: taken by falling size, each enters the
shard whose remaining room fits it most tightly; a sorted list of rooms, halved
at every step like a balanced tree, finds that shard.

Packing needs only sizes, and only a bounded number of them: groups above
1/512 of a shard are packed one by one, all smaller ones travel in parcels of
about that size (a parcel is a range of text hashes, so copies stay together).
Counting, parcelling and numbering run on Spark.

A null text counts as empty.  An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadpulse.llm.tables import staged

PARCELS_PER_SHARD = 512
ROWS_PER_BLOCK = 50_000  # rows numbered by one task


def best_fit(sizes: dict, shards: int) -> dict:
    """Shard of each key.  Room per shard is its fair share of the total.

    What exceeds a fair share gets a shard alone, and the others share the
    rest.  What fits nowhere any more enters the emptiest shard.
    """
    queue = sorted(sizes, key=lambda k: (-sizes[k], str(k)))
    left, placed, free = sum(sizes.values()), {}, shards
    while queue and free > 1 and sizes[queue[0]] * free > left:
        free -= 1
        left -= sizes[queue[0]]
        placed[queue.pop(0)] = free
    room = [(-(-left // free), shard) for shard in range(free)]
    for key in queue:
        at = bisect_left(room, (sizes[key], -1))
        space, shard = room.pop(at if at < len(room) else -1)
        insort(room, (space - sizes[key], shard))
        placed[key] = shard
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard`` and ``slot`` of every document.

    Slots number a shard's documents from 0 without gaps.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "document-sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    parcels = PARCELS_PER_SHARD * shards
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("weight"))
    alone = F.col("weight") * parcels >= total
    keyed = groups.select(F.when(alone, F.col("text_hash")).alias("group_hash"),
                          F.when(~alone, F.pmod("text_hash", F.lit(parcels))).alias("parcel"), "weight")
    weights = {(r[0], r[1]): r[2] for r in keyed.groupBy("group_hash", "parcel").agg(F.sum("weight")).collect()}
    placed = best_fit(weights, shards)
    large = spark.createDataFrame([(g, s) for (g, _), s in placed.items() if g is not None], "text_hash long, own int")
    small = spark.createDataFrame([(p, s) for (_, p), s in placed.items() if p is not None], "parcel long, shared int")
    sharded = (rows.join(F.broadcast(large), "text_hash", "left")
               .withColumn("parcel", F.pmod("text_hash", F.lit(parcels)))
               .join(F.broadcast(small), "parcel", "left")
               .select("id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"),
                       F.pmod(F.xxhash64("id", "text_hash"), F.lit(count // ROWS_PER_BLOCK + 1)).alias("block")))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sharded.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "text_crc32"))
    return (sharded.withColumn("place", place).join(offsets, ["shard", "block"])
            .select("id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))


def shard_report(docs: DataFrame) -> DataFrame:
    """Eight shards of near-equal bytes."""
    return assign_shards(docs, 8).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
