"""Shards of nearly equal size by way of a fixed set of virtual slots.

Records are hashed into thousands of slots, which never change. A small map
says which shard holds each slot; rebalancing and growing edit that map, so
only whole slots move. Every edit is stored as a new version.

All work is done by Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsentry.llm.storage import read_table, stored
from gridsentry.session import scratch_folder

SLOTS = 8192
RECORD_BYTES = 16  # counted for each record beside its text


def in_slots(docs: DataFrame, id_col: str, text_col: str, slots: int = SLOTS) -> DataFrame:
    """Id, ``size``, ``text_crc32`` and ``virtual_slot`` per row; a null text has no bytes."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(
        F.col(id_col),
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of each slot in use."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def balanced_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """``virtual_slot``, ``bytes``, ``rows`` and ``shard``: the map for ``shards`` shards.

    With a ``current`` map each shard keeps slots up to an equal share of all
    bytes and gives up the rest. Free slots go, largest first, to the shard
    with the fewest bytes. The fold over the slots is as long as their fixed
    number, whatever the data.
    """
    if current is None:
        placed = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        share = sizes.agg((F.sum("bytes") / shards).alias("share"))
        kept = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left").join(F.broadcast(share))
        upto = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
        fits = (F.sum("bytes").over(upto) <= F.col("share")) & (F.col("shard") < shards)
        placed = kept.withColumn("shard", F.when(fits, F.col("shard"))).drop("share")
    every = F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "rows", "shard")), asc=False)
    slots = placed.agg(every.alias("slots")).withColumn("free", F.filter("slots", lambda s: s["shard"].isNull()))
    slots = slots.withColumn("held", F.filter("slots", lambda s: s["shard"].isNotNull()))
    load = lambda k: F.aggregate(F.filter("held", lambda s: s["shard"] == k), F.lit(0).cast("long"), lambda a, s: a + s["bytes"])
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.struct(load(k).alias("bytes"), k.alias("shard")))

    def place(state, slot):
        def into(least):
            after = F.struct((least["bytes"] + slot["bytes"]).alias("bytes"), least["shard"].alias("shard"))
            loads = F.transform(state["loads"], lambda s: F.when(s["shard"] == least["shard"], after).otherwise(s))
            return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(least["shard"])).alias("shards"))

        return F.transform(F.array(F.array_min(state["loads"])), into)[0]

    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("shards"))
    dealt = slots.withColumn("dealt", F.aggregate("free", start, place, lambda state: state["shards"]))
    moved = F.zip_with("free", "dealt", lambda s, shard: s.withField("shard", shard))
    return dealt.select(F.explode(F.concat("held", moved)).alias("slot")).select("slot.virtual_slot", "slot.bytes", "slot.rows", "slot.shard")


def save_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store a version of the map and read it back; a version that exists is never overwritten."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return load_map(slot_map.sparkSession, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version={version}")


def placed_records(records: DataFrame, slot_map: DataFrame, id_col: str) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the row's gapless place in its shard.

    Rows are numbered within their virtual slot and moved by the rows of the
    shard's slots before it, so no task ever orders a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    start = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size")
    numbered = records.withColumn("at", F.row_number().over(within) - 1)
    # The map has one row per virtual slot, a fixed number.
    return numbered.join(F.broadcast(start), "virtual_slot").withColumn("slot", F.col("start") + F.col("at")).drop("start", "at")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 40 and its place there."""
    return shard_documents(read_table(spark, data_dir, "documents"), 40)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Documents dealt to shards of nearly equal bytes (the law ``bytes``).

    A slot is the smallest unit that moves, so a document larger than a fair
    share fills its shard alone. Repeated rows and null ids get a place each.
    An empty table gives no rows.
    """
    records = stored(in_slots(docs, "doc_id", "text"), "slotted-records")
    slot_map = save_map(balanced_map(slot_sizes(records), shards), scratch_folder(docs.sparkSession, "slot-map"), 1)
    return placed_records(records, slot_map, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
