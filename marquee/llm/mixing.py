"""Interleaving sources so that every stretch of the corpus keeps the target weights.

Text is cut into blocks of equal volume within each source.  A source's k-th block
may not run before its release time and must run by its deadline, both set by the
source's weight, and the earliest deadline goes first.  At any time a source is then
less than one block away from its share.  With whole-number weights the order repeats
after as many blocks as the weights sum to, so one short cycle places any number of
blocks.  When a source ends, the others go on in proportion to their weights.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import read_table, saved, sized_join

BLOCK_CHARS = 100_000
# Weights are rounded to so many parts in all, and at least so many for each source on average.
WEIGHT_PARTS = 1000
PARTS_PER_SOURCE = 10
# Default weights follow the sources' volumes to this power: small sources gain.
EVENNESS = 0.7
SHARDS = 1024

PLAN = "source string, first_block long, end_block long, first_slot long, cycle long, slots array<long>"


def cycle_slots(weights: dict) -> dict:
    """For each source, the slots of its blocks in one cycle; the weights are whole numbers."""
    cycle, slots = sum(weights.values()), {source: [] for source in weights}
    order = {source: i for i, source in enumerate(weights)}
    waiting = [(0, order[source], source) for source in weights]
    released: list[tuple] = []
    for now in range(cycle):
        while waiting and waiting[0][0] <= now:
            _, place, source = heapq.heappop(waiting)
            deadline = -(-(len(slots[source]) + 1) * cycle // weights[source])
            heapq.heappush(released, (deadline, place, source))
        _, place, source = heapq.heappop(released)
        slots[source].append(now)
        if len(slots[source]) < weights[source]:
            heapq.heappush(waiting, (len(slots[source]) * cycle // weights[source], place, source))
    return slots


def plan_slots(blocks: dict, weights: dict) -> list[tuple]:
    """Rows of ``PLAN``: which slots the blocks of each source take, until all have ended."""
    done, start, plan = dict.fromkeys(blocks, 0), 0, []
    while active := {s: weights[s] for s in blocks if done[s] < blocks[s]}:
        cycle, slots = sum(active.values()), cycle_slots(active)

        def slot_of(source, block, cycle=cycle, slots=slots):
            turns, place = divmod(block, len(slots[source]))
            return turns * cycle + slots[source][place]

        length = 1 + min(slot_of(s, blocks[s] - done[s] - 1) for s in active)
        turns, rest = divmod(length, cycle)
        for source, own in slots.items():
            taken = turns * len(own) + sum(slot < rest for slot in own)
            if taken:
                plan.append((source, done[source], done[source] + taken, start, cycle, own))
                done[source] += taken
        start += length
    return plan


def whole_weights(volumes: dict, targets: dict | None) -> dict:
    """Target weights as whole parts; a source without a target gets the smallest part."""
    wanted = targets or {source: volume**EVENNESS for source, volume in volumes.items()}
    total = sum(wanted.get(source, 0) for source in volumes) or 1
    parts = max(WEIGHT_PARTS, PARTS_PER_SOURCE * len(volumes))
    return {s: max(1, round(parts * wanted.get(s, 0) / total)) for s in volumes}


def mixed_order(docs: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """The place of every document in the mixed corpus: doc_id, source, block, slot, place.

    Reading by slot, then place, gives each source its share of text volume, as
    ``targets`` state it or, by default, a flattened share of what each source
    holds.  No document is dropped or repeated.  A document longer than a block uses
    up the slots of all blocks it covers.  Null sources count as one source, and a null
    text as an empty one, which still takes one character.  The sources are a coarse label:
    one number for each of them comes to the driver.
    """
    lengths = saved(
        docs.select(
            "doc_id",
            "source",
            (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("volume"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).alias("shard"),
        ),
        "lengths",
    )
    shards = lengths.groupBy("source", "shard").agg(F.sum("volume").alias("in_shard"))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = saved(
        shards.withColumn("offset", F.coalesce(F.sum("in_shard").over(earlier), F.lit(0))), "offsets"
    )
    volumes = {r[0]: r[1] for r in offsets.groupBy("source").agg(F.sum("in_shard")).collect()}
    blocks = {source: -(-volume // BLOCK_CHARS) for source, volume in volumes.items()}
    plan = docs.sparkSession.createDataFrame(plan_slots(blocks, whole_weights(volumes, targets)), PLAN)

    own = Window.partitionBy("source", "shard").orderBy("doc_id", "volume")
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    inside = lengths.withColumn("start", F.coalesce(F.sum("volume").over(earlier), F.lit(0)))
    keyed = inside.withColumn("key", F.struct("source", "shard")).drop("shard")
    offsets = offsets.select(F.struct("source", "shard").alias("key"), "offset")
    started = sized_join(keyed, offsets, "key").withColumn("start", F.col("start") + F.col("offset"))
    located = started.withColumn("block", F.floor(F.col("start") / BLOCK_CHARS)).alias("d")
    step = F.col("d.block") - F.col("p.first_block")
    width = F.size("p.slots")
    slot = (
        F.col("p.first_slot")
        + F.floor(step / width) * F.col("p.cycle")
        + F.element_at("p.slots", (step % width + 1).cast("int"))
    )
    return located.join(
        F.broadcast(plan.alias("p")),
        F.col("d.source").eqNullSafe(F.col("p.source"))
        & (F.col("d.block") >= F.col("p.first_block"))
        & (F.col("d.block") < F.col("p.end_block")),
    ).select(
        "d.doc_id", "d.source", "d.block", slot.alias("slot"), (F.col("d.start") % BLOCK_CHARS).alias("place")
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in the mixed corpus."""
    return mixed_order(read_table(spark, base_dir, "documents"))
