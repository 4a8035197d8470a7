"""Deals documents out to a fixed number of shards with nearly equal bytes.

Equal texts always share a shard. They are summed by a hash of the text into a bounded
number of atomic groups, so the plan is made from one short list of sizes, whatever the
corpus size. The groups are put in an order, the smallest capacity with which the order
can be cut into the shards is found by binary search, and the order is cut there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartledger.session import materialize

GROUPS = 1 << 16  # atomic groups, or GROUPS_PER_SHARD for each shard if that is more
GROUPS_PER_SHARD = 1024


def _smallest_capacity(ends: list[int], shards: int, largest: int) -> int:
    """The smallest capacity that ``shards`` contiguous runs need; ``ends`` are running sums."""
    def feasible(capacity: int) -> bool:
        start = 0
        for _ in range(shards):
            place = bisect_right(ends, start + capacity)
            if place == len(ends):
                return True
            start = ends[place - 1]
        return False

    low, high = max(largest, -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return low


def _in_order(sizes: dict[int, int], shards: int) -> list[int]:
    """Groups in an order whose likely cuts lie between small ones.

    The groups are dealt out by falling size, to and fro, so that all hands weigh nearly
    the same; each hand is laid down small, large, small.
    """
    falling = sorted(sizes, key=lambda group: (-sizes[group], group))
    rounds = [falling[i:i + shards] for i in range(0, len(falling), shards)]
    hands = [[] for _ in range(shards)]
    for number, dealt in enumerate(rounds):
        for hand, group in zip(hands if number % 2 == 0 else hands[::-1], dealt):
            hand.append(group)
    return [group for hand in hands for group in hand[1::2][::-1] + hand[::2]]


def plan_shards(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each group of the given positive size.

    A group as large as an even share gets a shard of its own; the others fill the rest.
    Within the smallest capacity, cuts lie as near to even shares as they can.
    """
    rest, placed, total = dict(sizes), {}, sum(sizes.values())
    for group in sorted(sizes, key=lambda group: (-sizes[group], group)):
        left = shards - len(placed)
        if left == 1 or sizes[group] * left < total:
            break
        placed[group] = len(placed)
        total -= rest.pop(group)
    if not rest:
        return placed
    first, left = len(placed), shards - len(placed)
    order = _in_order(rest, left)
    ends = list(accumulate(rest[group] for group in order))
    capacity = _smallest_capacity(ends, left, max(rest.values()))
    # Going back from the end, the earliest cut before which the others may not lie.
    earliest = [len(ends)]
    for _ in range(left - 1):
        end = ends[earliest[-1] - 1] if earliest[-1] else 0
        # The run that ends here starts after the first end at least end - capacity.
        earliest.append(0 if end <= capacity else bisect_left(ends, end - capacity) + 1)
    start = 0
    for shard in range(left):
        before = ends[start - 1] if start else 0
        even = before + (total - before) / (left - shard)
        cut = bisect_left(ends, even)
        if cut < len(ends) and ends[cut] - even < even - (ends[cut - 1] if cut else 0):
            cut += 1
        cut = min(max(cut, earliest[left - 1 - shard]), bisect_right(ends, before + capacity))
        placed.update(dict.fromkeys(order[start:cut], first + shard))
        start = cut
    return placed


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Give each document (doc_id, text) a shard and a place in it.

    Returns one row per document: doc_id, size (bytes of the text in UTF-8 plus one),
    text_crc32, shard (from 0) and slot (from 0 without gaps in each shard). A NULL text
    equals an empty one. Repeated rows and NULL ids each get a place of their own. Shards
    can stay empty if there are fewer different texts than shards.
    """
    if shards < 1:
        raise ValueError("documents need at least one shard")
    groups = max(GROUPS, GROUPS_PER_SHARD * shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    # The rows are stored once, so that each keeps its part when a lost executor's work is redone.
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"),
        F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group"),
        F.spark_partition_id().alias("part")), "shards")
    sizes = {r["group"]: r["size"] for r in rows.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    plan = docs.sparkSession.createDataFrame(list(plan_shards(sizes, shards).items()), "group int, shard int")
    placed = rows.join(F.broadcast(plan), "group")
    # Slots are counted within each part of the input, behind those of the parts before it.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(inside)).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot")))
