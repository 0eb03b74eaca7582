"""Resharding documents with the fewest bytes moved.

Given the bytes that each old shard holds and the capacity of each new one, a
minimum-cost flow says how many bytes go from where to where. Documents then
follow the flow: each old shard is laid out as one long run of bytes, of which
consecutive stretches stay or leave. Shards that neither give nor take keep their
files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgap.llm.common import hash_block, running_total, shuffled_key
from vocabgap.operators.staging import block_bits, written


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one, moving as few as possible.

    A minimum-cost flow by successive shortest paths: a byte that stays in shard i
    costs nothing, any other costs one, and a path may send earlier bytes elsewhere.
    ``capacities`` must add up to at least the sizes. Work grows with the number of
    shards, not with the data.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new shards are too small for the data")
    supply, room = list(sizes), list(capacities)
    flow: dict[tuple[int, int], int] = {}
    while any(supply):
        path = _shortest_path(supply, room, flow)
        start, end = path[0][0], path[-1][1]
        # Every second step takes back bytes that an earlier path has sent.
        sent = min(supply[start], room[end], *[flow[edge] for edge in path[1::2]])
        for step, edge in enumerate(path):
            flow[edge] = flow.get(edge, 0) + (-sent if step % 2 else sent)
            if not flow[edge]:
                del flow[edge]
        supply[start] -= sent
        room[end] -= sent
    return flow


def _shortest_path(supply: list[int], room: list[int], flow: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """The cheapest way for a byte from a shard with supply to one with room, as (old, new) edges, every second one backwards."""
    old_cost = [0 if left else math.inf for left in supply]
    new_cost = [math.inf] * len(room)
    into_old: dict[int, tuple[int, int]] = {}
    into_new: dict[int, tuple[int, int]] = {}
    reached = {i for i, left in enumerate(supply) if left}
    while reached:
        changed = set()
        for i in sorted(reached):
            for j in range(len(room)):
                if old_cost[i] + (i != j) < new_cost[j]:
                    new_cost[j], into_new[j] = old_cost[i] + (i != j), (i, j)
                    changed.add(j)
        reached = set()
        for i, j in flow:
            if j in changed and new_cost[j] - (i != j) < old_cost[i]:
                old_cost[i], into_old[i] = new_cost[j] - (i != j), (i, j)
                reached.add(i)
    path = [into_new[min((j for j, free in enumerate(room) if free), key=new_cost.__getitem__)]]
    while path[-1][0] in into_old:
        back = into_old[path[-1][0]]
        path += [back, into_new[back[1]]]
    return path[::-1]


def _follow(rows: DataFrame, shards: int, bits: int) -> DataFrame:
    """Moves rows (``doc_id``, ``size``, ``shard``, ...) between shards so that all come near the mean size."""
    held = {r["shard"]: r["bytes"] for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    count = max(shards, 1 + max(held, default=0))
    sizes = [held.get(i, 0) for i in range(count)]
    whole, extra = divmod(sum(sizes), shards)
    flow = cheapest_transfers(sizes, [whole + (j < extra) for j in range(shards)])
    plan = []
    for i in range(count):
        end, stretches = 0, []
        for j in sorted((j for a, j in flow if a == i), key=lambda j: (j != i, j)):
            end += flow[i, j]
            stretches.append((end, j))
        plan.append((i, stretches))
    spark = rows.sparkSession
    transfers = spark.createDataFrame(plan, "_from int, _stretches array<struct<upto: long, to: int>>")
    # Large documents come first in a shard's run and stay; the ones that leave are
    # its smallest, so a stretch ends within a small document of where it should.
    magnitude = F.floor(F.log2(F.col("size").cast("double"))).cast("long")
    laid = rows.withColumn("_key", shuffled_key("doc_id", seed=1)).withColumn(
        "_block", hash_block(F.col("_key"), bits) - F.shiftleft(magnitude, bits + 1)
    )
    laid = running_total(laid, ["shard"], "_block", ["_key", "doc_id"], "size", "_before")
    middle = F.col("_before") + F.col("size") / 2
    target = F.element_at(F.filter("_stretches", lambda s: s["upto"] > middle), 1)["to"]
    return (
        laid.join(F.broadcast(transfers), F.col("shard") == F.col("_from"))
        .withColumn("shard", target)
        .select(*rows.columns)
    )


def reshard(docs: DataFrame, old_shard: str, shards: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """The new shard of every document, such that shards hold nearly equal bytes and few bytes move.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``old_shard`` (int from 0).
    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, null: none, plus one for the
    row's line end), ``text_crc32`` (null text: that of the empty text), ``old_shard``,
    ``shard``, ``slot`` (place in the shard, gapless from 0) and the columns in ``keep``. Documents are not cut.
    The first pass moves the bulk, the second evens out what whole documents left
    over, using small ones. An empty table gives no rows. The plans sent to all
    tasks have one row per shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.col(old_shard).cast("int").alias("old_shard"), *keep,
    ).withColumn("shard", F.col("old_shard"))
    rows = written(sized, "shard-sizes")
    bits = block_bits(rows.count())
    for _ in range(2):
        rows = written(_follow(rows, shards, bits), "shard-moves")
    placed = rows.withColumn("_one", F.lit(1).cast("long")).withColumn("_key", shuffled_key("doc_id", seed=2))
    placed = placed.withColumn("_block", hash_block(F.col("_key"), bits))
    return running_total(placed, ["shard"], "_block", ["_key", "doc_id", "size"], "_one", "slot").select(
        "doc_id", "size", "text_crc32", "old_shard", "shard", "slot", *keep
    )


def rewrite_shards(docs: DataFrame, placement: DataFrame, path: str, key: str = "doc_id") -> list[int]:
    """Writes the shards that ``placement`` changed to new folders ``shard=N`` under ``path``; returns their numbers.

    Shards that gave and took nothing are not read or written. A shard left
    without documents is listed but has no folder. ``path`` must not exist. ``key`` names
    a column of both tables that tells rows apart.
    """
    moved = placement.where("shard != old_shard")
    pairs = moved.select(F.explode(F.array("shard", "old_shard")).alias("shard")).distinct()
    changed = sorted(r["shard"] for r in pairs.collect())
    new_home = placement.where(F.col("shard").isin(changed)).select(F.col(key).alias("_key"), "shard", "slot")
    # Columns travel as one, so that none can clash with those of the placement.
    rows = docs.select(F.col(key).alias("_key"), F.struct(*[c for c in docs.columns if c != "shard"]).alias("row"))
    (
        rows.join(new_home, "_key")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .select("row.*", "shard")
        .write.partitionBy("shard").option("compression", "zstd").parquet(path)
    )
    return changed
