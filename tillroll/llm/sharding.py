"""Cut a corpus into shards of equal bytes that each cover a compact region of metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import bucket_of, with_slots

#: A place is a 62-bit number: 20 bits of the scaled metadata value, then 42 bits that order ties.
VALUE_BITS, TIE_BITS = 20, 42
#: Bits of the place that one pass over the data narrows a cut by.
PASS_BITS = 12


@dataclass
class Node:
    """A region of the tree: a leaf is one shard, any other node is cut in two."""

    leaves: int
    first_shard: int
    name: int
    dimension: str = ""
    cut: int = 0
    below: Node | None = None
    above: Node | None = None

    def pick(self, value: str) -> Column:
        """The value ("name" or "first_shard") of the leaf that a row falls in."""
        if self.below is None or self.above is None:
            return F.lit(getattr(self, value))
        return F.when(F.col(self.dimension) < self.cut, self.below.pick(value)).otherwise(self.above.pick(value))


def _find_cuts(points: DataFrame, root: Node, nodes: list[Node], weights: dict[int, int], slack: float) -> None:
    """Set each node's cut where its lower leaves' share of the bytes lies below.

    Each pass sums bytes over equal ranges of places and goes on in the range that holds the
    share, until a range weighs less than ``slack`` or is one place."""
    place = {n.name: [0, VALUE_BITS + TIE_BITS, weights[n.name] * (n.leaves // 2) / n.leaves] for n in nodes}
    dimensions = sorted({n.dimension for n in nodes})
    of_node = {n.name: dimensions.index(n.dimension) for n in nodes}
    while place:
        def given(values: dict[int, int]) -> Column:
            """A number that each open node has, null in the others."""
            return F.get(F.lit([values.get(i, -1) for i in range(max(place) + 1)]), F.col("node"))

        low, size = given({i: p[0] for i, p in place.items()}), given({i: 1 << p[1] for i, p in place.items()})
        step = given({i: 1 << max(0, p[1] - PASS_BITS) for i, p in place.items()})
        bins = (points.withColumn("node", root.pick("name"))
                .withColumn("above", F.get(F.array(*dimensions), given(of_node)) - low)
                .where((F.col("above") >= 0) & (F.col("above") < size))
                .groupBy("node", F.floor(F.col("above") / step).alias("bin")).agg(F.sum("bytes").alias("bytes")).collect())
        for n in [n for n in nodes if n.name in place]:
            at, bits, want = place.pop(n.name)
            step = max(0, bits - PASS_BITS)
            for b in sorted((b for b in bins if b.node == n.name), key=lambda b: b.bin):
                n.cut = at + (b.bin << step)
                if b.bytes > want:
                    break
                want -= b.bytes
                n.cut += 1 << step
            else:
                continue
            if b.bytes <= slack or step == 0:
                n.cut += (1 << step) * (want > b.bytes / 2)
            else:
                place[n.name] = [n.cut, step, want]


def kd_tree(points: DataFrame, dimensions: list[str], shards: int, total: int) -> Node:
    """Halve the points by bytes along their widest dimension until each region is one shard."""
    root, names = Node(shards, 0, 0), 1
    open_ = [root] if shards > 1 else []
    while open_:
        seen = points.groupBy(root.pick("name").alias("node")).agg(
            F.sum("bytes").alias("bytes"),
            *(((F.max(d) - F.min(d)) / (1 << TIE_BITS)).alias(d) for d in dimensions)).collect()
        spans = {r.node: r for r in seen}
        for n in open_:
            n.dimension = max(dimensions, key=lambda d: spans[n.name][d] if n.name in spans else 0)
        weights = {n.name: spans[n.name]["bytes"] if n.name in spans else 0 for n in open_}
        _find_cuts(points, root, open_, weights, slack=total / shards / 1000)
        after = []
        for n in open_:
            low = n.leaves // 2
            n.below, n.above = Node(low, n.first_shard, names), Node(n.leaves - low, n.first_shard + low, names + 1)
            names += 2
            after += [x for x in (n.below, n.above) if x.leaves > 1]
        open_ = after
    return root


def metadata_shards(docs: DataFrame, shards: int = 40, overhead: int = 16, largest_group: float = 0.05,
                    salts: int = 64, carry: tuple[str, ...] = ()) -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes by a k-d tree over metadata.

    The dimensions are the size of the text (on a log scale), the source, the language and doc_id,
    each scaled to the corpus. Each region is cut at the weighted median of its widest dimension;
    ties are cut in an order set by the text. Equal texts share one place, and so one shard, unless
    together they outweigh ``largest_group`` of a shard; then they are dealt in up to ``salts``
    parts. The driver sees sums over ranges, never documents.

    Returns doc_id, size (UTF-8 bytes plus ``overhead``), the columns named in ``carry``, shard and
    slot (its place in the shard, from 0 without gaps). A null text has no bytes; null metadata counts as the lowest value. Rows
    that repeat a doc_id each get a slot. An empty table gives no rows.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    spelled = lambda c: F.coalesce(F.conv(F.hex(F.substring(c, 1, 7)), 16, 10).cast("double"), F.lit(0.0))
    rows = docs.select("doc_id", (n_bytes + overhead).alias("size"), F.xxhash64("text", n_bytes).alias("content"),
                       bucket_of(salts, "doc_id").alias("salt"), "source", "lang",
                       F.struct(*carry).alias("carried") if carry else F.lit(None).alias("carried"))
    parts = rows.groupBy("content", "salt").agg(
        F.sum("size").alias("bytes"), F.max("size").alias("size"), F.min("doc_id").alias("doc_id"),
        F.min("source").alias("source"), F.min("lang").alias("lang"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    group = Window.partitionBy("content")
    split = F.when(F.sum("bytes").over(group) > largest_group * total / shards, F.col("salt")).otherwise(F.lit(-1))
    raw = parts.select("content", "salt", "bytes", F.xxhash64("content", split).alias("tie"),
                       F.log2(F.min("size").over(group)).alias("by_size"),
                       spelled(F.min("source").over(group)).alias("by_source"),
                       spelled(F.min("lang").over(group)).alias("by_lang"),
                       F.coalesce(F.min("doc_id").over(group), F.lit(0)).cast("double").alias("by_id")).checkpoint()
    dimensions = ["by_size", "by_source", "by_lang", "by_id"]
    ends = raw.agg(*(F.struct(F.min(d), F.max(d)).alias(d) for d in dimensions)).first()

    def place(d: str) -> Column:
        low, high = ends[d] if ends[d][0] is not None else (0.0, 0.0)
        scaled = (F.col(d) - low) / ((high - low) or 1.0) * ((1 << VALUE_BITS) - 1)
        return F.shiftleft(F.floor(scaled), TIE_BITS) + F.shiftrightunsigned("tie", 64 - TIE_BITS)

    points = raw.select("content", "salt", "bytes", *(place(d).alias(d) for d in dimensions))
    tree = kd_tree(points, dimensions, shards, total) if total else Node(1, 0, 0)
    placed = points.select("content", "salt", tree.pick("first_shard").alias("shard"))
    slots = with_slots(rows.select("doc_id", "size", "content", "salt", "carried").join(placed, ["content", "salt"])
                       .select("doc_id", "size", "carried", "shard"), "shard", "doc_id", "slot")
    return slots.select("doc_id", "size", *(F.col("carried")[c].alias(c) for c in carry), "shard", "slot")
