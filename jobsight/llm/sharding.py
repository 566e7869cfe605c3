"""Sharding of a corpus into files of near equal size, keeping equal texts together.

Groups of equal texts are indivisible. Sorted by size, each enters the shard with the tightest
remaining capacity that still holds it, found in a balanced tree, so that few shards of a fixed
capacity suffice. For a fixed number of shards, the smallest capacity that suffices is sought.

Only groups above a small share of the corpus are placed one by one; there can be no more
than ``UNITS`` of them. Smaller ones are first summed into ``UNITS`` units by their hash. The
packing therefore sees a bounded table, however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

UNITS = 1 << 14
#: Rows that are numbered together within a shard.
SLOT_ROWS = 1 << 16


class CapacityTree:
    """Bins by remaining capacity in an AVL tree; finds the tightest that fits in O(log n)."""

    def __init__(self):
        self.root = None

    @staticmethod
    def _node(key, left, right):
        height = 1 + max(left[3] if left else 0, right[3] if right else 0)
        return (key, left, right, height)

    def _balanced(self, key, left, right):
        tall = (left[3] if left else 0) - (right[3] if right else 0)
        if tall > 1:
            k, a, b, _ = left
            if (b[3] if b else 0) > (a[3] if a else 0):
                return self._node(b[0], self._node(k, a, b[1]), self._node(key, b[2], right))
            return self._node(k, a, self._node(key, b, right))
        if tall < -1:
            k, a, b, _ = right
            if (a[3] if a else 0) > (b[3] if b else 0):
                return self._node(a[0], self._node(key, left, a[1]), self._node(k, a[2], b))
            return self._node(k, self._node(key, left, a), b)
        return self._node(key, left, right)

    def _add(self, node, key):
        if not node:
            return self._node(key, None, None)
        k, left, right, _ = node
        return self._balanced(k, self._add(left, key), right) if key < k else self._balanced(k, left, self._add(right, key))

    def _drop(self, node, key):
        k, left, right, _ = node
        if key < k:
            return self._balanced(k, self._drop(left, key), right)
        if key > k:
            return self._balanced(k, left, self._drop(right, key))
        if not left or not right:
            return left or right
        least = right
        while least[1]:
            least = least[1]
        return self._balanced(least[0], left, self._drop(right, least[0]))

    def add(self, room: int, label: int) -> None:
        self.root = self._add(self.root, (room, label))

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``, if any."""
        best, node = None, self.root
        while node:
            if node[0][0] >= size:
                best, node = node[0], node[1]
            else:
                node = node[2]
        if best:
            self.root = self._drop(self.root, best)
        return best


def best_fit_decreasing(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Bin of each item, for items sorted by falling size; None if ``most`` bins don't suffice."""
    tree, bins, placed = CapacityTree(), 0, []
    for size in sizes:
        room, label = tree.take(size) or (capacity, bins)
        if label == bins:
            if size > capacity or bins == most:
                return None
            bins += 1
        tree.add(room - size, label)
        placed.append(label)
    return placed


def even_shards(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item, for items sorted by falling size, with the fullest shard kept low.

    An item larger than a fair share of what is left gets a shard of its own; the others are
    packed at the smallest capacity that the remaining shards allow.
    """
    left, own = sum(sizes), 0
    while own < min(shards - 1, len(sizes)) and sizes[own] * (shards - own) >= left:
        left -= sizes[own]
        own += 1
    rest, bins = sizes[own:], shards - own
    if not rest:
        return list(range(own))
    low, high = max(-(-left // bins), rest[0]), left
    step, placed = 0, None
    while placed is None:  # widen from the ideal capacity until the rest fits
        high = min(low + step, left)
        placed = best_fit_decreasing(rest, high, bins)
        step = 2 * step or max(1, low // 4096)
    while high - low > max(1, high // 100_000):
        middle = (low + high) // 2
        if tighter := best_fit_decreasing(rest, middle, bins):
            high, placed = middle, tighter
        else:
            low = middle
    return [*range(own), *(own + label for label in placed)]


def shard_by_bytes(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal ``docs`` into ``shards`` shards of near equal bytes; equal texts share a shard.

    Returns for every row ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard, counted from 0 in order of
    hash and id.

    Null texts are one group, apart from empty ones. A group larger than a fair share has a
    shard to itself. Repeated rows are placed like any others, null ids too; an empty table
    gives an empty table.
    """
    text = F.coalesce(F.encode(F.col(text_col), "UTF-8"), F.lit(b""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.when(F.col(text_col).isNull(), 0).otherwise(F.xxhash64(F.col(text_col))).alias("group"),
    )
    unit = F.pmod(F.col("group"), F.lit(UNITS))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    large = F.col("size") * UNITS >= F.lit(total or 0)
    units = groups.groupBy(unit.alias("unit"), F.when(large, F.col("group")).alias("group")).agg(F.sum("size").alias("size"))
    packed = sorted(units.collect(), key=lambda u: (-u["size"], u["unit"], u["group"] or 0))
    placed = list(zip(packed, even_shards([u["size"] for u in packed], shards)))

    def lookup(name: str, wanted: bool) -> DataFrame:
        found = [(u[name], shard) for u, shard in placed if (u["group"] is not None) == wanted]
        kind = T.StructType([T.StructField(name, T.LongType()), T.StructField(f"{name}_shard", T.IntegerType())])
        return F.broadcast(docs.sparkSession.createDataFrame(found, kind))  # UNITS rows at most

    dealt = (
        rows.withColumn("unit", unit)
        .join(lookup("group", True), "group", "left")
        .join(lookup("unit", False), "unit", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("group_shard", "unit_shard").alias("shard"))
    )
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(-(-count // SLOT_ROWS) * 4 or 1)).cast("int")
    return _numbered(dealt.withColumn("part", part))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot``: numbers within small parts of a shard, raised by what earlier parts hold."""
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("shard", "part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )
