"""Shards of even size that keep equal texts together.

Every distinct text is one group that no cut may split.  The shards are
consecutive runs of groups whose largest size is as small as it can be: the
smallest capacity with which filling one shard after another places everything,
found by binary search.

The order of the groups is ours to choose.  Large groups, of which there can only
be few, are dealt out evenly and open the shards; all others follow by hash.  They
never leave the cluster: a capacity is tried on sums over ranges of hashes, and
where a cut falls inside a range, only the ranges around the cuts are summed again
in finer steps, until every cut lies between two groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statstar.llm.staging import stored

N_SHARDS = 24
ROW_BYTES = 8  # what a document takes beside its text

_SLOT_ROWS = 100_000  # rows numbered by one task
_FIRST_BITS, _MORE_BITS = 16, 8  # of the hash, for the first ranges and for each finer step
_LARGE = 32  # a group is large from this part of a shard on, so there are at most this many for each shard


@dataclass(frozen=True)
class ShardPlan:
    """Shards of the large groups by hash; for all others, the shards in order and the first hash of each but the first."""

    large: dict[int, int]
    shards: tuple[int, ...]
    cuts: tuple[int, ...]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``shard`` (from 0) to rows with ``group``, the hash of their group."""
        large = rows.sparkSession.createDataFrame(list(self.large.items()), "group long, large_shard int")
        cuts = F.array(*[F.lit(cut) for cut in self.cuts]).cast("array<bigint>")
        place = F.size(F.filter(cuts, lambda cut: cut <= F.col("group")))
        shard = F.coalesce(F.col("large_shard"), F.lit(list(self.shards))[place]).cast("int")
        return rows.join(F.broadcast(large), "group", "left").withColumn("shard", shard).drop("large_shard")


class _Ranges:
    """Consecutive ranges of hashes with the size of the groups in each."""

    def __init__(self, rows: list) -> None:
        rows = sorted(rows)
        self.first = np.array([row[0] for row in rows], np.int64)
        self.last = np.array([row[1] for row in rows], np.int64)
        self.ends = np.cumsum([0] + [row[2] for row in rows], dtype=np.int64)

    def filled(self, capacity: int, loads: list[int], inside: bool) -> np.ndarray:
        """Size placed after each shard is filled from its load up to the capacity.

        ``inside`` lets cuts fall within ranges of several groups, else no range is split.
        """
        at, places = 0, []
        for load in loads:
            end = at + max(0, capacity - load)
            k = int(np.searchsorted(self.ends, end, "right")) - 1
            whole = k == len(self.first) or self.first[k] == self.last[k]
            at = end if inside and not whole else max(at, int(self.ends[k]))
            places.append(at)
        return np.array(places, np.int64)

    def smallest_capacity(self, loads: list[int], inside: bool) -> int:
        """The smallest capacity with which the shards take everything."""
        total = int(self.ends[-1])
        low, high = -(-(total + sum(loads)) // len(loads)), total + max(loads)
        while low < high:
            middle = (low + high) // 2
            if self.filled(middle, loads, inside)[-1] == total:
                high = middle
            else:
                low = middle + 1
        return low

    def open_zones(self, low: int, high: int, loads: list[int]) -> list[tuple[int, int]]:
        """Hash ranges that the cuts can fall in, for capacities from ``low`` to ``high``."""
        before = np.searchsorted(self.ends, self.filled(low, loads, inside=False), "right") - 1
        after = np.searchsorted(self.ends, self.filled(high, loads, inside=True), "right") - 1
        zones: list[tuple[int, int]] = []
        for a, b in zip(before[:-1].tolist(), np.minimum(after[:-1], len(self.first) - 1).tolist()):
            if a > b or (self.first[a : b + 1] == self.last[a : b + 1]).all():
                continue
            if zones and a <= zones[-1][1]:
                zones[-1] = (zones[-1][0], max(b, zones[-1][1]))
            else:
                zones.append((a, b))
        return zones


def plan_shards(groups: DataFrame, shards: int = N_SHARDS) -> ShardPlan:
    """Cut ``groups`` (group: a 64-bit hash, size: a long) into shards whose largest is smallest.

    Groups may be in any order; rows of one group add up.  Without groups every
    shard is empty, and so are some if there are fewer groups than shards.
    """
    groups = stored(groups.groupBy("group").agg(F.sum("size").cast("long").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") * (_LARGE * shards) > total
    loads, large = [0] * shards, {}
    for row in groups.where(is_large).orderBy(F.desc("size"), "group").collect():
        large[row.group] = loads.index(min(loads))
        loads[large[row.group]] += row.size
    # Shards that large groups fill beyond an even share take nothing else.
    others, taking = total - sum(loads), list(range(shards))
    while True:
        even = (others + sum(loads[k] for k in taking)) / len(taking)
        below = [k for k in taking if loads[k] < even]
        if len(below) in (0, len(taking)):
            break
        taking = below
    return ShardPlan(large, tuple(taking), _cut(groups.where(~is_large), [loads[k] for k in taking]))


def _cut(groups: DataFrame, loads: list[int]) -> tuple[int, ...]:
    """First hash of every shard but the first one, for shards that hold ``loads`` already."""
    bits = _FIRST_BITS
    rows = _sums(groups, bits)
    while rows:
        ranges = _Ranges(rows)
        low, high = (ranges.smallest_capacity(loads, inside) for inside in (True, False))
        zones = ranges.open_zones(low, high, loads)
        if not zones:
            ends = ranges.filled(high, loads, inside=False)[:-1]
            starts = np.searchsorted(ranges.ends, ends[ends < ranges.ends[-1]], "right") - 1
            return tuple(ranges.first[starts].tolist())
        bits += _MORE_BITS
        bounds = [(int(ranges.first[a]), int(ranges.last[b])) for a, b in zones]
        near = reduce(or_, [F.col("group").between(a, b) for a, b in bounds])
        outside = [row for row in rows if not any(a <= row[0] <= b for a, b in bounds)]
        rows = outside + _sums(groups.where(near), bits)
    return ()


def _sums(groups: DataFrame, bits: int) -> list[tuple[int, int, int]]:
    """First hash, last hash and size of the groups that share the first ``bits`` bits."""
    sums = groups.groupBy(F.shiftright("group", max(0, 64 - bits))).agg(F.min("group"), F.max("group"), F.sum("size"))
    return [tuple(row[1:]) for row in sums.collect()]


def text_group(text: str | Column = "text") -> Column:
    """Hash by which equal texts stay together; a missing text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def text_size(text: str | Column = "text") -> Column:
    """Bytes that a document takes in a shard."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def place_documents(docs: DataFrame, shards: int = N_SHARDS) -> DataFrame:
    """Shard and slot of every document, with its size and the CRC-32 of its text.

    Returns doc_id, size, text_crc32, shard (from 0) and slot (its place in the
    shard, from 0 without gaps).  Equal texts share a shard; a missing text counts
    as an empty one.  Repeated rows each get a slot.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text_size().alias("size"), F.crc32(text).alias("text_crc32"), text_group().alias("group"))
    rows = stored(rows, "shard-rows")
    plan = plan_shards(rows, shards)
    return _with_slots(plan.assign(rows), rows.count() // shards // _SLOT_ROWS + 1).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def _with_slots(placed: DataFrame, parts: int) -> DataFrame:
    """Number the rows of every shard, each of ``parts`` parts of a shard by itself."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part")
    rows = placed.select("*", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "group", "text_crc32")
    numbered = rows.withColumn("slot", F.row_number().over(inside) - 1)
    return numbered.join(starts, ["shard", "part"]).withColumn("slot", (F.col("slot") + F.col("start")).cast("long"))


def write_shards(docs: DataFrame, path: str, shards: int = N_SHARDS) -> ShardPlan:
    """Write whole documents under ``path``, a folder ``shard=<number>`` for each shard that has any.

    Columns ``shard`` and ``group`` of the input are left out.
    """
    plan = plan_shards(docs.select(text_group().alias("group"), text_size().alias("size")), shards)
    plan.assign(docs.withColumn("group", text_group())).drop("group").write.partitionBy("shard").parquet(path)
    return plan
