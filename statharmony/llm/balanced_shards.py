"""Shards of near-equal size from exact byte histograms of a sort key.

Documents are ordered by a key made of a hash of their text, so copies lie next
to each other. Each round counts the exact bytes in narrow ranges of the key and
zooms into the ranges in which a shard should end, until every boundary is close
enough to its target. Only then are the rows exchanged, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statharmony.llm.batches import written
from statharmony.llm.numbering import number_rows

#: Ranges that one round counts for each boundary.
RANGES = 2048
#: Keys have 31 bits for the text and 32 for the row among its copies.
ROW_BITS = 32
KEY_BITS = 63


@dataclass
class Boundary:
    """The key range that holds the end of a shard. ``below``: bytes before it."""

    target: float
    start: int = 0
    width: int = 1 << KEY_BITS
    below: int = 0
    key: int | None = None


def row_size(text: Column) -> Column:
    """UTF-8 bytes of the text (none for NULL) and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def zoom(keys: DataFrame, boundaries: list[Boundary], tolerance: float, whole_within: float) -> None:
    """One round: count the open ranges and settle or narrow each boundary."""
    ranges = sorted({(b.start, b.width) for b in boundaries if b.key is None})
    place = F.lit(None).cast("struct<range:int,bin:long>")
    for number, (start, width) in enumerate(ranges):
        step = max(1, width // RANGES)
        inside = (F.col("key") >= start) & (F.col("key") <= start + width - 1)
        bin_ = F.floor((F.col("key") - F.lit(start)) / F.lit(step)) if step == 1 else F.expr(f"(key - {start}L) div {step}L")
        place = F.when(inside, F.struct(F.lit(number).alias("range"), bin_.cast("long").alias("bin"))).otherwise(place)
    # at most RANGES rows for each boundary, whatever the size of the corpus
    counted: dict[tuple[int, int], list[tuple[int, int]]] = {r: [] for r in ranges}
    for row in (keys.withColumn("place", place).filter("place IS NOT NULL")
                .groupBy("place").agg(F.sum("size").alias("bytes")).collect()):
        counted[ranges[row.place["range"]]].append((row.place["bin"], row.bytes))
    for b in boundaries:
        if b.key is not None:
            continue
        step = max(1, b.width // RANGES)
        below = b.below
        for bin_, size in sorted(counted[b.start, b.width]):
            if below + size >= b.target:
                break
            below += size
        else:
            b.key = b.start + b.width  # nothing is left behind this boundary
            continue
        start = b.start + bin_ * step
        nearest = start if b.target - below <= below + size - b.target else start + step
        off = min(b.target - below, below + size - b.target)
        one_text = step <= 1 << ROW_BITS
        if off <= tolerance or step == 1 or one_text and off <= whole_within:
            b.key = nearest
        else:
            b.start, b.width, b.below = start, step, below


def add_shards(docs: DataFrame, n_shards: int, tolerance: float = 0.0005, whole_within: float = 0.005,
               text: str = "text") -> DataFrame:
    """``docs`` with ``size`` (bytes), ``shard`` (0 to ``n_shards`` - 1, sizes
    near equal) and ``slot`` (0, 1, ... within the shard).

    A shard ends within ``tolerance`` of a shard's share from its target. Equal
    texts stay in one shard unless that would move a boundary by more than
    ``whole_within`` of a share; only then is such a group divided. NULL texts
    form one group. Existing columns of the new names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    sized = (docs.select(*columns).withColumn("size", row_size(F.col(text)))
             .withColumn("__text", F.xxhash64(text)).withColumn("__row", F.xxhash64(*columns)))
    narrow = written(sized.select("__text", "__row", "size"), "shard-keys")
    total, n_rows = narrow.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    share = total / n_shards
    # Groups that could stand in the way of a boundary come first in key order, where they fill whole shards.
    # Their number is bounded: together they cannot have more bytes than there are.
    groups = (narrow.groupBy("__text").agg(F.sum("size").alias("bytes"))
              .filter(F.col("bytes") > F.lit(max(1.0, tolerance * share))).select("__text", F.lit(1).alias("__large")))
    large = F.broadcast(written(groups, "large-groups"))

    def with_key(rows: DataFrame) -> DataFrame:
        small = F.when(F.col("__large").isNull(), F.lit(1 << 62)).otherwise(F.lit(0))
        code = F.shiftleft(F.col("__text").bitwiseAND((1 << 30) - 1), ROW_BITS)
        row = F.col("__row").bitwiseAND((1 << ROW_BITS) - 1)
        return rows.join(large, "__text", "left").withColumn("key", small + code + row).drop("__large")

    keys = with_key(narrow)
    boundaries = [Boundary(target=share * k) for k in range(1, n_shards)]
    while total and any(b.key is None for b in boundaries):
        zoom(keys, boundaries, tolerance * share, whole_within * share)
    shard = sum(((F.col("key") > F.lit(b.key - 1)).cast("int") for b in boundaries if total), F.lit(0))
    placed = with_key(sized).withColumn("shard", shard).select(*columns, "size", "shard", "__row")
    return number_rows(placed, ["shard"], ["__row"], "slot", n_rows).drop("__row")
