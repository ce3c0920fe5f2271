"""Near-copies among embedding vectors by counting collisions of projections.

Every vector is projected on many random lines. Two close vectors lie close on
most lines; other pairs do so on few. For each line a task sorts the projections
and marks what falls into a window around each vector; pairs that meet on enough
lines are verified by their exact cosine. How many lines are enough follows from
the share of true pairs that may be missed.

A large label is first dealt into buckets, so that only vectors of one bucket are
compared. The sides of a few further lines on which a vector lies name its bucket.
That is done several times with other lines, and often enough that close vectors
share some bucket: the chance depends on their angle alone, not on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import acos, comb, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statharmony.llm.batches import written
from statharmony.llm.components import components, local_components
from statharmony.operators.joins import bounded_broadcast

#: Random lines, and half a window in standard deviations of a pair at the threshold.
LINES = 48
WINDOW = 1.5
#: Share of pairs exactly at the threshold that may be missed; closer pairs are missed far less.
MISSED = 1e-4
#: Vectors that a bucket of evenly spread ones holds at least, and the share of
#: pairs exactly at the threshold that may share no bucket.
BUCKET = 256
PARTED = 0.01
#: Vectors compared in one piece; larger buckets are compared piece by piece.
PIECE = 2048
#: Labels, repeated vectors or large buckets that may be sent to every task.
MAX_BROADCAST = 1_000_000
SEED = 7


def enough_lines(missed: float = MISSED) -> int:
    """Lines on which a pair must meet, so that at most ``missed`` of the pairs
    at the threshold stay below."""
    p = erf(WINDOW / sqrt(2))
    below, k = 0.0, 0
    while (below := below + comb(LINES, k) * p ** k * (1 - p) ** (LINES - k)) <= missed:
        k += 1
    return k


def meeting_pairs(left: np.ndarray, right: np.ndarray, half_window: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors that meet on enough random lines."""
    lines = np.random.default_rng(SEED).standard_normal((left.shape[1], LINES))
    a, b = left @ lines, right @ lines
    times = np.zeros((len(left), len(right)), np.uint8)
    for k in range(LINES):
        order = np.argsort(b[:, k])
        place = np.empty(len(order), np.uint16)
        place[order] = np.arange(len(order), dtype=np.uint16)
        low, high = [np.searchsorted(b[order, k], a[:, k] + d, side=s).astype(np.uint16)
                     for d, s in ((-half_window, "left"), (half_window, "right"))]
        # in the window if low <= place < high; an unsigned difference tests both at once
        times += (place[None, :] - low[:, None]) < (high - low)[:, None]
    return np.nonzero(times >= enough_lines())


def linked_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose exact cosine is at least ``cosine``."""
    i, j = meeting_pairs(left, right, WINDOW * sqrt(2 - 2 * cosine))
    keep = [np.einsum("nd,nd->n", left[i[k:k + 65536]], right[j[k:k + 65536]]) >= cosine for k in range(0, len(i), 65536)]
    keep = np.concatenate([np.zeros(0, bool), *keep])
    return i[keep], j[keep]


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    values = flat.to_numpy().reshape(len(column), -1).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)  # so that no square leaves the range of doubles
    return values / np.linalg.norm(values, axis=1, keepdims=True)


@cache
def bucket_lines(length: int, tables: int, bits: int) -> np.ndarray:
    return np.random.default_rng([SEED, length, tables, bits]).standard_normal((length, tables * bits))


def add_buckets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors with ``buckets``: the number of the bucket that each is in, table by table."""
    for part in parts:
        kinds = np.stack([part.column(c).to_numpy() for c in ("length", "tables", "bits")], axis=1)
        for length, tables, bits in np.unique(kinds, axis=0).tolist():
            some = part.filter(pa.array((kinds == (length, tables, bits)).all(axis=1)))
            sides = unit_vectors(some.column("embedding")) @ bucket_lines(length, tables, bits) > 0
            numbers = sides.reshape(len(sides), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
            offsets = pa.array(np.arange(len(sides) + 1) * tables, pa.int32())
            buckets = pa.ListArray.from_arrays(offsets, pa.array(numbers.ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*some.columns, buckets], names=[*some.schema.names, "buckets"])


def in_buckets(vectors: DataFrame, cosine: float, bucket: int) -> DataFrame:
    """``vectors`` with their ``buckets``. Twice as many vectors of a label have
    one more line in each table, and somewhat more tables."""
    size, together = F.count(F.lit(1)), 1 - acos(cosine) / pi
    bits = F.greatest(F.lit(0), F.least(F.lit(30), F.floor(F.log2(size / bucket)))).cast("int")
    sizes = vectors.groupBy("label", "length").agg(bits.alias("bits"))
    tables = F.when(F.col("bits") == 0, 1).otherwise(F.ceil(log(PARTED) / F.log(1 - F.pow(F.lit(together), "bits")))).cast("int")
    sizes = bounded_broadcast(sizes.withColumn("tables", tables), MAX_BROADCAST)
    planned = vectors.join(sizes, ["label", "length"])
    schema = T.StructType([*planned.schema.fields, T.StructField("buckets", T.ArrayType(T.IntegerType()))])
    return written(planned.mapInArrow(add_buckets, schema).drop("tables", "bits"), "vector-buckets")


def bucket_links(vectors: DataFrame, cosine: float, piece: int) -> DataFrame:
    """For every vector with links in a bucket: its ``row``, the ``lowest`` row that it
    reaches there and ``n``, the rows it links to. A pair counts in the first bucket it shares."""
    place = ["label", "length", "table", "bucket"]
    placed = vectors.select("*", F.posexplode("buckets").alias("table", "bucket"))
    large = placed.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / piece).cast("int").alias("pieces")).filter("pieces > 1")
    dealt = (placed.join(bounded_broadcast(large, MAX_BROADCAST), place, "left")
             .withColumn("pieces", F.coalesce("pieces", F.lit(1)))
             .withColumn("piece", F.pmod(F.xxhash64("row"), "pieces").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .select(*place, F.least("piece", "other").alias("x"), F.greatest("piece", "other").alias("y"), "piece", "row", "copies", "embedding", "buckets"))

    def compare(group: pa.Table) -> pa.Table:
        row, part, copies = [group.column(c).to_numpy() for c in ("row", "piece", "copies")]
        x, y, table = [group.column(c)[0].as_py() for c in ("x", "y", "table")]
        unit = unit_vectors(group.column("embedding"))
        first, second = np.flatnonzero(part == x), np.flatnonzero(part == y)
        i, j = linked_pairs(unit[first], unit[second], cosine)
        i, j = first[i], second[j]
        if x == y:
            i, j = i[i < j], j[i < j]
        buckets = group.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(row), -1)[:, :table]
        new = np.ones(len(i), bool)
        for earlier in buckets.T:
            new &= earlier[i] != earlier[j]
        i, j = i[new], j[new]
        times = np.bincount(i, copies[j], len(row)) + np.bincount(j, copies[i], len(row))
        some = times > 0
        return pa.table({"row": row[some], "lowest": row[local_components(len(row), i, j)][some], "n": times[some].astype(np.int64)})

    return written(dealt.groupBy(*place, "x", "y").applyInArrow(compare, "row long, lowest long, n long"), "vector-links")


def add_links(vectors: DataFrame, cosine: float, bucket: int = BUCKET, piece: int = PIECE) -> DataFrame:
    """One row for each row of ``vectors`` (vec_id, embedding, label):
    ``n_links`` (other vectors of the same label with at least this ``cosine``)
    and ``component_id`` (smallest ``vec_id`` reachable by links).

    Vectors that are NULL, zero or hold NULL or non-finite numbers, and those
    without a label, link with nothing; nor do vectors of different lengths. A
    vector without links is its own component. Repeated rows link like others;
    equal vectors are compared with the rest once.
    """
    number = F.col("embedding")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall(number, finite) & F.exists(number, lambda x: x != 0)
    floats = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    rows = vectors.select("vec_id", "label", number.cast("array<float>" if floats else "array<double>").alias("embedding"))
    rows = rows.withColumns({"row": F.monotonically_increasing_id(), "usable": F.coalesce(usable, F.lit(False)),
                             "same": F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(SEED), "embedding"))})
    rows = written(rows, "vectors")
    repeated = (rows.filter("usable").groupBy("label", "same").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").withColumn("usable", F.lit(True)))
    rows = (rows.join(bounded_broadcast(repeated, MAX_BROADCAST), ["label", "same", "usable"], "left")
            .withColumns({"first": F.coalesce("first", "row"), "copies": F.coalesce("copies", F.lit(1).cast("long"))}))
    different = rows.filter("usable and row = first").select("row", "copies", "label", "embedding", F.size("embedding").alias("length"))
    found = bucket_links(in_buckets(different, cosine, bucket), cosine, piece)
    times = found.groupBy("row").agg(F.sum("n").alias("n"))
    reached = components(found.select(F.col("row").alias("a"), F.col("lowest").alias("b")))
    grouped = (rows.select("vec_id", F.col("first").alias("row"), "copies").join(times, "row", "left")
               .join(reached.withColumnRenamed("node", "row"), "row", "left")
               .withColumn("component", F.coalesce("component", "row")))
    lowest = grouped.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return grouped.join(lowest, "component").select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
