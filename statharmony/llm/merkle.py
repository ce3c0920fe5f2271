"""Merkle manifest of a dataset: one digest for the whole, and a proof for each row.

The rows of a group (such as a language) are the leaves of a binary hash tree in
a fixed order; the roots of the groups are the leaves of one more tree. Aligned
blocks of leaves are hashed on their own: a block keeps each level of its subtree
as one string of hex digests, where parents and siblings are substrings of fixed
width. The tops of the blocks are the leaves of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statharmony.llm.batches import written
from statharmony.operators.joins import bounded_broadcast

#: Levels of the tree that one round hashes, so a block has 2 ** LEVELS leaves.
LEVELS = 8
#: Rows of the table of group starts that may be broadcast.
MAX_STARTS = 100_000

#: The level above a level: every two digests of 64 hex digits become theirs; a last one without a partner becomes its own.
PARENTS = "array_join(transform(sequence(0, (length({level}) - 1) div 128), pair -> sha2(substring({level}, pair * 128 + 1, 128), 256)), '')"
#: All levels of a block. Where the block is its whole group, the tree ends with one node; else all blocks end at the same height.
ALL_LEVELS = ("aggregate(sequence(1, {height}), array(array_join(transform(members, m -> m.node), '')), (levels, step) -> "
              "if(size <= {leaves} and length(element_at(levels, -1)) = 64, levels, concat(levels, array(" +
              PARENTS.format(level="element_at(levels, -1)") + "))))")
#: What stands beside a leaf and the nodes over it, from the leaf up.
SIBLINGS = ("transform(slice(levels, 1, size(levels) - 1), (level, height) -> if(shiftright({place}, height) % 2 = 1, "
            "named_struct('left', substring(level, (shiftright({place}, height) - 1) * 64 + 1, 64), 'right', ''), "
            "named_struct('left', '', 'right', substring(level, (shiftright({place}, height) + 1) * 64 + 1, 64))))")


def row_digest(*values: str | Column) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and the value
    as text, or ``-`` for NULL, so that no two different rows read the same."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def fold(leaf: str, proof: str = "proof") -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf), lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings_digest(proof: str = "proof") -> Column:
    """Digest of all siblings in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def add_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's group), ``root`` (of all) and
    ``proof``: the siblings on the way up to ``root``, each ``left`` or ``right`` of
    its node, both being empty where a node has none.

    Leaves stand in ascending ``order`` (NULL first, equal ones by digest), groups in
    bytewise order, NULL being the first group. Repeated rows are leaves of
    their own. An empty table gives no rows. Give only narrow columns: they are
    shuffled, whole texts need not be.
    """
    key = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    rows = leaves.select(key.alias("group"), F.col(order).alias("first"), F.col(leaf).alias("node"), F.struct(*leaves.columns).alias("row"))
    proven = _prove(_place(written(rows, "leaves")), levels, groups=True)
    return proven.select(*[F.col("row")[c].alias(c) for c in leaves.columns if c not in ("subroot", "root", "proof")], "subroot", "root", "proof")


def _place(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``place`` in the group, from 0, and the group's ``size``.
    Ranges of the sorted rows are counted apart, so a large group is many tasks' work."""
    order = ["group", "first", "node"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    ranged = written(ranged, "placed").withColumn("range", F.shiftright("id", 33))
    own = Window.partitionBy("group")
    before = own.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("group", "range").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("from"))
              .select("group", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("from")).alias("shift"), F.sum("n").over(own).alias("size")))
    placed = ranged.join(bounded_broadcast(written(starts, "starts"), MAX_STARTS), ["group", "range"])
    return placed.select("group", "size", (F.col("id") + F.col("shift")).alias("place"), "node", "row")


def _prove(nodes: DataFrame, height: int, groups: bool) -> DataFrame:
    """``row``, ``proof``, ``subroot`` and ``root`` of all nodes (group, size, place, node, row)."""
    leaves = 1 << height
    members = F.array_sort(F.collect_list(F.struct("place", "node", "row")))
    blocks = nodes.groupBy("group", "size", F.shiftright("place", height).alias("block")).agg(members.alias("members"))
    blocks = written(blocks.withColumn("levels", F.expr(ALL_LEVELS.format(height=height, leaves=leaves))), "blocks")
    top = F.element_at("levels", -1)
    largest = blocks.agg(F.max("size")).first()[0] or 0
    if largest > leaves:
        tops = blocks.select("group", F.ceil(F.col("size") / leaves).alias("size"), F.col("block").alias("place"), top.alias("node"),
                             F.struct("group", "block").alias("row"))
        above = _prove(tops, height, groups).select("row.*", F.col("proof").alias("above"), "subroot", "root")
        blocks = blocks.join(above, ["group", "block"])
    elif groups:
        tops = blocks.select(F.lit("").alias("group"), F.col("group").alias("first"), top.alias("node"), F.struct("group").alias("row"))
        above = _prove(_place(tops), height, groups=False).select("row.*", F.col("proof").alias("above"), "root")
        blocks = blocks.join(above, "group").withColumn("subroot", top)
    else:
        none = F.expr("cast(array() as array<struct<left: string, right: string>>)")
        blocks = blocks.withColumns({"above": none, "subroot": top, "root": top})
    each = blocks.select("levels", "above", "subroot", "root", F.explode("members").alias("m"))
    proof = F.concat(F.expr(SIBLINGS.format(place=f"cast(m.place % {leaves} as int)")), "above")
    return each.select("m.row", proof.alias("proof"), "subroot", "root")
