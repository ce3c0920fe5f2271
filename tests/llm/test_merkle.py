"""The dataset manifest against a tree hashed node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from statharmony.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of ``nodes`` and, for each, the siblings on its way up."""
    proofs = [[] for _ in nodes]
    over = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, below in enumerate(over):
            beside = nodes[k ^ 1] if k ^ 1 < len(nodes) else ""
            for leaf in below:
                proofs[leaf].append(beside)
        nodes = [digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
        over = [sum(over[k:k + 2], []) for k in range(0, len(over), 2)]
    return nodes[0] if nodes else None, proofs


def expected(rows):
    """Leaf, subroot, root and joined siblings by id, for rows (id, lang, text)."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = []
    for lang in langs:
        own = sorted((r[0], digest("".join(map(field, r)))) for r in rows if r[1] == lang)
        groups.append((own, *tree([leaf for _, leaf in own])))
    root, over = tree([g[1] for g in groups])
    return {doc: (leaf, subroot, root, "".join(proof + above)) for (own, subroot, proofs), above in zip(groups, over)
            for (doc, leaf), proof in zip(own, proofs)}


ROWS = ([(k, "en", "long " * k) for k in range(-3, 70)] + [(k, "é", None) for k in range(100, 117)] + [(k, None, "") for k in range(200, 205)]
        + [(300, "", "漢字"), (301, "z", "one"), (302, "z", "two")])


@pytest.mark.parametrize("rows, levels", [(ROWS, 2), (ROWS, 8), (ROWS[:1], 2), (ROWS[:64], 3), ([], 2)])
def test_manifest_equals_a_tree_hashed_node_by_node(spark, rows, levels):
    docs = spark.createDataFrame(rows, "id long, lang string, text string").repartition(5)
    leaves = docs.select("id", "lang", merkle.row_digest("id", "lang", "text").alias("leaf"), F.lit("x").alias("place"), F.lit(7).alias("root"))
    proven = merkle.add_proofs(leaves, "lang", "id", levels=levels)
    joined = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    found = proven.select("*", joined.alias("joined"), merkle.fold("leaf").alias("folded"), merkle.siblings_digest().alias("digest")).collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.joined) for r in found} == expected(rows) and len(found) == len(rows)
    assert all(r.folded == r.root and r.digest == digest(r.joined) and r["place"] == "x" for r in found)


def test_changed_and_repeated_rows(spark):
    rows = [(k // 2, "en", "same") for k in range(12)] + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "id long, lang string, text string")
    leaves = docs.select("id", "lang", merkle.row_digest("id", "lang", "text").alias("leaf"), merkle.row_digest("id", "lang", F.lit("Same")).alias("now"))
    found = merkle.add_proofs(leaves, "lang", "id", levels=1).select("*", merkle.fold("leaf").alias("folded"), merkle.fold("now").alias("changed")).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == 1
    assert all(r.folded == r.root and r.changed != r.root for r in found)


def test_values_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("1:a", None), ("1", ":a"), ("-", None), (None, "-"), (None, None), ("", "")], "a string, b string")
    assert rows.select(merkle.row_digest("a", "b").alias("d")).distinct().count() == 6
