"""Merkle proofs against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from proxylens.llm import manifest


def joint(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of ``nodes`` and, for each, its siblings from the bottom up."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for leaf in held[own]:
                    paths[leaf] += [nodes[other] for other in run if other != own]
        held = [[leaf for own in run for leaf in held[own]] for run in runs]
        nodes = [joint(nodes[own] for own in run) for run in runs]
    return nodes[0], paths


def brute(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([r[2] for r in sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, r[2]))]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    wanted = []
    for name, up in zip(names, above):
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        wanted += [(*row[:3], trees[name][0], root, joint(path + up)) for row, path in zip(ordered, trees[name][1])]
    return wanted


@pytest.mark.parametrize("sizes", [{"a": 800, "": 1, None: 4, "é": 243, "z": 244, "b": 10}, {"only": 1}, {f"s{i}": 1 + i % 3 for i in range(300)}])
def test_proofs_match_plain_trees(spark, sizes):
    rows = [(n * 7 % 1009, name, joint([str((n, name))]), "clash") for name, size in sizes.items() for n in range(size)]
    rows += [rows[0], (None, rows[0][1], joint(["x"]), None)] if len(sizes) > 1 else []
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, tree string").repartition(5)
    proofs = manifest.dataset_proofs(leaves)
    got = proofs.withColumn("proof", manifest.siblings_digest(F.col("steps"))).withColumn("up", manifest.folded("leaf", "steps")).collect()
    key = lambda row: tuple(map(repr, row))
    assert sorted(((r["doc_id"], r["source"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got), key=key) == sorted(brute(rows), key=key)
    assert all(r["up"] == r["root"] for r in got)


def test_changed_leaf_gives_another_root(spark):
    leaves = spark.createDataFrame([(i, "s", joint([str(i)])) for i in range(10)], "doc_id long, source string, leaf string")
    changed = manifest.dataset_proofs(leaves).withColumn("up", manifest.folded(F.lit(joint(["new"])), "steps"))
    assert changed.filter("up = root").count() == 0


def test_row_digest_and_empty_table(spark):
    rows = spark.createDataFrame([(12, "é", None, "")], "a long, b string, c string, d string")
    assert rows.select(manifest.row_digest(*map(F.col, "abcd"))).first()[0] == hashlib.sha256("2:122:é-0:".encode()).hexdigest()
    assert manifest.dataset_proofs(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0
