"""A dataset's Merkle tree, stored by digest, with proofs found by descending from its root.

Rows are leaves. Leaves of one group (a source) form a tree, and the groups' roots form the tree above them. In each
tree, every ``FAN`` consecutive nodes have one parent, whose digest is that of their digests together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from proxylens.llm.shared import saved
from proxylens.operators.ranking import checkpointed_shards, positions_from_shards

FAN = 3
#: Levels of a tree that one stored segment spans, and the nodes below it.
LEVELS = 5
WIDTH = FAN**LEVELS

_RECORDS = "array<struct<digest: string, children: array<string>>>"
_STEPS = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of values one after another: ``-`` for a null, else its UTF-8 bytes' count, ``:`` and it."""
    texts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def joint_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


@dataclass(frozen=True)
class Manifest:
    """``layers``: the stored segments, lowest first. ``roots``: ``tree, rank, root, layer`` of every group's tree."""

    layers: list[DataFrame]
    roots: DataFrame


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``rank`` (from 0, by ``order``) and ``total`` to nodes of each ``tree``.

    A tree may hold most nodes of the table, so its nodes stay spread over the shards of a sort by tree and
    ``order``; what they share meets them shard by shard.
    """
    shards = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = positions_from_shards(checkpointed_shards(nodes, [F.col("tree").asc(), *[F.col(c).asc() for c in order]], shards))
    pieces = placed.groupBy("shard", "tree").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # one row for each shard
    starts = pieces.select("shard", "tree", F.min("first").over(tree).alias("start"), F.sum("n").over(tree).alias("total"))
    return placed.join(starts, ["shard", "tree"]).withColumn("rank", F.col("position") - F.col("start")).drop("shard", "place", "position", "start")


def _grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Builds the segment above each row's nodes: up to ``LEVELS`` levels, or to the tree's root."""
    for batch in batches:
        tops, heights, records = [], [], []
        for nodes, total in zip(batch["nodes"], batch["total"]):
            level, found, height = [node["digest"] for node in nodes], [], 0
            while total > 1 and height < LEVELS:
                runs = [level[i : i + FAN] for i in range(0, len(level), FAN)]
                level = [joint_digest(run) for run in runs]
                found += [{"digest": digest, "children": run} for digest, run in zip(level, runs)]
                total, height = -(-total // FAN), height + 1
            tops.append(level[0])
            heights.append(height)
            records.append(found)
        yield pd.DataFrame({"tree": batch["tree"], "rank": batch["rank"], "total": batch["total"], "digest": tops, "height": heights, "records": records})


def build_manifest(leaves: DataFrame) -> Manifest:
    """Stores the trees over ``leaves`` (``tree, rank, total, digest``; see ``ranked``) as records of digest and children.

    Records are kept in segments of ``LEVELS`` levels, one row each, so a layer of segments has one row for every
    ``WIDTH`` rows of the layer below it.
    """
    layers, roots, nodes = [], [], leaves.select("tree", "rank", "total", "digest")
    while True:
        segment = nodes.groupBy("tree", F.floor(F.col("rank") / WIDTH).alias("rank"), "total")
        packed = segment.agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("nodes"))
        grown = packed.mapInPandas(_grow, f"tree string, rank long, total long, digest string, height int, records {_RECORDS}")
        layers.append(saved(grown, "manifest"))
        done = F.col("total") <= WIDTH
        roots.append(layers[-1].filter(done).select("tree", F.col("digest").alias("root"), F.lit(len(layers) - 1).alias("layer")))
        nodes = layers[-1].filter(~done).select("tree", "rank", F.ceil(F.col("total") / WIDTH).alias("total"), "digest")
        if nodes.isEmpty():
            break
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    return Manifest(layers, found)


def _descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From each segment's top to the nodes asked for: the digits of a rank choose the child at every level."""
    for batch in batches:
        for tree, root, top, height, above, records, asked in zip(*(batch[c] for c in ("tree", "root", "digest", "height", "steps", "records", "asked"))):
            children = {record["digest"]: record["children"] for record in records}
            above, rows = list(above), []
            for request in asked:
                digest, place, path = top, request["node"] % WIDTH, []
                for level in reversed(range(height)):
                    run, own = children[digest], place // FAN**level % FAN
                    path.append({"left": "".join(run[:own]), "right": "".join(run[own + 1 :])})
                    digest = run[own]
                rows.append((tree, root, request["node"], digest, path[::-1] + above, request["row"]))
            yield pd.DataFrame(rows, columns=["tree", "root", "rank", "digest", "steps", "row"])


def prove(manifest: Manifest, tops: DataFrame, asked: DataFrame) -> DataFrame:
    """``tree, root, rank, digest, steps, row`` for each node asked for (``tree, rank, row``; ``row`` is carried along).

    ``tops`` has the trees to start from: ``tree, root, layer`` and the ``steps`` from that root further up. Steps
    lead from a node upwards; each has the digests left and right of it below the common parent. All requests descend
    together, segment by segment, so a segment is read once however many of its leaves are asked for, and only
    digests near the root are copied before the last segment.
    """
    kind = asked.schema["row"].dataType.simpleString()
    schema = f"tree string, root string, rank long, digest string, steps {_STEPS}, row {kind}"
    found = tops.sparkSession.createDataFrame([], schema)
    for layer in reversed(range(len(manifest.layers))):
        starts = tops.filter(F.col("layer") == layer).select("tree", "root", F.lit(0).cast("long").alias("rank"), F.col("root").alias("digest"), "steps")
        wanted = asked.select("tree", F.col("rank").alias("node"), "row")
        if layer:
            wanted = asked.select("tree", F.floor(F.col("rank") / WIDTH**layer).alias("node")).distinct().withColumn("row", F.lit(None).cast(kind))
        wanted = wanted.groupBy("tree", F.floor(F.col("node") / WIDTH).alias("rank")).agg(F.collect_list(F.struct("node", "row")).alias("asked"))
        records = manifest.layers[layer].select("digest", "height", "records").dropDuplicates(["digest"])
        held = found.drop("row").union(starts).join(wanted, ["tree", "rank"]).join(records, "digest")
        found = held.mapInPandas(_descend, schema)
        if layer:
            found = saved(found, "descent")
    return found


@F.pandas_udf(StringType())
def folded(leaf: pd.Series, steps: pd.Series) -> pd.Series:
    """The root that ``leaf`` gives with its ``steps``."""

    def fold(digest: str, path: list[dict]) -> str:
        for step in path:
            digest = joint_digest([step["left"], digest, step["right"]])
        return digest

    return pd.Series([fold(digest, path) for digest, path in zip(leaf, steps)], dtype=object)


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all digests in ``steps``, from the leaf's siblings to those below the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), "").cast("binary"), 256)


def dataset_proofs(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """Every row of ``leaves`` with ``subroot`` (its group's), ``root`` (the dataset's) and ``steps`` from leaf to root.

    Leaves of a group are in order of id (nulls first), then of digest, so repeated rows have places of their own; groups
    are in order of their names' UTF-8 bytes, null first. An only leaf is its tree's root and has no steps there. Other
    columns are carried along. An empty table gives no rows.
    """
    own = [c for c in leaves.columns if c != leaf_col]
    # A letter before each name keeps null apart from an empty name, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col)), F.lit(""))
    packed = leaves.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct(*own).alias("row"))
    placed = saved(ranked(packed, ["id", "digest"]), "leaves")
    groups = build_manifest(placed)
    tops = groups.roots.select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("group"), "layer")
    tops = saved(ranked(tops, ["group"]), "groups")
    dataset = build_manifest(tops)
    start = dataset.roots.select("tree", "root", "layer", F.array().cast(_STEPS).alias("steps"))
    root = start.select("root").first()
    above = prove(dataset, start, tops.select("tree", "rank", F.struct("group", "layer").alias("row")))
    starts = saved(above.select(F.col("row.group").alias("tree"), F.col("digest").alias("root"), "row.layer", "steps"), "group-proofs")
    proofs = prove(groups, starts, placed.select("tree", "rank", "row"))
    root = F.lit(root["root"] if root else None).cast("string").alias("root")
    return proofs.select("row.*", F.col("digest").alias(leaf_col), F.col("root").alias("subroot"), root, "steps")
