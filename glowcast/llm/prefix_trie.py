"""Prefix tree of many conversations: where they share their first turns and where they part.

Each turn becomes an id, and a conversation a row with one column per position. ROLLUP
over these columns groups by every prefix at once, and ``grouping_id`` tells how long the
prefix is. Columns are few and conversations may be long, so a conversation is cut into
blocks: a block's rows also carry the id of the node where the block before ended, and
one ROLLUP covers all blocks of all conversations.

Sums over subtrees need no walk through the tree. The smallest conversation below a node
owns it; what a conversation owns is one run of turns down to its last one. A subtree
is then what its conversations own, but for the turns its owner has above the subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowcast.llm.scratch import stored

#: Turns of one block, each a column of the ROLLUP.
WIDTH = 8
#: Length of a turn's checksum in its id; the number of words follows.
_SUM = 32


def _turn_id() -> Column:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), words.cast("string"))


def _words(turn_id: Column) -> Column:
    return F.substr(turn_id, F.lit(_SUM + 1)).cast("long")


def _paths(turns: DataFrame) -> DataFrame:
    """Per conversation its size, its words, the node where it ends, and its blocks with the node above each."""
    placed = F.when(F.col("position").isNotNull(), F.struct("position", _turn_id().alias("id")))
    ids = turns.where("conv_id is not null").select("conv_id", placed.alias("t")).groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: t["id"]).alias("ids"))

    def step(done: Column, number: Column) -> Column:
        last = F.element_at(done, -1)
        block = F.slice(F.col("ids"), number * WIDTH + 1, F.lit(WIDTH))
        words = F.aggregate(block, last["before"], lambda total, t: total + _words(t))
        return F.concat(done, F.array(F.struct(F.md5(F.concat(last["above"], F.array_join(block, ""))).alias("above"), words.alias("before"))))

    # The root has no turns and the empty text as its id.
    root = F.array(F.struct(F.lit("").alias("above"), F.lit(0).cast("long").alias("before")))
    blocks = F.ceil(F.size("ids") / WIDTH).cast("int")
    nodes = F.when(blocks > 0, F.aggregate(F.sequence(F.lit(0), blocks - 1), root, step)).otherwise(root)
    rows = ids.withColumn("nodes", nodes).withColumn("end", F.element_at("nodes", -1))
    begun = F.slice("nodes", F.lit(1), F.greatest(blocks, F.lit(1)))
    cut = F.transform(begun, lambda n, i: F.struct(n["above"].alias("above"), n["before"].alias("before"), F.slice("ids", i * WIDTH + 1, F.lit(WIDTH)).alias("ids")))
    return rows.select("conv_id", F.size("ids").cast("long").alias("size"), F.col("end.before").alias("words"), F.col("end.above").alias("end_id"), cut.alias("blocks"))


def _rollup(paths: DataFrame, *measures: Column) -> DataFrame:
    """``measures`` of every node, with ``node_id``, ``parent_id``, ``depth`` and ``before``, the words above its last turn."""
    columns = [f"t{i}" for i in range(WIDTH)]
    rows = paths.select("*", F.posexplode("blocks").alias("block", "b")).select("*", "b.above", "b.before", *(F.get("b.ids", F.lit(i)).alias(c) for i, c in enumerate(columns)))
    grouped = rows.rollup("above", *columns).agg(F.grouping_id().alias("g"), F.min("block").alias("block"), F.min("before").alias("before"), *measures)
    level = WIDTH - F.bit_count("g")
    path = F.array("above", *columns)
    # A prefix that ends in null is longer than its conversations; level 0 repeats the block before, but for the root.
    real = ((F.col("level") == 0) & (F.col("above") == "")) | ((F.col("level") > 0) & F.get("path", F.col("level")).isNotNull())
    node = lambda n: F.when(n > 0, F.md5(F.array_join(F.slice("path", F.lit(1), n + 1), ""))).otherwise(F.col("above"))
    above = F.aggregate(F.slice("path", F.lit(2), F.greatest(F.col("level") - 1, F.lit(0))), F.col("before"), lambda total, t: total + _words(t))
    nodes = grouped.withColumns({"level": level, "path": path}).where(real)
    return nodes.withColumns(
        {
            "node_id": node(F.col("level")),
            "parent_id": F.when(F.col("level") > 0, node(F.col("level") - 1)),
            "depth": (F.col("block") * WIDTH + F.col("level")).cast("long"),
            "before": above,
        }
    ).drop("g", "block", "level", "path", "above", *columns)


def _id_digests(paths: DataFrame) -> DataFrame:
    """Per node where conversations end, the checksum of their ascending ids.

    A checksum has to see its ids in order. They are sorted over all tasks and joined
    into long pieces there; the one task that a crowded node gets reads few rows.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nodes = batch.column("end_id").dictionary_encode().indices.to_numpy()
                edges = [0, *(np.flatnonzero(np.diff(nodes)) + 1).tolist(), len(nodes)]
                ids = batch.column("conv_id").to_pylist()
                pieces = [",".join(map(str, ids[a:b])) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                at = pa.array(edges[:-1])
                yield pa.record_batch([batch.column("end_id").take(at), batch.column("conv_id").take(at), pa.array(pieces, pa.string())], names=["end_id", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for end_id, ids in zip(batch.column("end_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if end_id == node:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = end_id, hashlib.sha256(ids.encode())
            yield _digests(done)
        if state:
            yield _digests([(node, state.hexdigest())])

    ordered = paths.select("end_id", "conv_id").repartitionByRange("end_id", "conv_id").sortWithinPartitions("end_id", "conv_id")
    pieces = ordered.mapInArrow(join, "end_id string, first long, ids string")
    return pieces.repartition("end_id").sortWithinPartitions("end_id", "first").mapInArrow(digest, "node_id string, ends_sha256 string")


def _digests(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], names=["node_id", "ends_sha256"])


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, from the empty one on.

    ``turns`` has ``conv_id`` (an integer), ``position``, ``role`` and ``text``. Turns are
    ordered by position, those with equal positions by a checksum; null role and text count as
    empty. A row with a null position is no turn, but its conversation exists. Rows without ``conv_id``
    are left out. No conversations, no nodes. Returns per node:

    ``conv_id``: its smallest conversation; ``depth``: its turns; ``parent_conv_id``: the parent
    node's ``conv_id``, null for the root; ``n_convs``: conversations that begin so; ``n_children``;
    ``n_leaves``: nodes without children in its subtree, itself included; ``saved_tokens``: words that
    need not be read again if each node of its subtree is read once; ``ends_sha256``: checksum of the
    ascending, comma-joined ids of the conversations that end here.
    """
    paths = stored(_paths(turns), "paths")
    owners = _rollup(paths, F.min("conv_id").alias("conv_id"), F.max("size").alias("longest"))
    # A run begins at the highest node that a conversation owns, and may end in a leaf.
    runs = owners.groupBy("conv_id").agg(F.min(F.struct("depth", "before")).alias("top"), F.max(F.col("depth") == F.col("longest")).alias("leaf"))
    owned = F.coalesce(F.col("words") - F.col("top.before"), F.lit(0)).alias("owned")
    known = paths.join(runs, "conv_id", "left").select(*paths.columns, owned, F.coalesce("leaf", F.lit(False)).cast("long").alias("leaf"))

    sums = [F.sum(c).alias(f"all_{c}") for c in ("words", "owned", "leaf")]
    nodes = stored(_rollup(known, F.min(F.struct("conv_id", "words", "owned")).alias("owner"), F.count("*").alias("n_convs"), *sums), "nodes")
    read = F.col("all_words") - F.col("n_convs") * F.col("before")
    once = F.col("all_owned") - F.col("owner.owned") + F.col("owner.words") - F.col("before")

    children = nodes.where("parent_id is not null").groupBy(F.col("parent_id").alias("node_id")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node_id").alias("parent_id"), F.col("owner.conv_id").alias("parent_conv_id"))
    joined = nodes.join(children, "node_id", "left").join(_id_digests(paths), "node_id", "left").join(parents, "parent_id", "left")
    return joined.select(
        F.col("owner.conv_id").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("all_leaf").alias("n_leaves"),
        (read - once).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
