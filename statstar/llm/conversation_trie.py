"""Prefix trie of conversations, built by peeling off last turns.

A node of the trie is a distinct sequence of first turns.  The trie is built from
its deepest nodes up: at each depth the conversations that end there join the
nodes that are left over from below, equal sequences are merged, and their last
turn is stripped for the next depth.  Counts over members and subtrees are sums
that grow on the way, so each node is complete when it is found.

Last turns that a sequence shares with no other are stripped all at once, as
nothing can be merged there.  Above them, each depth takes one short job, so long
conversations cost no more jobs than short ones unless they have long parts in
common.

A turn is known by a digest, and a sequence of turns by the digest of its last
turn and the sequence before it, so texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from statstar.llm.staging import stored
from statstar.session import new_work_dir

_ROOT = b""
_PATH = "array<struct<node: binary, words: bigint, rest: bigint>>"  # rest: words from that turn on
_LISTED = 1024  # range of conversation ids that are joined into one piece of a list
_HOT_SHARE, _HOT_CHILDREN = 10_000, 1_000


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns (a node), the empty one included.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` (conv_id) may name
    further conversations, which have no turns.  Returns conv_id (the smallest
    member: a conversation that starts with the sequence), depth, parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (nodes without
    children in the subtree, the node included), saved_tokens (words that need not
    be computed again if every shared turn of the subtree is computed once) and
    ends_sha256 (digest of the ascending, comma-joined ids that end here).

    Turns are ordered by ``turn``, nulls first; equal numbers by a digest of role
    and text.  A missing role or text counts as empty, and repeated rows are turns
    of their own.  Rows without conv_id belong to no conversation.  No conversation
    gives no node.  The digests of one conversation must fit in a task.
    """
    spark = turns.sparkSession
    paths = _paths(turns, conversations)
    sequences = stored(_with_shared_turns(_sequences(paths)), "trie-sequences")
    deepest = sequences.agg(F.max("shared")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], _RESULT)
    nodes = stored(_peel(sequences, deepest).unionByName(_tails(sequences)), "trie-nodes")
    none = hashlib.sha256(b"").hexdigest()
    return _with_parents(nodes).join(_endings(paths), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )


_RESULT = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path): the nodes that every conversation passes, with the words of their last turns."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
    steps = turns.select("conv_id", F.struct("turn", digest.alias("digest"), words.alias("words")).alias("step"))
    if conversations is not None:
        steps = steps.union(conversations.select("conv_id", F.lit(None)))
    gathered = steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    columns = gathered.select(F.col("conv_id").cast("long"), F.col("steps.digest"), F.col("steps.words"))
    paths = stored(columns.mapInArrow(_chain, f"conv_id long, path {_PATH}"), "trie-paths")
    return paths.select("*", F.coalesce(F.element_at("path.node", F.nullif(F.size("path"), F.lit(0))), F.lit(_ROOT)).alias("node"))


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest every sequence of first turns from that before it and the turn's own digest."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("digest")).to_pylist()
        digests = iter(batch.column("digest").flatten().to_pylist())
        nodes, offsets = [], [0]
        for length in lengths:
            node = _ROOT
            for _ in range(length):
                node = hashlib.sha256(node + next(digests)).digest()[:16]
                nodes.append(node)
            offsets.append(len(nodes))
        words = batch.column("words").flatten()
        before = np.concatenate([[0], np.cumsum(words.to_numpy(zero_copy_only=False), dtype=np.int64)])
        rest = np.repeat(before[offsets[1:]], lengths) - before[:-1]
        steps = pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), words, pa.array(rest)], ["node", "words", "rest"])
        paths = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), paths], ["conv_id", "path"])


def _sequences(paths: DataFrame) -> DataFrame:
    """Every distinct conversation once, with its smallest id and how many there are."""
    return paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("path").alias("path"))


def _with_shared_turns(sequences: DataFrame) -> DataFrame:
    """Add ``shared``: how many first turns each sequence has in common with any other."""
    passed = sequences.select("conv_id", F.posexplode("path").alias("place", "step"))
    counts = passed.groupBy("step.node").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.min("place").alias("place"))
    own = counts.where("n = 1").groupBy("conv_id").agg(F.min("place").alias("shared"))
    return sequences.join(own, "conv_id", "left").withColumn("shared", F.coalesce("shared", F.size("path")))


def _tails(sequences: DataFrame) -> DataFrame:
    """The nodes that only one sequence passes."""
    # The steps take their parent along, so that no exploded row holds a whole path.
    steps = F.expr("transform(path, (step, k) -> struct(step.node, step.rest, if(k > 0, path[k - 1].node, X'') AS parent))")
    turns = F.size("path").alias("turns")
    tails = sequences.select("conv_id", "n_convs", "shared", turns, F.posexplode(steps).alias("place", "step")).where("place >= shared")
    return tails.select(
        "step.node", "conv_id", "n_convs", (F.col("place") + 1 < F.col("turns")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("step.rest")).alias("saved_tokens"),
        "step.parent", (F.col("place") + 1).alias("depth"),
    )


def _peel(sequences: DataFrame, deepest: int) -> DataFrame:
    """The nodes that several sequences share, and the root, written one depth after another."""
    spark = sequences.sparkSession
    more = F.col("shared") < F.size("path")
    rest = F.when(more, F.expr("path[shared].rest")).otherwise(0)
    stripped = sequences.select(
        F.expr("if(shared > 0, path[shared - 1].node, X'')").alias("node"), "conv_id", "n_convs",
        F.slice("path", 1, F.col("shared")).alias("path"), more.cast("long").alias("n_children"), more.cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * rest).alias("saved_tokens"), F.col("shared").alias("depth"),
    )
    folder = new_work_dir(spark, "trie")
    ended = os.path.join(folder, "ended")
    stripped.write.partitionBy("depth").parquet(ended)
    ended = spark.read.schema(stripped.schema).parquet(ended)
    columns = [name for name in ended.columns if name != "depth"]
    below = None
    for depth in range(deepest, -1, -1):
        level = ended.where(F.col("depth") == depth).select(columns)
        if below is not None:
            level = level.union(_stripped(below, depth).select(columns))
        merged = _merged(level, depth)
        written = os.path.join(folder, "nodes", f"depth={depth}")
        merged.write.parquet(written)
        below = spark.read.schema(merged.schema).parquet(written)
    schema = below.drop("path").schema.add("depth", IntegerType())
    return spark.read.schema(schema).parquet(os.path.join(folder, "nodes"))


def _stripped(below: DataFrame, depth: int) -> DataFrame:
    """The nodes one turn deeper as parts of their parents."""
    return below.withColumns({
        "node": F.col("parent"), "path": F.slice("path", 1, depth), "n_children": F.lit(1).cast("long"),
    })


def _merged(level: DataFrame, depth: int) -> DataFrame:
    """One row for each sequence of ``depth`` turns, its counts complete."""
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = level.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, F.first("path").alias("path"))
    words = F.col("path")[depth - 1]["words"] if depth else F.lit(0)
    parent = F.col("path")[depth - 2]["node"] if depth > 1 else F.lit(_ROOT if depth else None)
    return nodes.withColumns({
        "n_leaves": F.greatest("n_leaves", F.lit(1)),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * words,
        "parent": parent.cast("binary"),
    })


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id; parents of very many nodes are sent to all tasks, as they can only be few."""
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    limit = max(nodes.count() // _HOT_SHARE, _HOT_CHILDREN)
    many = F.broadcast(parents.where(F.col("n_children") > limit).drop("n_children"))
    few = parents.where(F.col("n_children").between(1, limit)).drop("n_children")
    return nodes.join(many, "parent").unionByName(nodes.join(many, "parent", "left_anti").join(few, "parent", "left"))


def _endings(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ids of all conversations that end at a node.

    Ids are joined in pieces first, so the task that digests a node reads few rows
    and holds few at once, however many conversations end there.
    """
    piece = F.floor(F.col("conv_id") / _LISTED).alias("piece")
    ids = F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")))
    pieces = paths.groupBy("node", piece).agg(ids.alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(_digest, "node binary, ends_sha256 string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the pieces of each node, which follow each other."""
    names = ["node", "ends_sha256"]
    last, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == last:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((last, digest.hexdigest()))
            last, digest = node, hashlib.sha256(ids.encode())
        yield _rows(done, names)
    if digest:
        yield _rows([(last, digest.hexdigest())], names)


def _rows(done: list[tuple[bytes, str]], names: list[str]) -> pa.RecordBatch:
    nodes, digests = pa.array([row[0] for row in done], pa.binary()), pa.array([row[1] for row in done], pa.string())
    return pa.RecordBatch.from_arrays([nodes, digests], names)
