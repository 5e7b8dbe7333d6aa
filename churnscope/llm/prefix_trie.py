"""The tree of conversation beginnings: which turns are shared, and what sharing them saves.

The tree is peeled from its deepest turns up.  Turns on which no conversation
branches or ends are stripped in one step, so the number of steps follows the
branching and not the length of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.folders import new_shared_folder
from churnscope.operators.ordered import SLICE, running_sums

_PARTS = ["p0", "p1", "p2", "p3"]


def _paths(turns: DataFrame) -> DataFrame:
    """(conv, depth, node, parent, size, upto) of every turn: the beginning that ends with it, and the one before.

    A beginning is known by sums of hashes of its turns and their places.
    """
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    # Texts are needed for the order of turns that share a number, but not after it.
    at = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    hashed = at.select("conv", "at", F.shiftright("at", 33).alias(SLICE), F.octet_length("text").cast("long").alias("size"),
                       F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text")).alias("turn")).checkpoint()
    order = [F.col("at")]
    placed = running_sums(hashed, ["conv"], order, {"depth": F.lit(1)})
    mark = F.md5(F.concat_ws(":", "depth", "turn"))
    placed = placed.withColumns({p: F.conv(F.substring(mark, 8 * i + 1, 8), 16, 10).cast("long") for i, p in enumerate(_PARTS)})
    sums = running_sums(placed, ["conv"], order, {**{f"sum_{p}": F.col(p) for p in _PARTS}, "upto": F.col("size")})
    return sums.select("conv", "depth", _node(F.col("depth"), [F.col(f"sum_{p}") for p in _PARTS]).alias("node"),
                       _node(F.col("depth") - 1, [F.col(f"sum_{p}") - F.col(p) for p in _PARTS]).alias("parent"), "size", "upto")


def _node(depth: Column, sums: list[Column]) -> Column:
    return F.md5(F.concat_ws(":", depth, *sums))


def _endings(ends: DataFrame) -> DataFrame:
    """(node, copies, conv, ends_sha256) of each node at which conversations end; their ids are read as a stream, in order."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = None
        for batch in batches:
            out = []
            for name, conv in zip(batch["node"].to_pylist(), batch["conv"].to_pylist()):
                if name != node:
                    if node is not None:
                        out.append((node, copies, first, sha.hexdigest()))
                    node, copies, first, sha = name, 1, conv, hashlib.sha256(b"%d" % conv)
                else:
                    copies += 1
                    sha.update(b",%d" % conv)
            yield rows(out)
        if node is not None:
            yield rows([(node, copies, first, sha.hexdigest())])

    def rows(out: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*out)) or [(), (), (), ()]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["node", "copies", "conv", "ends_sha256"])

    sorted_ = ends.repartition("node").sortWithinPartitions("node", "conv")
    return sorted_.mapInArrow(digest, "node string, copies long, conv long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) on.

    Columns: node, conv_id (smallest member), depth, parent_conv_id (that of the
    beginning one turn shorter), n_convs (conversations that begin so),
    n_children, n_leaves (nodes below, itself included, at which nothing goes on),
    saved_tokens (bytes of text that sharing saves here and below) and
    ends_sha256 (digest of the sorted ids of conversations that end here).

    Turns are taken by number, null first, equal numbers by role and text; a null
    role or text counts as empty, and turns without an id belong to no
    conversation.  `conversations` may name further ids, which have no turns.
    Without any conversation there are no rows.
    """
    spark = turns.sparkSession
    folder = new_shared_folder(spark, "trie")
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))]
    paths = _paths(turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), *text)).checkpoint()
    root = _node(F.lit(0).cast("long"), [F.lit(0).cast("long")] * 4)
    last = paths.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        ids = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv")).distinct()
        last = last.union(ids.join(last, "conv", "left_anti").select("conv", root))
    endings = _endings(last).checkpoint()

    # Equal conversations count once, with their number, under the smallest id.
    kept = endings.select("conv", "copies")
    steps = paths.join(kept, "conv").unionByName(kept.select(
        "conv", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("upto"), "copies"))
    same = [F.first(c).alias(c) for c in ("depth", "parent", "size", "upto")]
    nodes = steps.groupBy("node").agg(F.min("conv").alias("conv"), F.count("*").alias("ends"), F.sum("copies").alias("n_convs"), *same).checkpoint()

    # Nodes of a conversation with the same number of endings below lie on a run without branches.
    by_depth = [F.min_by(c, "depth").alias(name) for c, name in (("parent", "up"), ("upto", "from"), ("size", "top_size"))]
    runs = nodes.groupBy("conv", "ends").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.max_by("node", "depth").alias("run"), F.max("upto").alias("to"),
                                             F.first("n_convs").alias("n_convs"), *by_depth)
    saved = (F.col("n_convs") - 1) * (F.col("to") - F.col("from") + F.col("top_size"))
    runs = runs.select("run", "up", "conv", "ends", "top", "bottom", "to", saved.alias("saved")).checkpoint()

    below_schema = "run string, leaves long, below long, children long"
    below = spark.createDataFrame([], below_schema)
    peeled = []
    for row in runs.select("top").distinct().orderBy(F.desc("top")).collect():
        top = row["top"]
        level = runs.where(F.col("top") == top).join(below, "run", "left").select(
            "run", "up", "conv", "ends", "bottom", "to", F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
            F.coalesce("below", F.lit(0)).cast("long").alias("below"), F.coalesce("children", F.lit(0)).cast("long").alias("children"), "saved")
        level.write.parquet(f"{folder}/runs/top={top}")
        level = spark.read.schema(level.schema).parquet(f"{folder}/runs/top={top}")
        stripped = level.where("up is not null").groupBy(F.col("up").alias("run")).agg(
            F.sum("n_leaves").alias("leaves"), F.sum(F.col("saved") + F.col("below")).alias("below"), F.count("*").alias("children"))
        stripped.write.parquet(f"{folder}/below/top={top}")
        below = spark.read.schema(below_schema).parquet(f"{folder}/below")
        peeled.append(top)
    if not peeled:
        return spark.createDataFrame([], "node string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    done = spark.read.parquet(f"{folder}/runs").drop("top")
    above = done.select(F.col("run").alias("up"), F.col("conv").alias("up_conv"))
    done = done.join(above, "up", "left").select("conv", "ends", "run", "bottom", "to", "n_leaves", "below", "children", "up_conv", F.col("up").alias("run_up"))
    out = nodes.join(done, ["conv", "ends"]).join(endings.select("node", "ends_sha256"), "node", "left")
    parent = F.when(F.col("parent").eqNullSafe(F.col("run_up")), F.col("up_conv")).otherwise(F.col("conv"))
    return out.select(
        "node", F.col("conv").alias("conv_id"), "depth", parent.alias("parent_conv_id"), "n_convs",
        F.when(F.col("depth") == F.col("bottom"), F.col("children")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        ((F.col("n_convs") - 1) * (F.col("to") - F.col("upto") + F.col("size")) + F.col("below")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
