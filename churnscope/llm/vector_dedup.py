"""Near-duplicate vectors through navigable small-world graphs.

Vectors that may be linked (equal label) are dealt to shards, and each shard
gets a layered graph in which near vectors are neighbours.  Every vector is
looked up in every shard of its label.  Beams widen until probes, vectors turned
away from stored ones by the largest angle that still counts, find their origin.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components

#: Neighbours that a vector looks for when it is put into a graph; each layer holds about one in so many of the layer below.
NEIGHBOURS = 16
#: Share of the probes that must find their origin, and how many there are per search.
RECALL, PROBES = 0.99, 256
#: Queries that are looked up together.
BLOCK = 256


class Layer:
    """Unit vectors, put in one after the other and linked both ways with the nearest of those before.

    As every vector but the first has a link to an earlier one, all can be reached.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        ends = []
        for start in range(0, len(ids), 1024):
            own = vectors[start : start + 1024] @ vectors[: start + 1024].T
            own[np.arange(own.shape[1]) >= np.arange(start, start + len(own))[:, None]] = -2
            near = np.argpartition(-own, min(NEIGHBOURS, own.shape[1] - 1), axis=1)[:, :NEIGHBOURS]
            row, at = np.nonzero(np.take_along_axis(own, near, 1) > -2)
            ends.append(np.stack([row + start, near[row, at]]))
        a, b = np.concatenate(ends, axis=1)
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.argsort(source, kind="stable")
        self.targets = target[order].astype(np.int32)
        self.starts = np.searchsorted(source[order], np.arange(len(ids) + 1))

    def search(self, queries: np.ndarray, entries: np.ndarray, beam: int, least: float) -> np.ndarray:
        """Similarity of each query to each vector that it came by; -2 for the others.

        From its entries on, a query visits the neighbours of its best `beam` vectors
        and of all that have at least similarity `least`, until none is left to visit.
        """
        n = len(self.ids)
        found = np.full((len(queries), n), -2, np.float32)
        visited = np.zeros(found.shape, bool)
        row, at = np.repeat(np.arange(len(queries)), entries.shape[1]), entries.reshape(-1)
        while len(row):
            found[row, at] = np.einsum("ij,ij->i", queries[row], self.vectors[at])
            bar = np.partition(found, n - beam, axis=1)[:, n - beam] if beam < n else np.full(len(found), -1.5)
            row, at = np.nonzero(~visited & (found > -2) & (found >= np.minimum(bar, least)[:, None]))
            visited[row, at] = True
            sizes = self.starts[at + 1] - self.starts[at]
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keys = np.repeat(row, sizes) * n + self.targets[np.repeat(self.starts[at], sizes) + place]
            row, at = np.divmod(np.unique(keys[found.reshape(-1)[keys] == -2]), n)
        return found


def build(vectors: np.ndarray) -> list[Layer]:
    """Layers of a shard from the smallest to the one with all vectors, which come in random order."""
    ids, layers = np.arange(len(vectors)), []
    while len(ids):
        layers.append(Layer(ids, vectors[ids]))
        ids = ids[: len(ids) // NEIGHBOURS]
    return layers[::-1]


def look_up(layers: list[Layer], queries: np.ndarray, beam: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, vector) numbers with about similarity `least` or more, by blocks of queries."""
    for start in range(0, len(queries), BLOCK):
        block = queries[start : start + BLOCK]
        entries = np.zeros((len(block), 1), int)
        for layer in layers[:-1]:
            found = layer.search(block, entries, NEIGHBOURS, 2)
            # a layer's first vectors are those of the layer above, so numbers stay valid further down
            entries = np.argpartition(-found, min(3, found.shape[1] - 1), axis=1)[:, :4]
        row, at = np.nonzero(layers[-1].search(block, entries, beam, least) >= least - 1e-4)
        yield row + start, at


def wide_enough(layers: list[Layer], least: float, seed: int) -> int:
    """The beam with which enough probes find the vector that they were turned away from."""
    vectors, rng = layers[-1].vectors, np.random.default_rng(seed)
    origin = rng.choice(len(vectors), min(PROBES, len(vectors)), replace=False)
    away = rng.normal(size=(len(origin), vectors.shape[1]))
    away -= np.einsum("ij,ij->i", away, vectors[origin])[:, None] * vectors[origin]
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    probes = (least * vectors[origin] + np.sqrt(max(0.0, 1 - least**2)) * away).astype(np.float32)
    beam = 2 * NEIGHBOURS
    while beam < len(vectors):
        hits = sum(int((at == origin[row]).sum()) for row, at in look_up(layers, probes, beam, least))
        if hits >= RECALL * len(origin):
            break
        beam *= 2
    return beam


def _groups(linked: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each connected part of a table of links; where both are the same vectors, rows alone."""
    back = linked if same else np.ascontiguousarray(linked.T)
    open_ = linked.any(axis=1)
    for start in np.flatnonzero(open_):
        if not open_[start]:
            continue
        rows, columns, new = np.zeros(len(linked), bool), np.zeros(linked.shape[1], bool), np.array([start])
        while len(new):
            rows[new] = True
            reached = linked[new].any(axis=0) & ~columns
            columns |= reached
            new = np.flatnonzero((reached if same else back[reached].any(axis=0)) & ~rows)
        open_ &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns & ~rows if same else columns)


def _links(table: pa.Table, least: float) -> pa.Table:
    """Links between two shards, or within one: how many each vector has, and a chain through each group."""
    shards = [pickle.loads(x.as_py()) for x in table.sort_by("shard")["body"]]
    (nodes, copies, exact, layers), (others, other_copies, other_exact, other_layers) = shards[0], shards[-1]
    same = len(shards) == 1
    linked = np.zeros((len(nodes), len(others)), bool)
    for row, at in look_up(other_layers, layers[-1].vectors, wide_enough(other_layers, least, len(nodes)), least):
        for part in range(0, len(row), 1 << 16):
            a, b = row[part : part + (1 << 16)], at[part : part + (1 << 16)]
            linked[a, b] = np.einsum("ij,ij->i", exact[a], other_exact[b]) >= least
    if same:
        linked |= linked.T
        np.fill_diagonal(linked, False)
    sides = [(nodes, linked, other_copies)] + ([] if same else [(others, linked.T, copies)])
    out = {"node": [], "links": [], "next": []}
    for names, own, weights in sides:
        counts = np.concatenate([own[i : i + 512].astype(float) @ weights for i in range(0, len(own), 512)]).astype(np.int64)
        some = counts > 0
        out["node"].append(names[some])
        out["links"].append(counts[some])
        out["next"].append(names[some])
    for rows, columns in _groups(linked, same):
        chain = np.concatenate([nodes[rows], others[columns]])
        out["node"].append(chain[1:])
        out["links"].append(np.zeros(len(chain) - 1, np.int64))
        out["next"].append(chain[:-1])
    return pa.table({k: pa.array(np.concatenate(v).astype(np.int64)) for k, v in out.items()})


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           least: float = 0.93, shard_size: int = 8192) -> DataFrame:
    """(id_col, n_links, component_id, kept): links of each vector by cosine, and the group it belongs to.

    Vectors with equal labels and a cosine of at least `least` are linked; found
    pairs are verified in double precision.  `n_links` counts the other rows
    linked directly, `component_id` is the smallest id reachable, and `kept` tells
    whether that is the row's own.  Vectors that are null, zero or hold null or
    non-finite numbers, and those without a label, are linked with nothing, nor
    are vectors of different length.  Equal vectors are looked up once.  A null
    id stays null and doesn't name a group unless nothing else does.

    A task holds two shards, `shard_size` vectors each, and a flag for each pair.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = F.col(label_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), F.coalesce(fine, F.lit(False)).alias("fine"))
    rows = rows.withColumn("node", F.when(F.col("fine"), F.xxhash64("label", "vector"))).drop("fine").checkpoint()
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("id"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    distinct = distinct.withColumn("length", F.size("vector")).checkpoint()
    sizes = distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / shard_size).cast("int").alias("shards"))
    dealt = distinct.join(sizes, ["label", "length"]).withColumn("shard", F.pmod(F.xxhash64("node", F.lit(1)), "shards").cast("int"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table["node"].to_numpy()
        order = np.argsort(nodes)  # hashes, so a random order
        exact = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)[order]
        exact = exact / np.abs(exact).max(axis=1, keepdims=True)
        exact = exact / np.sqrt(np.einsum("ij,ij->i", exact, exact))[:, None]
        body = pickle.dumps((nodes[order], table["copies"].to_numpy()[order], exact, build(exact.astype(np.float32))), protocol=5)
        return pa.table({**{k: table[k].slice(0, 1) for k in ("label", "length", "shard", "shards")}, "body": pa.array([body], pa.binary())})

    label = distinct.schema["label"].dataType.simpleString()
    packed = dealt.groupBy("label", "length", "shard").applyInArrow(pack, f"label {label}, length int, shard int, shards int, body binary").checkpoint()
    # Each shard meets every other of its label once, and itself.
    partner = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("partner")
    meetings = packed.select("label", "length", "shard", partner, "body").withColumns({"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")})
    links = meetings.select("label", "length", "low", "high", "shard", "body").groupBy("label", "length", "low", "high") \
        .applyInArrow(lambda table: _links(table, least), "node long, links long, next long").checkpoint()

    counts = links.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("links = 0").select(F.col("node").alias("a"), F.col("next").alias("b")))
    owners = distinct.select("node", "copies", "id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = owners.groupBy("component").agg(F.min("id").alias("component_id"))
    found = owners.join(smallest, "component").join(counts, "node", "left").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    out = rows.select("id", "node").join(found, "node", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
