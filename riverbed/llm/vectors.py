"""Near-duplicate embeddings through navigable small-world graphs.

Vectors are only compared under the same label. Each label's vectors are split into
shards of bounded size, every shard gets a hierarchical graph, and every vector of the
label searches every shard. A sample of exact answers audits the recall, and beams
widen until it is high enough; a vector whose beam is full of links is compared with
its whole shard. Links are decided in double precision.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.components import class_ids, stored
from riverbed.session import ship_package

COSINE = 0.93
SHARD_VECTORS = 20_000
NEIGHBOURS = 16
BEAM = 32
RECALL = 0.99
AUDITED = 100
_LAYER_RATIO = 16
_BATCH = 1024


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors.

    Every layer links a random sixteenth of the layer below. A search walks down from
    the smallest layer and starts each layer at what it found above.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.vectors = vectors.astype(np.float32)
        order = np.random.default_rng(seed).permutation(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > 2 * _LAYER_RATIO:
            sizes.append(sizes[-1] // _LAYER_RATIO)
        self.order = order
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self.layers.append(np.full((len(vectors), 2 * NEIGHBOURS), -1, dtype=np.int32))
            begin = 0
            while begin < size:
                batch = order[begin : min(size, max(2 * begin, _LAYER_RATIO), begin + _BATCH)]
                self._insert(batch, order[:begin])
                begin += len(batch)

    def _insert(self, batch: np.ndarray, present: np.ndarray) -> None:
        """Link new nodes with near ones, those of the same batch included."""
        links = self.layers[-1]
        queries = self.vectors[batch]
        near = queries @ queries.T
        np.fill_diagonal(near, -np.inf)
        count = min(2 * NEIGHBOURS, len(batch))
        own = np.argpartition(-near, count - 1, axis=1)[:, :count]
        found, score = batch[own], np.take_along_axis(near, own, 1)
        if len(present):
            old, old_score = self.search(queries, BEAM)
            found, score = np.hstack([found, old]), np.hstack([score, old_score])
        links[batch, :NEIGHBOURS] = self._spread_out(found, score, NEIGHBOURS)
        chosen = links[batch, :NEIGHBOURS]
        source = np.repeat(batch, NEIGHBOURS)[chosen.ravel() >= 0]
        target = chosen.ravel()[chosen.ravel() >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), counts.max() if len(nodes) else 0), -1, dtype=np.int64)
        back[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
        for at in range(0, len(nodes), _BATCH):
            node = nodes[at : at + _BATCH]
            wanted = np.sort(np.hstack([links[node], back[at : at + _BATCH]]), axis=1)
            wanted[:, 1:][wanted[:, 1:] == wanted[:, :-1]] = -1
            score = np.einsum("nkd,nd->nk", self.vectors[wanted], self.vectors[node])
            score[wanted < 0] = -np.inf
            links[node] = self._spread_out(wanted, score, 2 * NEIGHBOURS)

    def _spread_out(self, found: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
        """Of each row the nearest nodes, preferring those not nearer to one already taken."""
        width = min(found.shape[1], 2 * most)
        order = np.argsort(-score, axis=1, kind="stable")[:, :width]
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        valid = np.isfinite(score)
        vectors = self.vectors[found]
        mutual = vectors @ vectors.transpose(0, 2, 1)
        taken = np.zeros(found.shape, dtype=bool)
        for k in range(width):
            hidden = (taken & (mutual[:, k, :] > score[:, k, None])).any(axis=1)
            taken[:, k] = valid[:, k] & ~hidden
        rank = np.argsort(~taken * 2 + ~valid * 2, axis=1, kind="stable")[:, :most]
        result = np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(found, rank, 1), -1)
        return np.pad(result, ((0, 0), (0, most - result.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes that a walk finds for each query, and their cosines."""
        nodes = np.full((len(queries), 1), self.order[0])
        for number, links in enumerate(self.layers):
            nodes, scores = self._walk(links, queries, nodes, beam if number == len(self.layers) - 1 else min(beam, 8))
        return nodes, scores

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        seen[:, -1] = True
        nodes = np.full((len(queries), beam), -1)
        nodes[:, : start.shape[1]] = start[:, :beam]
        seen[rows, nodes] = True
        scores = np.einsum("nkd,nd->nk", self.vectors[nodes], queries)
        scores[nodes < 0] = -np.inf
        done = nodes < 0
        live = np.arange(len(queries))
        while len(live):
            open_scores = np.where(done[live], -np.inf, scores[live])
            pick = np.argsort(-open_scores, axis=1)[:, :4]
            usable = np.isfinite(np.take_along_axis(open_scores, pick, 1))
            done[live[:, None], pick] = True
            near = np.where(usable[:, :, None], links[nodes[live[:, None], pick]], -1).reshape(len(live), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[live[:, None], near]] = -1
            seen[live[:, None], near] = True
            fresh = np.einsum("nkd,nd->nk", self.vectors[near], queries[live])
            fresh[near < 0] = -np.inf
            all_nodes, all_scores = np.hstack([nodes[live], near]), np.hstack([scores[live], fresh])
            best = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            nodes[live] = np.take_along_axis(all_nodes, best, 1)
            scores[live] = np.take_along_axis(all_scores, best, 1)
            done[live] = np.take_along_axis(np.hstack([done[live], near < 0]), best, 1)
            live = live[~done[live].all(axis=1)]
        return nodes, scores

    def within(self, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and node with at least ``cosine``, found with beams that pass the audit."""
        queries = queries.astype(np.float32)
        audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
        expected = (queries[audited] @ self.vectors.T >= cosine).sum()
        beam = BEAM
        while beam < len(self.vectors):
            if self._pairs(queries[audited], cosine, beam)[0].size >= RECALL * expected:
                return self._pairs(queries, cosine, beam)
            beam *= 2
        return self._exact(queries, np.arange(len(queries)), cosine)

    def _pairs(self, queries: np.ndarray, cosine: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for at in range(0, len(queries), _BATCH):
            nodes, scores = self.search(queries[at : at + _BATCH], beam)
            full = (scores >= cosine).all(axis=1)
            row, column = np.nonzero((scores >= cosine) & ~full[:, None])
            found += [(row + at, nodes[row, column]), self._exact(queries, np.flatnonzero(full) + at, cosine)]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _exact(self, queries: np.ndarray, rows: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        found = [(rows[:0], rows[:0])]
        for at in range(0, len(rows), _BATCH):
            row, node = np.nonzero(queries[rows[at : at + _BATCH]] @ self.vectors.T >= cosine)
            found.append((rows[at + row], node))
        return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("node")
    units = _units(_matrix(table))
    graph = pickle.dumps((SmallWorld(units), units, table.column("node").to_numpy(), table.column("n").to_numpy()))
    return pa.table({**{k: table.column(k).slice(0, 1) for k in ("label", "size", "shards", "shard")}, "graph": pa.array([graph], pa.binary())})


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the links ``a``-``b`` connect."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            moved = label != np.arange(len(label))
            return nodes[moved], nodes[label[moved]]
        label = least


def _search(cosine: float):
    def run(graphs: pa.Table, asked: pa.Table) -> pa.Table:
        graph, units, nodes, copies = pickle.loads(graphs.column("graph")[0].as_py())
        own, queries = asked.column("node").to_numpy(), _units(_matrix(asked))
        row, node = graph.within(queries, cosine - 1e-5)
        exact = np.einsum("nd,nd->n", queries[row], units[node]) >= cosine
        row, node = row[exact & (own[row] != nodes[node])], node[exact & (own[row] != nodes[node])]
        links = np.bincount(row, copies[node], minlength=len(own)).astype(np.int64)
        left, right = _forest(own[row], nodes[node])
        none = np.zeros(len(left), dtype=np.int64)
        other = pa.concat_arrays([pa.nulls(len(own), pa.int64()), pa.array(right)])
        return pa.table({"a": np.concatenate([own, left]), "b": other, "links": np.concatenate([links, none])})

    return run


def link_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = COSINE,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Vectors that are null, zero or hold null or non-finite numbers link with nothing,
    nor do vectors without a label or vectors of different lengths. Returns one row per
    input row: the id, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable by links, its own included) and ``kept``, whether the two are equal.
    """
    ship_package(table.sparkSession)
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)), F.xxhash64("label", "vector")))
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("id").alias("first"), F.count(F.lit(1)).alias("n")
    )
    distinct = stored(distinct.withColumn("size", F.size("vector")), "vectors")
    shards = distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).cast("int").alias("shards"))
    placed = distinct.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
    placed = placed.select("label", "size", "shards", "shard", "node", "vector", "n")
    kind = table.schema[label_col].dataType.simpleString()
    graphs = stored(
        placed.groupBy("label", "size", "shard").applyInArrow(_build, f"label {kind}, size int, shards int, shard int, graph binary"), "graphs"
    )
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    keys = ["label", "size", "shard", "block"]
    asked = placed.withColumnRenamed("shard", "block").withColumn("shard", every)
    found = graphs.withColumn("block", every).groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search(cosine), "a long, b long, links long")
    found = stored(found, "links")
    classes = class_ids(distinct.select("node", "first", "n"), found.where("b is not null").select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = distinct.select("node", "n").join(links, "node").join(classes, "node")
    component = F.coalesce("class_id", "id")
    return rows.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("links") + F.col("n") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
