"""Approximate nearest neighbours with balanced posting lists.

Centroids come from a bounded sample, split in halves again and again so that
lists stay balanced. They sit in memory with a graph of their neighbours, which
is searched best first. A vector goes to its nearest list and to every other
that is almost as near; a query reads the lists whose centroids are within a
ratio of the nearest. Distances of what the lists hold are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grouprank.llm.tables import stored

SAMPLE = 32_768
LIST_SIZE = 320
MOST_LISTS = 4096
SHARD_ROWS = 20_000
QUERY_BLOCK = 5_000
ROWS_PER_TASK = 2_000


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 5) -> np.ndarray:
    """Means of at least ``lists`` equal parts (if the sample has as many rows), by repeated two-means halving."""
    rng, parts = np.random.default_rng(seed), [np.arange(len(sample))]
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            points, middle = sample[part], len(part) // 2
            a, b = points[rng.choice(len(part), 2, replace=False)]
            for _ in range(6):
                order = np.argsort(points @ (a - b), kind="stable")
                b, a = points[order[:middle]].mean(0), points[order[middle:]].mean(0)
            halves += [part[order[:middle]], part[order[middle:]]]
        parts = halves
    return np.array([sample[part].mean(0) for part in parts])


class CentroidGraph:
    """Centroids linked to their nearest ones, in both directions."""

    def __init__(self, centroids: np.ndarray, degree: int = 16):
        self.centroids = centroids
        square = (centroids**2).sum(1)
        near = np.argsort(square[:, None] + square - 2 * centroids @ centroids.T, axis=1)[:, 1 : degree + 1]
        links = [set(row) for row in near.tolist()]
        for node, row in enumerate(near.tolist()):
            for other in row:
                links[other].add(node)
        self.links = [np.array(sorted(link), int) for link in links]
        self.entries = np.arange(0, len(centroids), max(1, len(centroids) // 32))

    def search(self, vector: np.ndarray, ratio: float, slack: float = 0.03) -> list[int]:
        """Centroids within ``ratio`` of the nearest one's distance; the walk goes on a little beyond."""
        distance = np.sqrt(((self.centroids[self.entries] - vector) ** 2).sum(1))
        heap = [(d, n) for d, n in zip(distance.tolist(), self.entries.tolist())]
        heapq.heapify(heap)
        seen, found, best = np.zeros(len(self.centroids), bool), [], heap[0][0]
        seen[self.entries] = True
        while heap:
            d, node = heapq.heappop(heap)
            if d > best * max(ratio, 1 + slack):
                break
            found.append((d, node))
            new = self.links[node]
            new = new[~seen[new]]
            if len(new):
                seen[new] = True
                distance = np.sqrt(((self.centroids[new] - vector) ** 2).sum(1))
                best = min(best, float(distance.min()))
                for item in zip(distance.tolist(), new.tolist()):
                    heapq.heappush(heap, item)
        return [node for d, node in found if d <= best * ratio]


def _assign(graph: CentroidGraph, ratio: float, shards: int):
    """A row for each vector and shard, with the lists of that shard it belongs to."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shard, lists = [], [], []
            for row, vector in enumerate(batch.column("vector").to_pylist()):
                own: dict[int, list[int]] = {}
                for node in graph.search(np.array(vector), ratio):
                    own.setdefault(node % shards, []).append(node)
                rows += [row] * len(own)
                shard += own.keys()
                lists += own.values()
            taken = batch.take(pa.array(rows, pa.int64()))
            columns = [*taken.columns, pa.array(shard, pa.int32()), pa.array(lists, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, [*taken.schema.names, "shard", "lists"])

    return assign


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _members(column: pa.ChunkedArray) -> dict[int, list[int]]:
    members: dict[int, list[int]] = {}
    for row, lists in enumerate(column.to_pylist()):
        for node in lists:
            members.setdefault(node, []).append(row)
    return members


def _search_shard(k: int):
    """The ``k`` + 1 nearest distinct vectors of a shard for each query of a block."""

    def search(queries: pa.Table, postings: pa.Table) -> pa.Table:
        out: list[tuple[int, list[int], float]] = []
        if queries.num_rows and postings.num_rows:
            wanted, held = _matrix(queries.column("vector")), _matrix(postings.column("vector"))
            ids, names = postings.column("ids").to_pylist(), queries.column("name").to_pylist()
            least, content = np.array([i[0] for i in ids]), _members(postings.column("lists"))
            square = (held**2).sum(1)
            content = {node: np.array(rows) for node, rows in content.items()}
            for q, lists in enumerate(queries.column("lists").to_pylist()):
                if q % 64 == 0:  # squared distances up to rounding, without the query's own square
                    rough = square - 2 * wanted[q : q + 64] @ held.T
                rows = [content[node] for node in lists if node in content]
                if rows:
                    rows = np.unique(np.concatenate(rows))
                    near = rough[q % 64][rows]
                    if len(rows) > k + 1:
                        limit = np.partition(near, k)[k]
                        rows = rows[near <= limit + 1e-9 * (1 + abs(limit) + (wanted[q] ** 2).sum())]
                    distance = np.sqrt(((held[rows] - wanted[q]) ** 2).sum(1))
                    for at in np.lexsort((least[rows], distance))[: k + 1]:
                        out.append((names[q], ids[rows[at]], float(distance[at])))
        names, ids, scores = zip(*out) if out else ([], [], [])
        return pa.table({"name": pa.array(names, pa.int64()), "ids": pa.array(ids, pa.list_(pa.int64())), "score": pa.array(scores, pa.float64())})

    return search


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
    boundary_ratio: float = 1.01, search_ratio: float = 1.18,
) -> DataFrame:
    """``query_id, rank, id_col, score``: each query's ``k`` nearest other rows by Euclidean distance.

    ``is_query`` picks the queries by the columns of ``vectors``. Ties go to the smaller
    id. Vectors that are null, zero, of another length than most or hold null
    or non-finite components take no part. Equal vectors are searched once;
    their ``k`` + 1 smallest ids stand for all, as no query can need more.
    Higher ratios raise recall and work. An empty table gives an empty result.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    source = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    source = source.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    size = source.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    source = stored(source.where(F.size("vector") == (size.n if size else 0)))
    order = Window.partitionBy("vector").orderBy("id")
    few = source.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = stored(few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    total = distinct.count()
    if not total:
        return source.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score"))

    part = F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(1 << 20)) < int((1 << 20) * min(1.0, SAMPLE / total))
    sample = distinct.where(part).select("vector").limit(2 * SAMPLE).collect() or distinct.select("vector").limit(1).collect()
    sample = np.array([row.vector for row in sample])
    graph = CentroidGraph(balanced_centroids(sample, min(MOST_LISTS, -(-total // LIST_SIZE))))
    shards = max(1, total // SHARD_ROWS)

    named = stored(
        source.where("query").join(distinct.select("vector", F.element_at("ids", 1).alias("name")), "vector").select("id", "name", "vector")
    )
    queries = named.dropDuplicates(["name"]).select("name", "vector")
    blocks = 1 + named.count() // QUERY_BLOCK
    kind = "shard int, lists array<int>"
    queries = queries.mapInArrow(_assign(graph, search_ratio, shards), f"name long, vector array<double>, {kind}")
    queries = queries.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"))
    spread = distinct.repartition(1 + total // ROWS_PER_TASK)  # a walk through the graph costs far more than a row's bytes say
    postings = spread.mapInArrow(_assign(graph, boundary_ratio, shards), f"vector array<double>, ids array<bigint>, {kind}")
    postings = postings.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = queries.groupBy("shard", "block").cogroup(postings.groupBy("shard", "block")).applyInArrow(
        _search_shard(k), "name long, ids array<bigint>, score double"
    )
    best = Window.partitionBy("name").orderBy("score", F.element_at("ids", 1))
    found = found.distinct().withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    rows = named.select(F.col("id").alias("query_id"), "name").join(stored(found), "name")
    rows = rows.withColumn(id_col, F.explode("ids")).where(F.col(id_col) != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", id_col))
    return rows.select("query_id", rank.alias("rank"), id_col, "score").where(F.col("rank") <= k)
