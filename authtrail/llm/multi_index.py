"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is assigned to the nearest of a set of centroids
of its own. A pair of centroids is a cell, so few centroids make many cells. A query visits
cells in order of the summed distance of its halves to the cell's centroids; a heap yields
them one by one, without sorting all pairs. The vectors found are ranked by their exact
distance.

How many vectors a query has to look at for a wanted recall depends on the data: far fewer than
all where vectors form tight clusters, a good part of all where distances hardly differ. So it
is measured: for a sample of queries the true neighbours are found among all vectors, and the
order of visits tells how deep they lie.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.llm.tables import sample_of, stored

NEIGHBOURS = 10
#: Share of the true neighbours to be found among the vectors visited.
RECALL = 0.95
#: Vectors that centroids are fitted on, and queries whose true neighbours are measured. All vectors are indexed.
TRAINING_VECTORS, MEASURED_QUERIES = 20_000, 200
#: Centroids of a half at most, which bounds the table of cells that every task holds.
MOST_CENTROIDS = 1024
#: Vectors, and queries, that meet in one task at a time.
BLOCK_ROWS = 8192
#: Distances computed at a time, and those of them computed exactly.
DISTANCES, EXACT_DISTANCES = 1 << 20, 1 << 16

_FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``, off by rounding errors."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def centroids(vectors: np.ndarray, count: int, passes: int = 12) -> np.ndarray:
    """Centroids of ``vectors``, moved to the mean of the vectors next to them a few times; ``count`` at most."""
    different = np.unique(vectors, axis=0)
    found = different[np.random.default_rng(0).permutation(len(different))[:count]]
    for _ in range(passes):
        nearest = squared_distances(vectors, found).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, start = np.unique(nearest[order], return_index=True)
        found[used] = np.add.reduceat(vectors[order], start) / np.diff(np.append(start, len(order)))[:, None]
    return found


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """The filled cells next to a query that hold ``wanted`` vectors together, nearest cell first.

    ``first`` and ``second`` are the distances of the query's halves to their centroids. The
    heap holds one cell for each first centroid reached: the nearest not yet visited.
    """
    by_first, by_second = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    first, second = first[by_first].tolist(), second[by_second].tolist()
    heap, cells, found = [(first[0] + second[0], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = by_first[i], by_second[j]
        if sizes[cell]:
            cells.append(cell)
            found += int(sizes[cell])
        if j + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return cells


def closest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k vectors nearest to each query but its own (query id, id, distance); equal ones by smaller id."""
    spare = k + 1 + len(ids) - len(np.unique(ids))
    found = []
    step = max(1, DISTANCES // max(1, len(vectors)))
    for start in range(0, len(queries), step):
        block = queries[start:start + step]
        rough = squared_distances(block, vectors)
        near = rough <= np.partition(rough, spare - 1, axis=1)[:, spare - 1:spare] + 1e-9 * (1 + np.abs(rough).max()) if spare < len(ids) else np.ones(rough.shape, bool)
        query, row = np.nonzero(near)
        exact = [np.sqrt(((block[query[i:i + EXACT_DISTANCES]] - vectors[row[i:i + EXACT_DISTANCES]]) ** 2).sum(axis=1)) for i in range(0, len(query), EXACT_DISTANCES)]
        found.append(_best(query_ids[start + query], ids[row], np.concatenate([np.zeros(0), *exact]), k))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _best(query: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest different ids of every query."""
    order = np.lexsort((distance, ids, query))
    order = order[query[order] != ids[order]]
    new = np.ones(len(order), bool)
    new[1:] = (query[order[1:]] != query[order[:-1]]) | (ids[order[1:]] != ids[order[:-1]])
    order = order[new]
    order = order[np.lexsort((ids[order], distance[order], query[order]))]
    order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
    return query[order], ids[order], distance[order]


@dataclass
class MultiIndex:
    """Indexed vectors (vec_id, vector, first, second), the centroids of both halves, and the vectors in each cell.

    ``repeated`` is the number of rows beyond one for each id.
    """

    rows: DataFrame
    halves: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    repeated: int


def _assigned(vectors: DataFrame, halves: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(halves)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                numbers = _matrix(batch.column(1))
                cut = shared.value[0].shape[1]
                codes = [squared_distances(part, half).argmin(axis=1).astype(np.int32)
                         for part, half in zip((numbers[:, :cut], numbers[:, cut:]), shared.value, strict=True)]
                yield pa.record_batch([*batch.columns, *map(pa.array, codes)], ["vec_id", "vector", "first", "second"])

    return vectors.mapInArrow(assign, "vec_id long, vector array<double>, first int, second int")


def build_index(vectors: DataFrame) -> MultiIndex | None:
    """Index every row of ``vectors`` (vec_id, vector) that has an id and numbers; None if there is none.

    Vectors that are null, zero, or hold null or non-finite numbers take no part. Shorter vectors
    are filled up with zeros. The number of centroids grows with the root of the number of vectors.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    numbers = F.col("vector").cast("array<double>")
    usable = vectors.select(F.col("vec_id").cast("long"), numbers.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    total, different, width = usable.agg(F.count("*"), F.count_distinct("vec_id"), F.max(F.size("vector"))).first()
    if not total:
        return None
    width = max(2, width)
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width)
    usable = usable.withColumn("vector", F.when(F.size("vector") == width, F.col("vector")).otherwise(filled))
    sample = _matrix(sample_of(usable, "vec_id", TRAINING_VECTORS).select("vector").toArrow()["vector"])
    count = int(np.clip(total ** 0.5 / 2, 1, MOST_CENTROIDS))
    halves = centroids(sample[:, :width // 2], count), centroids(sample[:, width // 2:], count)
    rows = stored(_assigned(usable, halves), "vector-index")
    filled_cells = rows.groupBy("first", "second").agg(F.count("*").alias("n")).toArrow()
    sizes = np.zeros((len(halves[0]), len(halves[1])), np.int64)
    sizes[filled_cells["first"].to_numpy(), filled_cells["second"].to_numpy()] = filled_cells["n"].to_numpy()
    return MultiIndex(rows, halves, sizes, total - different)


def vectors_to_visit(index: MultiIndex, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL) -> int:
    """How many vectors a query has to visit to meet the wanted share of its true neighbours.

    Measured on MEASURED_QUERIES queries, whose neighbours are looked for among all vectors.
    """
    sample = sample_of(index.rows.where(is_query), "vec_id", MEASURED_QUERIES).select("vec_id", "vector").toArrow()
    if not len(sample):
        return k
    ids, vectors = sample["vec_id"].to_numpy(), _matrix(sample["vector"])
    shared = index.rows.sparkSession.sparkContext.broadcast((ids, vectors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = closest(shared.value[1], shared.value[0], _matrix(batch.column(1)), batch.column(0).to_numpy(), k)
            yield pa.record_batch(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    true = _ranked(index.rows.select("vec_id", "vector").mapInArrow(search, _FOUND), k)
    true = true.join(index.rows.select("vec_id", "first", "second"), "vec_id").select("query_id", "first", "second").toArrow()
    if not len(true):
        return k
    cut, depths = index.halves[0].shape[1], []
    first, second = squared_distances(vectors[:, :cut], index.halves[0]), squared_distances(vectors[:, cut:], index.halves[1])
    place = {query: row for row, query in enumerate(ids.tolist())}
    for query, i, j in zip(*(true[name].to_pylist() for name in ("query_id", "first", "second")), strict=True):
        sums = first[place[query]][:, None] + second[place[query]]
        depths.append(int(index.sizes[sums <= sums[i, j]].sum()))
    return int(np.quantile(depths, recall, method="higher"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k nearest of every query, with their rank; an id found more than once counts as its nearest vector."""
    rank = F.expr("row_number() over (partition by query_id order by score, vec_id)")
    nearest = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _visits(index: MultiIndex, is_query: Column, wanted: int) -> DataFrame:
    """One row for each query and first centroid whose cells it visits, with the second centroids of these cells."""
    shared = index.rows.sparkSession.sparkContext.broadcast((index.halves, index.sizes))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (one, two), sizes = shared.value
        for batch in batches:
            vectors = _matrix(batch.column(1)) if len(batch) else np.zeros((0, one.shape[1] + two.shape[1]))
            first, second = squared_distances(vectors[:, :one.shape[1]], one), squared_distances(vectors[:, one.shape[1]:], two)
            for row in range(len(batch)):
                cells: dict[int, list[int]] = {}
                for i, j in visited_cells(first[row], second[row], sizes, wanted):
                    cells.setdefault(i, []).append(j)
                asked = pa.array(np.full(len(cells), row))
                yield pa.record_batch([*(column.take(asked) for column in batch.columns), pa.array(cells.keys(), pa.int32()),
                                       pa.array(cells.values(), pa.list_(pa.int32()))], ["vec_id", "vector", "first", "cells"])

    queries = index.rows.where(is_query).select("vec_id", "vector").repartition("vec_id")
    return stored(queries.mapInArrow(visit, "vec_id long, vector array<double>, first int, cells array<int>"), "visits")


def search_index(index: MultiIndex, is_query: Column, k: int = NEIGHBOURS, wanted: int | None = None) -> DataFrame:
    """The k nearest vectors found for each indexed vector that ``is_query`` picks (query_id, rank, vec_id, score).

    A query visits cells until they hold ``wanted`` vectors, by default as many as the wanted
    recall takes. A query never finds its own id; ties go to the smaller id. Vectors of one first
    centroid meet their queries in blocks, so neither a crowded cell nor a popular one is ever
    in one task as a whole.
    """
    wanted = max(wanted or vectors_to_visit(index, is_query, k), k + 1) + index.repeated
    visits = _visits(index, is_query, wanted)
    visitors = {row["first"]: row["n"] for row in visits.groupBy("first").agg(F.count("*").alias("n")).collect()}
    blocks = [(first, -(-int(index.sizes[first].sum()) // BLOCK_ROWS), -(-n // BLOCK_ROWS)) for first, n in visitors.items()]
    plan = F.broadcast(index.rows.sparkSession.createDataFrame(blocks or [(-1, 1, 1)], "first int, vector_blocks int, query_blocks int"))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    met = index.rows.join(plan, "first").select(
        "first", own("vector_blocks").alias("vector_block"), every("query_blocks").alias("query_block"), "vec_id", "vector", F.array("second").alias("cells"), F.lit(False).alias("asks"),
    ).union(visits.join(plan, "first").select("first", every("vector_blocks"), own("query_blocks"), "vec_id", "vector", "cells", F.lit(True)))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, vectors, lists = table["vec_id"].to_numpy(), _matrix(table["vector"]), table["cells"].combine_chunks()
        row, cell = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        order = np.lexsort((~asks[row], cell))
        row, cell = row[order], cell[order]
        found = []
        for members in np.split(row, np.flatnonzero(np.diff(cell)) + 1):
            asking = int(asks[members].sum())
            if 0 < asking < len(members):
                queries, others = members[:asking], members[asking:]
                found.append(closest(vectors[queries], ids[queries], vectors[others], ids[others], k))
        best = _best(*map(np.concatenate, zip(*found)), k) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best, strict=True)))

    return _ranked(met.groupBy("first", "vector_block", "query_block").applyInArrow(search, _FOUND), k)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found in the table ``embeddings`` for each hundredth id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    index = build_index(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return search_index(index, F.col("vec_id") % 100 == 0)
