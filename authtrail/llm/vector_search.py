"""Exact top-k search by inner product over bit-sliced vectors.

Vectors are dealt into blocks. In a block, every component is cut into slices: a bitmap per
bit, with one bit for each vector. A query's coarse scores for the whole block come from
adding slices with bitmap arithmetic, and are themselves bitmaps, one per bit of the score.
Going down from the most significant one finds the k-th best coarse score. What the slices
leave out is bounded, so all vectors that could still be among the best lie within a known
distance of it; only these are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NEIGHBOURS = 10
#: Vectors and queries that meet in one task at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 2048, 1024
#: Bits kept of a component, and of a query's component.
VECTOR_BITS, QUERY_BITS = 8, 8
#: Exact scores computed at a time.
EXACT_PAIRS = 1 << 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _bits_above(limit: int, kept: int) -> int:
    return max(0, int(limit).bit_length() - kept)


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words."""
    short = -bits.shape[-1] % 64
    bits = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, short)])
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


class _Sum:
    """Sum of bitmaps of different weights, kept as two bitmaps a bit at most until the end."""

    def __init__(self):
        self.waiting: list[list[np.ndarray]] = []

    def add(self, bitmap: np.ndarray, bit: int) -> None:
        while True:
            while len(self.waiting) <= bit:
                self.waiting.append([])
            if len(self.waiting[bit]) < 2:
                self.waiting[bit].append(bitmap)
                return
            a, b = self.waiting[bit]
            half = a ^ b
            self.waiting[bit] = [half ^ bitmap]
            bitmap, bit = (a & b) | (half & bitmap), bit + 1

    def slices(self) -> list[np.ndarray]:
        result, carry = [], None
        for bitmaps in self.waiting:
            bitmaps = bitmaps + ([carry] if carry is not None else [])
            carry = None
            if len(bitmaps) == 3:
                a, b, c = bitmaps
                result.append(a ^ b ^ c)
                carry = (a & b) | ((a ^ b) & c)
            elif len(bitmaps) == 2:
                result.append(bitmaps[0] ^ bitmaps[1])
                carry = bitmaps[0] & bitmaps[1]
            else:
                result.append(bitmaps[0] if bitmaps else None)
        return [x for x in [*result, carry]]


def best_in_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best vectors of a block for every query, but not the query's own: query id, id and score.

    All components are integers. Equal scores go to the smaller id.
    """
    low = vectors.min(axis=0)
    shift = _bits_above((vectors.max(axis=0) - low).max(), VECTOR_BITS)
    top = (1 << VECTOR_BITS) - 1
    coarse = ((vectors - low) >> shift).T
    slices = _bitmaps((coarse[:, None, :] >> np.arange(VECTOR_BITS)[None, :, None] & 1).astype(bool))
    size = np.abs(queries)
    drop = _bits_above(size.max(), QUERY_BITS)
    weights = size >> drop
    # Negative components add the complement of a slice instead, so nothing is ever subtracted.
    flip = np.where(queries < 0, _ALL, np.uint64(0))

    total = _Sum()
    for component in range(vectors.shape[1]):
        used = [(bit, np.where(weights[:, component] >> bit & 1, _ALL, np.uint64(0))[:, None]) for bit in range(QUERY_BITS)]
        used = [(bit, mask) for bit, mask in used if mask.any()]
        for place in range(VECTOR_BITS):
            signed = slices[component, place] ^ flip[:, component, None]
            for bit, mask in used:
                total.add(signed & mask, place + bit)
    empty = np.zeros((len(queries), slices.shape[-1]), np.uint64)
    score = [x if x is not None else empty for x in total.slices()]

    count = lambda bitmap: np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
    rows = _bitmaps(np.ones((1, len(vectors)), bool))
    equal, above, threshold = empty | rows, np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
    for bit in reversed(range(len(score))):
        ones = equal & score[bit]
        enough = above + count(ones) >= k + 1
        above = np.where(enough, above, above + count(ones))
        threshold |= enough.astype(np.int64) << bit
        equal = np.where(enough[:, None], ones, equal & ~score[bit])

    # What a coarse score leaves out: low bits of the vectors, and of the query.
    open_bits = size.sum(axis=1) * ((1 << shift) - 1) + ((size - (weights << drop)).sum(axis=1) * top << shift)
    threshold = np.maximum(0, threshold - (open_bits >> (shift + drop)) - 1)
    equal, greater = empty | rows, empty.copy()
    for bit in reversed(range(len(score))):
        wanted = np.where(threshold >> bit & 1, _ALL, np.uint64(0))[:, None]
        greater |= equal & score[bit] & ~wanted
        equal &= ~(score[bit] ^ wanted)
    possible = np.unpackbits((greater | equal).view(np.uint8), axis=1, bitorder="little", count=len(vectors))
    query, row = np.nonzero(possible)
    exact = np.concatenate([np.zeros(0, np.int64)] + [
        np.einsum("ij,ij->i", queries[query[i:i + EXACT_PAIRS]], vectors[row[i:i + EXACT_PAIRS]]) for i in range(0, len(query), EXACT_PAIRS)])
    other = query_ids[query] != ids[row]
    query, row, exact = query[other], row[other], exact[other]
    order = np.lexsort((ids[row], -exact, query))
    query, row, exact = query[order], row[order], exact[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[best]], ids[row[best]], exact[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """For every query vector the k others of the highest inner product (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and components, an array of integers; queries are the rows that
    ``is_query`` picks. Ties go to the smaller vec_id. Only vectors of the same length meet.
    Null ids and null or empty arrays take no part; with fewer than k others, all are returned.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("components") > 0)).select("vec_id", "components", F.size("components").alias("width"))
    sizes = usable.agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries")).first()
    blocks, query_blocks = -(-sizes["n"] // BLOCK_VECTORS) or 1, -(-sizes["queries"] // BLOCK_QUERIES) or 1
    own_block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = usable.select("*", F.lit(False).alias("asks"), own_block(blocks).alias("block"), every(query_blocks).alias("query_block")).union(
        usable.where(is_query).select("*", F.lit(True), every(blocks), own_block(query_blocks)))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        components = table["components"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = (np.zeros(0, np.int64),) * 3
        if asks.any() and not asks.all():
            found = best_in_block(components[~asks], ids[~asks], components[asks], ids[asks], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = met.groupBy("width", "block", "query_block").applyInArrow(search, "query_id long, vec_id long, score long")
    ranked = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of the table ``embeddings`` for each hundredth id.

    Components are scaled by 1024 and rounded down. Vectors with null, infinite or missing
    numbers take no part.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(F.forall("embedding", number))
    return nearest(vectors.select("vec_id", scaled.alias("components")), F.col("vec_id") % 100 == 0)
