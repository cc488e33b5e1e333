"""Shuffle documents into shards by a computable permutation.

All rows are numbered in order of their ids. A Feistel network, a keyed permutation of the
numbers of an even count of bits, moves each row number to its place in the shuffle; a place
beyond the last row is put through again until it falls inside (cycle walking). Place p lies
in shard p mod shards at slot p div shards. Shards differ by one row at most, the same rows
and seed give the same shuffle, and the row at any shard and slot can be computed without
a lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.llm.tables import numbered
from authtrail.llm.words import mix

SHARDS = 40
ROUNDS = 6


def _half_bits(rows: int) -> int:
    return max(1, -(-int(max(rows - 1, 1)).bit_length() // 2))


def _feistel(x: np.ndarray, half: int, seed: int, backward: bool) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    for k in reversed(range(ROUNDS)) if backward else range(ROUNDS):
        key = np.uint64((seed * ROUNDS + k + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        if backward:
            left, right = right ^ (mix(left + key) & mask), left
        else:
            left, right = right, left ^ (mix(right + key) & mask)
    return (left << np.uint64(half)) | right


def permuted(numbers: np.ndarray, rows: int, seed: int = 0, backward: bool = False) -> np.ndarray:
    """The places of row numbers below ``rows`` in the shuffle, or with ``backward`` the rows at places."""
    half = _half_bits(rows)
    x = _feistel(np.asarray(numbers).astype(np.uint64), half, seed, backward)
    while (outside := x >= rows).any():
        x[outside] = _feistel(x[outside], half, seed, backward)
    return x.astype(np.int64)


def row_at(shard: int, slot: int, rows: int, shards: int = SHARDS, seed: int = 0) -> int:
    """Number of the row, in order of ids, that lies at a slot of a shard."""
    return int(permuted(np.array([slot * shards + shard]), rows, seed, backward=True)[0])


def sharded(docs: DataFrame, order: list, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add shard and slot to every row, replacing columns of these names.

    ``order`` numbers the rows; rows equal in all of it may change places. Shards are filled
    evenly whatever the ids, texts or sources are; an empty table stays empty.
    """
    # The row travels as one column, so its columns may have any names.
    kept = F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("doc")
    keys = {f"key_{k}": F.col(c) if isinstance(c, str) else c for k, c in enumerate(order)}
    placed = numbered(docs.select(kept, *[c.alias(name) for name, c in keys.items()]), list(keys), "shuffle", "row")
    rows = placed.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), rows, seed))

    return placed.withColumn("_place", place("row")).withColumns({
        "shard": (F.col("_place") % shards).cast("int"),
        "slot": F.floor(F.col("_place") / shards).cast("long"),
    }).select("doc.*", "shard", "slot")


def sharded_documents(docs: DataFrame) -> DataFrame:
    """Shuffle whole documents into shards; every row keeps its columns and gets shard and slot."""
    return sharded(docs, ["doc_id", F.xxhash64("text")])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every row of the table ``documents``, with its size and text checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
