"""Answer every context-length question from one exact histogram of encoded lengths.

Documents are encoded once and counted by length. With sums over the longer lengths, one row
per length then tells for that context limit how many documents fit, how many are cut, and
how many tokens remain; totals and quantiles follow from the same rows. The histogram has no
more rows than there are different lengths, however many documents there are.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtrail.llm.tables import stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths that share a task when sums over longer lengths are formed.
BLOCK_LENGTHS = 1024


def encoded_lengths(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Number of tokens of the column text, one row (tokens) per input row; 0 for null and empty texts.

    ``tokenizer_folder`` holds RANKS_FILE and defaults to the environment variable
    TOKENIZER_DIR. Only the Spark driver reads it.
    """
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("lengths", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            lengths = (len(encoding.encode_ordinary(text.as_py() or "")) for text in batch.column(0))
            yield pa.record_batch({"tokens": np.fromiter(lengths, np.int64, len(batch))})

    return docs.select("text").mapInArrow(encode, "tokens long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """What every context limit keeps, from the column tokens.

    Returns for each length that occurs, taken as the limit: documents of exactly that
    length; documents and tokens of longer ones (longer_documents, longer_tokens); kept_tokens
    when every document is cut at the limit; and fitting_share, the share of documents that
    fit, which makes the limit the quantile of that share. A limit between two lengths keeps
    what the shorter one does, and the difference for each longer document. The row of the
    greatest length holds the totals. No documents give no rows.
    """
    block = F.floor(F.col("tokens") / BLOCK_LENGTHS)
    histogram = stored(lengths.groupBy("tokens").agg(F.count("*").alias("documents")).withColumn("block", block), "length-histogram")
    sums = F.sum("documents"), F.sum(F.col("documents") * F.col("tokens"))
    beyond = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = histogram.groupBy("block").agg(sums[0].alias("n"), sums[1].alias("t")).select(
        "block", *[F.coalesce(F.sum(c).over(beyond), F.lit(0)).alias(f"{c}_beyond") for c in ("n", "t")],
        F.sum("n").over(Window.partitionBy()).alias("all_documents"), F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return histogram.join(blocks, "block").select(
        F.col("tokens").alias("context_limit"), "documents",
        (F.coalesce(sums[0].over(longer), F.lit(0)) + F.col("n_beyond")).alias("longer_documents"),
        (F.coalesce(sums[1].over(longer), F.lit(0)) + F.col("t_beyond")).alias("longer_tokens"), "all_documents", "all_tokens",
    ).select(
        "context_limit", "documents", "longer_documents", "longer_tokens",
        (F.col("all_tokens") - F.col("longer_tokens") + F.col("longer_documents") * F.col("context_limit")).alias("kept_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("fitting_share"))


def length_quantile(limits: DataFrame, share: float) -> int | None:
    """The shortest limit that at least ``share`` of the documents fit, from the rows of context_limits."""
    return limits.where(F.col("fitting_share") >= share).agg(F.min("context_limit")).first()[0]


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps of the table ``documents``."""
    return context_limits(encoded_lengths(spark.read.parquet(f"{folder}/documents.parquet")))
