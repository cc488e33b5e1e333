"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes. A token of one belongs with the tokens of the other that
it overlaps, and wherever tokens of both end at one byte, a group of tokens is complete. Both
follow from merging the two ascending lists of token ends.

The merge is cut into pieces of equal work by its diagonals: a binary search on each diagonal
finds how many ends of either list come before it, so every piece can be merged by itself,
however unequal the tokens are. Pieces emit their overlaps; a pair of equal ends that a cut
separates is noticed by the piece that follows, and groups are put together from all pieces.

How often two tokens meet is counted over documents. Documents encoded one after another form
a block, and only a block's distinct pairs are counted, looked up and sent back to it, so a
pair that nearly every document holds costs one row a block.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtrail.llm.tables import stored
from authtrail.llm.token_lengths import PATTERN, RANKS_FILE

PIECES_FILE = "piece_bpe_32k.model"
#: Steps of the merge in one piece.
PIECE_STEPS = 1 << 16
#: Characters of text that are aligned together; a longer text is aligned alone.
CHUNK_CHARACTERS = 1 << 19
#: Characters of text in a block of documents; the chunk that reaches them is its last.
BLOCK_CHARACTERS = 1 << 23

_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def piece_starts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How many values of ``a`` and of ``b`` the merge has taken after every ``steps`` steps.

    Both lists ascend; of equal values, that of ``a`` is taken first.
    """
    diagonal = np.arange(0, len(a) + len(b), steps)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low, diagonal - low


def merge_piece(a: np.ndarray, b: np.ndarray, i: int, i_end: int, j: int, j_end: int) -> tuple[np.ndarray, ...]:
    """Merge the ends a[i:i_end] and b[j:j_end].

    Returns the overlapping tokens (numbers in a, numbers in b) and the tokens that end
    together (numbers in a, numbers in b).
    """
    own_a, own_b = a[i:i_end], b[j:j_end]
    met_b = j + np.searchsorted(own_b, own_a, "left")
    met_a = i + np.searchsorted(own_a, own_b, "right")
    # An end of b equal to one of a that came before it closes a group and starts no new overlap.
    closes = (met_a > 0) & (a[met_a - 1] == own_b)
    overlaps = np.concatenate([np.arange(i, i_end), met_a[~closes]]), np.concatenate([met_b, np.arange(j, j_end)[~closes]])
    return *overlaps, met_a[closes] - 1, np.arange(j, j_end)[closes]


def align(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, ...]:
    """Overlaps and common ends, as for merge_piece, of two whole lists of ends; the last ends are equal."""
    starts = [np.append(cuts, size) for cuts, size in zip(piece_starts(a, b, steps), (len(a), len(b)), strict=True)]
    pieces = [merge_piece(a, b, *starts[0][k:k + 2], *starts[1][k:k + 2]) for k in range(len(starts[0]) - 1)]
    return tuple(np.concatenate(part) if part else np.zeros(0, np.int64) for part in (zip(*pieces) if pieces else ((),) * 4))


class _Tokenizers:
    """Both tokenizers, and the bytes and the printed number of each of their tokens."""

    def __init__(self, ranks_file: bytes, pieces_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces_file)
        size = self.second.get_piece_size()
        self.pieces = [
            bytes([int(self.second.id_to_piece(k)[3:-1], 16)]) if self.second.is_byte(k)
            else self.second.id_to_piece(k).replace("▁", " ").encode() for k in range(size)]
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(piece) for piece in self.pieces])
        for token, rank in ranks.items():
            self.lengths[0][rank] = len(token)
        printed = [f"{k}{mark}" for size, marks in zip(map(len, self.lengths), (",|", ",;"), strict=True) for mark in marks for k in range(size)]
        self.printed = np.array(printed, object)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Tokens of each text by both; none where the tokens' bytes are not those of the text."""
        first = [self.first.encode_ordinary(f" {text}") if text else [] for text in texts]
        second = self.second.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            data = f" {text}".encode()
            if not text or b"".join(map(self.pieces.__getitem__, second[k])) != data or self.first.decode_bytes(first[k]) != data:
                first[k], second[k] = [], []
        return first, second

    def aligned(self, texts: list[str], steps: int) -> pa.RecordBatch:
        """One row per text: the columns of _DOCUMENT, and its distinct pairs of overlapping tokens with their numbers."""
        tokens = self.encode(texts)
        ids = [np.fromiter((t for text in side for t in text), np.int64) for side in tokens]
        bounds = [np.cumsum([0, *map(len, side)]) for side in tokens]
        ends = [np.cumsum(lengths[side]) for lengths, side in zip(self.lengths, ids, strict=True)]
        link_a, link_b, last_a, last_b = align(*ends, steps)

        # In print, the tokens of a group follow one another: those of a, then those of b.
        closing = np.zeros(len(ids[0]), bool), np.zeros(len(ids[1]), bool)
        closing[0][last_a], closing[1][last_b] = True, True
        group = [np.cumsum(side) - side for side in closing]
        places = np.arange(len(ids[0])) + np.append(0, last_b + 1)[group[0]], np.arange(len(ids[1])) + np.append(last_a + 1, 0)[group[1]]
        order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        order[places[0]] = ids[0] + closing[0] * len(self.lengths[0])
        order[places[1]] = ids[1] + closing[1] * len(self.lengths[1]) + 2 * len(self.lengths[0])
        printed = self.printed[order].tolist()
        whole = bounds[0] + bounds[1]
        digests = [sha256("".join(printed[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(whole[:-1], whole[1:], strict=True)]

        document = np.searchsorted(bounds[0], link_a, "right") - 1
        codes = ids[0][link_a] << 32 | ids[1][link_b]
        order = np.lexsort((codes, document))
        document, codes = document[order], codes[order]
        new = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (document[1:] != document[:-1]))) if len(codes) else np.zeros(0, np.int64)
        offsets = pa.array(np.searchsorted(document[new], np.arange(len(texts) + 1)), pa.int32())
        groups = np.searchsorted(last_a, bounds[0])
        links = np.searchsorted(document, np.arange(len(texts) + 1))
        return pa.record_batch({
            "n_a": np.diff(bounds[0]), "n_b": np.diff(bounds[1]), "n_groups": np.diff(groups), "n_links": np.diff(links), "groups_sha256": digests,
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(codes[new])),
            "times": pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.append(new, len(codes))), pa.int32())),
        })


def _chunks(texts: list[str], limit: int) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def aligned_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts, groups and overlapping pairs of every row of ``docs`` (doc_id, text), stored.

    Both tokenizers read the text after a space. Returns doc_id; block, the number of a run of
    documents; n_a and n_b, the tokens of either; n_groups and n_links, the groups and the
    overlapping pairs; groups_sha256, a digest of the groups in print (``a1,a2|b1;a3|b2,b3``);
    and the distinct pairs (first token << 32 | second token) with the times each occurs.

    Null and empty texts have no tokens, nor have texts that a tokenizer does not give back
    byte by byte. ``tokenizer_folder`` holds RANKS_FILE and PIECES_FILE and defaults to the
    environment variable TOKENIZER_DIR. Only the Spark driver reads it.
    """
    folder, files = tokenizer_folder or os.environ["TOKENIZER_DIR"], []
    for name in (RANKS_FILE, PIECES_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)
    steps, chunk_characters, block_characters = PIECE_STEPS, CHUNK_CHARACTERS, BLOCK_CHARACTERS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _Tokenizers(*shared.value)
        block, characters = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            row = 0
            for texts in _chunks([text or "" for text in batch.column(1).to_pylist()], chunk_characters):
                done = tokenizers.aligned(texts, steps)
                known = [batch.column(0).slice(row, len(texts)), pa.array(np.full(len(texts), block))]
                yield pa.record_batch([*known, *done.columns], ["doc_id", "block", *done.schema.names])
                row, characters = row + len(texts), characters + sum(map(len, texts))
                if characters >= block_characters:
                    block, characters = block + 1, 0

    schema = f"doc_id long, block long, {_DOCUMENT}, pairs array<long>, times array<int>"
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema), "aligned-documents")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For every block the pairs it holds (block, pair), with the documents of the whole table that hold them, and best.

    ``best`` marks pairs whose first token meets no other token in more documents.
    """
    held = stored(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("held")), "block-pairs")
    counts = held.groupBy("pair").agg(F.sum("held").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return held.select("block", "pair").join(stored(counts.withColumn("best", F.col("documents") == most), "token-pairs"), "pair")


def with_pair_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add n_best, the overlaps whose pair is a best one, and count_sum, the documents of the pairs of all overlaps.

    A block's documents meet the counts of the block's pairs, each sent once however many of
    the documents hold it.
    """
    def add(documents: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        pair, n, best = (known[name].to_numpy()[order] for name in ("pair", "documents", "best"))
        lists, times = documents["pairs"].combine_chunks(), documents["times"].combine_chunks().flatten().to_numpy()
        place = np.searchsorted(pair, lists.flatten().to_numpy())
        bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        sums = [np.append(0, np.cumsum(times * values[place])) for values in (best.astype(np.int64), n)]
        documents = documents.drop_columns(["block", "pairs", "times"])
        for name, running in zip(("n_best", "count_sum"), sums, strict=True):
            documents = documents.append_column(name, pa.array(running[bounds[1:]] - running[bounds[:-1]]))
        return documents

    return aligned.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(add, f"doc_id long, {_DOCUMENT}, n_best long, count_sum long")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers fall together in every row of the table ``documents``."""
    aligned = aligned_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return with_pair_counts(aligned, pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
