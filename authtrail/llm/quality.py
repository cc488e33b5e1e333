"""Quality classifier: perplexity under an n-gram model of trusted text.

A character n-gram model with interpolated modified Kneser-Ney smoothing is trained on
documents labelled as good. Text that does not read like them - tables flattened to lines,
words glued to symbols, shouted or endlessly repeated words - gets a high perplexity. A
document is rejected when its perplexity is above a quantile of what other trusted documents
of its language get.

Counting and smoothing are joins of tables sharded by n-gram: every order's counts meet the
totals of their histories and the probabilities of the next lower order. All letters of all
scripts are told apart. Half of the trusted documents are counted, the other half set the
thresholds. The finished model has a row for every different n-gram counted; their number depends
on the languages and soon hardly grows with the documents. Every task holds it and looks up the
n-grams of its documents in place, so those of the other documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.llm.tables import stored, with_ids, without_ids
from authtrail.llm.words import hash_ngrams

ORDER = 4
#: Share of trusted documents of a language that a threshold accepts.
ACCEPTED_SHARE = 0.999
#: Trusted documents a language needs for a threshold of its own.
LEAST_TRUSTED = 200
#: Symbols of average text added to every document, so that a few odd letters decide nothing.
PRIOR_SYMBOLS = 60
#: No symbol counts as less likely than this, so that a key or a foreign name decides little.
LEAST_PROBABILITY = 1 / 1000
#: Characters scored at a time.
CHUNK_CHARACTERS = 1 << 18


@dataclass
class Model:
    """For each order, from 1: sorted hashes of its n-grams with their log-probabilities, and of their histories with the log-weight of the order below."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    histories: list[tuple[np.ndarray, np.ndarray]]
    unknown: float


def _letters(text: str | None) -> np.ndarray:
    """Code points of a text, with one digit for all: which number a text holds says nothing of its quality."""
    letters = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((letters >= ord("0")) & (letters <= ord("9")), np.uint32(ord("0")), letters)


def _grams(letters: np.ndarray, size: int, ends: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams of ``size`` letters that end at the given places."""
    if not size:
        return np.zeros(len(ends), np.uint64)
    return hash_ngrams(letters, size)[ends - size + 1]


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Letters of some texts, the places where an n-gram of full length ends, and the text of each of these.

    Short texts come together and long ones in pieces, so a chunk has about CHUNK_CHARACTERS.
    """
    waiting, size = [], 0
    for row, text in enumerate(texts):
        letters = _letters(text.as_py())
        for start in range(0, len(letters) - ORDER + 1, CHUNK_CHARACTERS):
            piece = letters[start:start + CHUNK_CHARACTERS + ORDER - 1]
            waiting.append((row, piece))
            size += len(piece)
            if size >= CHUNK_CHARACTERS:
                yield _joined(waiting)
                waiting, size = [], 0
    if waiting:
        yield _joined(waiting)


def _joined(pieces: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(letters) for _, letters in pieces])
    whole = np.ones(sizes.sum(), bool)
    for k in range(ORDER - 1):
        whole[np.cumsum(sizes) - sizes + k] = False
    return np.concatenate([letters for _, letters in pieces]), np.flatnonzero(whole), np.repeat([row for row, _ in pieces], sizes - ORDER + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different n-gram of some texts for each order, with its count, its history and its last letters."""
    for batch in batches:
        for letters, ends, _ in _chunks(batch.column(0)):
            for size in range(ORDER, 0, -1):
                gram, first, n = np.unique(_grams(letters, size, ends), return_index=True, return_counts=True)
                parts = gram, _grams(letters, size - 1, ends[first] - 1), _grams(letters, size - 1, ends[first])
                yield pa.record_batch({"size": np.full(len(gram), size, np.int32), "n": n} | {
                    name: part.view(np.int64) for name, part in zip(("gram", "history", "ending"), parts, strict=True)})


def train(trusted: DataFrame) -> Model:
    """Estimate the model on the column text of ``trusted``.

    Orders below the highest count in how many different longer n-grams an n-gram is the end.
    Each order has three discounts, for n-grams seen once, twice and more often; what they take
    from a history's n-grams goes to the order below.
    """
    counts = stored(trusted.select("text").mapInArrow(_count, "size int, n long, gram long, history long, ending long").groupBy(
        "size", "gram", "history", "ending").agg(F.sum("n").alias("n")), "letter-ngrams")
    levels = {ORDER: counts.where(F.col("size") == ORDER)}
    for size in range(ORDER - 1, 0, -1):
        longer = counts.where(F.col("size") == size + 1).groupBy(F.col("ending").alias("gram")).agg(F.count("*").alias("n"))
        levels[size] = counts.where(F.col("size") == size).drop("n").join(longer, "gram")

    letters = levels[1].count()
    model = Model([], [], -np.log(letters + 1))
    lower = None
    for size in range(1, ORDER + 1):
        level = levels[size]
        seen = {row["n"]: row["count"] for row in level.where("n <= 4").groupBy("n").count().collect()}
        n1, n2, n3, n4 = (max(1, seen.get(k, 0)) for k in range(1, 5))
        share = n1 / (n1 + 2 * n2)
        once, twice, more = np.clip([1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], 0, [1, 2, 3]).tolist()
        taken = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        histories = level.groupBy("history").agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("spare"))
        below = F.lit(1 / (letters + 1))
        if lower is not None:
            level, below = level.join(lower.select(F.col("gram").alias("ending"), F.col("p").alias("below")), "ending"), F.col("below")
        level = level.join(histories, "history").select("gram", ((F.col("n") - taken) / F.col("total") + F.col("spare") * below).alias("p"))
        lower = stored(level, "letter-model")
        for part, rows in ((model.grams, lower), (model.histories, histories.select("history", "spare"))):
            table = rows.toArrow()  # bounded by the runs of letters that occur in the languages
            keys, values = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
            order = np.argsort(keys)
            part.append((keys[order], np.log(np.maximum(values[order], 1e-9)).astype(np.float32)))
    return model


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the keys in a table, and which keys it has."""
    if not len(table[0]):
        return np.zeros(len(keys)), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    known = table[0][place] == keys
    return np.where(known, table[1][place], 0.0), known


def log_probabilities(letters: np.ndarray, ends: np.ndarray, model: Model) -> np.ndarray:
    """Natural logarithm of the probability, LEAST_PROBABILITY at least, of the letters at ``ends`` after the ORDER - 1 before each."""
    different, first, copies = np.unique(_grams(letters, ORDER, ends), return_index=True, return_inverse=True)
    result, open_ = np.zeros(len(different)), np.arange(len(different))
    for size in range(ORDER, 0, -1):
        at = ends[first[open_]]
        found, known = _find(model.grams[size - 1], _grams(letters, size, at))
        result[open_] += np.where(known, found, _find(model.histories[size - 1], _grams(letters, size - 1, at - 1))[0])
        open_ = open_[~known]
    result[open_] += model.unknown
    return np.maximum(result, np.log(LEAST_PROBABILITY))[copies]


def log_likelihood(docs: DataFrame, model: Model) -> DataFrame:
    """Sum of log-probabilities and number of scored symbols of every text (doc_id, lang, log_p, symbols).

    The first symbols of a text, which lack a full history, are not scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_p, symbols = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for letters, ends, rows in _chunks(batch.column(2)):
                log_p += np.bincount(rows, log_probabilities(letters, ends, shared.value), len(batch))
                symbols += np.bincount(rows, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(log_p), pa.array(symbols)], ["doc_id", "lang", "log_p", "symbols"])

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(
        score, "doc_id long, lang string, log_p double, symbols long")


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity, threshold and verdict for every document.

    ``docs`` has doc_id, lang and text, ``labels`` has doc_id and quality (1 for trusted).
    Returns doc_id, lang, perplexity (per symbol), threshold and accepted, one row per input
    row. A language with few trusted documents, or none, is held to the threshold of all
    languages together. Empty and null texts have average perplexity and are accepted, and so
    is everything when no trusted document has text.
    """
    trusted = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    counted = F.pmod(F.hash(F.col("doc_id").cast("long")), F.lit(2)) == 0
    training = stored(trusted.where(counted), "trusted")
    scores = stored(log_likelihood(docs, train(with_ids(docs.where(counted), training))), "log-likelihood")

    held_out = trusted.where(~counted)
    reference = scores.where("symbols > 0").join(held_out, "doc_id", "left_semi")
    average = reference.agg(F.try_divide(F.sum("log_p"), F.sum("symbols"))).first()[0] or 0.0
    perplexity: Column = F.exp(-(F.col("log_p") + PRIOR_SYMBOLS * average) / (F.col("symbols") + PRIOR_SYMBOLS))
    scores, reference = (df.withColumn("perplexity", perplexity) for df in (scores, reference))
    quantile = F.percentile_approx("perplexity", ACCEPTED_SHARE, 10_000)
    overall = reference.agg(quantile).first()[0]
    limits = stored(reference.groupBy("lang").agg(quantile.alias("_limit"), F.count("*").alias("_n")).where(F.col("_n") >= LEAST_TRUSTED), "thresholds")
    limits = {row["lang"]: row["_limit"] for row in limits.collect()}
    threshold = F.lit(overall if overall is not None else float("inf"))
    for lang, limit in limits.items():
        threshold = F.when(F.col("lang").eqNullSafe(F.lit(lang)), F.lit(limit)).otherwise(threshold)
    accepted = F.expr("symbols = 0 or perplexity <= threshold")
    return scores.withColumn("threshold", threshold).withColumn("accepted", accepted).select("doc_id", "lang", "perplexity", "threshold", "accepted")


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with their columns unchanged. Rows without an id stay.

    Of several texts under one id, all stay if one is accepted.
    """
    rejected = stored(judged(docs, labels).groupBy("doc_id").agg(F.bool_or("accepted").alias("accepted")).where("not accepted"), "rejected")
    return without_ids(docs, rejected)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for every row of the table ``documents``, trusting those that ``labels`` calls good."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
