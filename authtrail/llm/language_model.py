"""Score documents with a log-bilinear neural language model.

Every token belongs to a class: the most frequent words have one each, all other words share
classes by their last two letters, and the end of a text has its own. The model multiplies
two probabilities. The first is that of the token's class after the two classes before it,
from a log-bilinear network: each history position scales the vector of its class, their sum
is the prediction, and its product with the vector of a candidate class, plus a bias, is the
candidate's score. The second is that of the word within its class, from smoothed counts over
all training text.

The network is trained by noise-contrastive estimation, which tells real next classes from
ones drawn by frequency and so needs no sum over all classes. It starts on a small sample in
one task; then every task continues on its share of all training documents and the results
are averaged. For scoring, batched matrix products give the sum over all classes for each of
the possible histories once, so token probabilities add up to exactly 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.llm.tables import most_frequent, stored
from authtrail.llm.words import hash_words, text_chunks, word_bounds

#: Words with a class of their own, at most, and classes for all other words.
OWN_CLASSES, SHARED_CLASSES = 511, 256
CLASSES = OWN_CLASSES + SHARED_CLASSES + 1
END = CLASSES - 1
#: Stands for the end of a text among word hashes.
END_HASH = 0x5DEECE66D
WIDTH = 24
BATCH, NOISE, STEP = 512, 48, 0.08
#: Documents on which the network starts before all others are used.
STARTING_DOCUMENTS = 2_000
#: Added to every word's count.
SMOOTHING = 0.1
#: Words whose counts every task holds (16 bytes each); the rest are joined.
HELD_WORDS = 1 << 18

#: Bytes with ASCII letters in lower case: spellings of one word share its class.
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

Parameters = dict[str, np.ndarray]


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shared class of every token, the ends of texts included, and where each text starts."""
    starts, ends, first = word_bounds(data, bounds)
    last = np.where(ends - starts > 1, _LOWER[data[ends - 2]], 0).astype(np.int32) * 31 + _LOWER[data[ends - 1]]
    hashes = np.insert(hash_words(data, starts, ends), first[1:], np.uint64(END_HASH)).view(np.int64)
    shared = np.insert(OWN_CLASSES + last % SHARED_CLASSES, first[1:], END)
    return hashes, shared, first + np.arange(len(first))


def _lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the column text (word, class, n); class is its shared class."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_tokens(data, bounds)[:2] for _, data, bounds in text_chunks(batch.column(0))]
            if parts:
                hashes, shared = (np.concatenate(x) for x in zip(*parts, strict=True))
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"word": words, "class": shared[first].astype(np.int32), "n": n.astype(np.int64)})

    return docs.select("text").mapInArrow(count, "word long, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def new_parameters(frequencies: np.ndarray) -> Parameters:
    """A fresh network; ``frequencies`` of the classes give the noise and the first biases."""
    random = np.random.default_rng(7)
    noise = (frequencies + 1) / (frequencies + 1).sum()
    return {
        "history": random.normal(0, 0.1, (2 * CLASSES, WIDTH)).astype(np.float32),
        "target": random.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32),
        "bias": np.log(noise).astype(np.float32)[:, None],
    }


def _add_rows(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
    """One step of Adagrad on some rows of a table; gradients of repeated rows add up."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    total, rows = np.add.reduceat(gradient[order], starts, axis=0), rows[starts]
    squares[rows] += (total * total).mean(axis=1, keepdims=True)
    table[rows] += STEP * total / np.sqrt(squares[rows] + 1e-6)


def train_on(parameters: Parameters, noise: np.ndarray, classes: np.ndarray, squares: Parameters, random: np.random.Generator) -> None:
    """Noise-contrastive estimation over one run of classes, changing the parameters in place.

    Every batch shares one set of noise classes, so its scores are one matrix product.
    """
    history, target, bias = parameters["history"], parameters["target"], parameters["bias"]
    steps = np.cumsum(noise)
    log_noise = np.log(noise * NOISE).astype(np.float32)
    positions = random.permutation(np.arange(2, len(classes)))
    for begin in range(0, len(positions), BATCH):
        at = positions[begin:begin + BATCH]
        real = classes[at]
        before = np.concatenate([classes[at - 1], classes[at - 2] + CLASSES])
        predicted = history[before[:len(at)]] + history[before[len(at):]]
        drawn = np.minimum(np.searchsorted(steps, random.random(NOISE)), CLASSES - 1)
        score = (predicted * target[real]).sum(axis=1) + bias[real, 0] - log_noise[real]
        noise_score = predicted @ target[drawn].T + bias[drawn, 0] - log_noise[drawn]
        right = 1 / (1 + np.exp(np.clip(score, -30, 30)))
        wrong = -1 / (1 + np.exp(-np.clip(noise_score, -30, 30)))
        to_predicted = right[:, None] * target[real] + wrong @ target[drawn]
        rows = np.concatenate([real, drawn])
        _add_rows(target, squares["target"], rows, np.concatenate([right[:, None] * predicted, wrong.T @ predicted]))
        _add_rows(bias, squares["bias"], rows, np.concatenate([right, wrong.sum(axis=0)])[:, None])
        _add_rows(history, squares["history"], before, np.concatenate([to_predicted, to_predicted]))


def _train(docs: DataFrame, own: np.ndarray, noise: np.ndarray, start: Parameters) -> Parameters:
    """Continue training from ``start`` on every partition of ``docs`` and average the results by tokens."""
    shared = docs.sparkSession.sparkContext.broadcast((own, noise, start))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, noise, start = shared.value
        parameters = {k: v.copy() for k, v in start.items()}
        squares = {k: np.full((len(v), 1), 1.0, np.float32) for k, v in start.items()}
        random = np.random.default_rng(11)
        seen = 0
        for batch in batches:
            for _, data, bounds in text_chunks(batch.column(0)):
                hashes, classes, _ = _tokens(data, bounds)
                at, known = _lookup(own, hashes)
                classes = np.where(known & (classes != END), at, classes)
                train_on(parameters, noise, classes, squares, random)
                seen += len(classes)
        if seen:
            for name, table in parameters.items():
                weighted = (table.astype(np.float64) * seen).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(table)), pa.array(range(len(table)), pa.int64()),
                     pa.array(weighted, pa.list_(pa.float64())), pa.array([float(seen)] * len(table))], ["name", "row", "sums", "seen"])

    rows = docs.select("text").mapInArrow(learn, "name string, row long, sums array<double>, seen double")
    sums = [F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(WIDTH)]
    result = {k: v.copy() for k, v in start.items()}
    for row in rows.groupBy("name", "row").agg(F.sum("seen").alias("seen"), *sums).collect():
        table = result[row["name"]]
        table[row["row"]] = [row[f"s{k}"] / row["seen"] for k in range(table.shape[1])]
    return result


def log_sums(parameters: Parameters) -> np.ndarray:
    """For every pair of previous classes, the logarithm of the sum over all next classes."""
    sums = np.empty((CLASSES, CLASSES), np.float32)
    for before in range(CLASSES):
        predicted = parameters["history"][before] + parameters["history"][CLASSES:]
        scores = predicted @ parameters["target"].T + parameters["bias"][:, 0]
        top = scores.max(axis=1, keepdims=True)
        sums[before] = top[:, 0] + np.log(np.exp(scores - top).sum(axis=1))
    return sums


def class_log_probabilities(parameters: Parameters, sums: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's probability after the two before it; texts begin after two ends."""
    one, two = np.append(END, classes[:-1]), np.concatenate([[END, END], classes])[:len(classes)]
    one[first] = END
    two[first] = END
    two[first[first + 1 < len(classes)] + 1] = END
    by_one = parameters["history"][:CLASSES] @ parameters["target"].T
    by_two = parameters["history"][CLASSES:] @ parameters["target"].T
    return by_one[one, classes] + by_two[two, classes] + parameters["bias"][classes, 0] - sums[one, two]


def scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log-probability of every whole text under the model learned from the column text of ``training``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that training text has),
    train_tokens, base_score (smoothed word frequencies alone) and score, in powers of 10,
    one row per input row; rows are told apart by doc_id, and rows that repeat one are
    scored apart. A null or empty text is just its end.
    """
    counts = stored(word_counts(training), "word-counts")
    by_class = {row["class"]: row for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    total, distinct = (sum(row[k] for row in by_class.values()) for k in ("n", "words"))
    held = most_frequent(counts, "n", HELD_WORDS).toArrow().sort_by("word")
    words, n, shared_class = (held[k].to_numpy() for k in ("word", "n", "class"))
    of_words = np.flatnonzero(shared_class != END)
    own = np.sort(words[of_words[np.argsort(-n[of_words], kind="stable")[:OWN_CLASSES]]])
    at, is_own = _lookup(own, words)

    sizes, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for k, row in by_class.items():
        sizes[k], kinds[k] = row["n"], row["words"]
    np.subtract.at(sizes, shared_class[is_own], n[is_own])
    np.subtract.at(kinds, shared_class[is_own], 1)
    sizes[at[is_own]] = n[is_own]
    noise = (sizes + 1) / (sizes + 1).sum()

    start = _train(training.limit(STARTING_DOCUMENTS).coalesce(1), own, noise, new_parameters(sizes))
    parameters = _train(training, own, noise, start)
    within = np.log10(sizes + SMOOTHING * (kinds + 1))
    shared = docs.sparkSession.sparkContext.broadcast((words, n, own, parameters, log_sums(parameters), within))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n, own, parameters, sums, within = shared.value
        log_n = np.log10(n + SMOOTHING)
        for batch in batches:
            columns = {k: [] for k in ("n_tokens", "n_known", "counted", "within", "model", "rare")}
            for _, data, bounds in text_chunks(batch.column(1)):
                hashes, classes, first = _tokens(data, bounds)
                at, known = _lookup(words, hashes)
                in_own, is_own = _lookup(own, hashes)
                is_own &= classes != END
                classes = np.where(is_own, in_own, classes)
                shares = ~is_own & (classes != END)
                held_n = np.where(known, log_n[at] if len(log_n) else 0, 0)
                model = class_log_probabilities(parameters, sums, classes, first[:-1]) / math.log(10) - np.where(shares, within[classes], 0)
                for name, values in (("n_known", known), ("counted", held_n), ("within", np.where(shares, held_n, 0)), ("model", model)):
                    columns[name].append(np.add.reduceat(values, first[:-1], dtype=np.float64))
                columns["n_tokens"].append(np.diff(first))
                rare, ends = hashes[~known], np.append(0, np.cumsum(~known))[first]
                columns["rare"] += [rare[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)]
            rare = columns.pop("rare")
            flat = {k: np.concatenate(v or [np.zeros(0)]) for k, v in columns.items()}
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(flat["n_tokens"].astype(np.int64)), pa.array(flat["n_known"].astype(np.int64)),
                 pa.array(flat["counted"]), pa.array(flat["within"]), pa.array(flat["model"]),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rare)]).astype(np.int32)), pa.array(np.concatenate(rare or [np.zeros(0, np.int64)])))],
                ["doc_id", "n_tokens", "n_known", "counted", "within", "model", "rare"])

    # Words that tasks do not hold are looked up by a join; none of them is frequent.
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, counted double, within double, model double, rare array<long>"
    ).withColumn("_row", F.monotonically_increasing_id()), "held-scores")
    rare = texts.select("_row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    looked_up = rare.groupBy("_row").agg(
        F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_counted"))
    counted = F.coalesce("_counted", F.lit(0.0))
    return texts.drop("rare").join(looked_up, "_row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") + counted - F.col("n_tokens") * math.log10(total + SMOOTHING * (distinct + 1))).alias("base_score"),
        (F.col("model") + F.col("within") + counted).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all rows of the table ``documents``; a tenth of them, by a checksum of doc_id, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    return scored(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
