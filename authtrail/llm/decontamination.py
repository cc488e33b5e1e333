"""Find documents that hold benchmark items, also with other names and numbers.

Texts are turned into templates: numbers, names and units of measure become typed
placeholders, all other words stay. Every run of eight template words of the benchmark is a
window, and documents are joined with items by window hash. Windows that follow one another in
both texts form a chain, also where words were added or left out between them. A document holds
an item if a chain has half of its windows, or a long passage of it word by word.

A question asked again with other parameters keeps its template, so the original values behind
the placeholders are compared as well: each value of the item has to stand for one value of
the document. An item found as a whole may have one exception, as two of its values may be equal by
accident; otherwise only windows count that are unaltered or agree with most others.

A capital at the start of a sentence may belong to a name or not, so every text is read in
three ways: with names inside sentences only, with every capitalised word as a name, and in lower
case, where no word counts as one. So items are found whose sentences begin with another name, and
items in text that is shouted or written in another case.

An item of fewer than eight words, or of hardly anything but placeholders, has no such windows. It
is looked for by its exact words, whatever their case and the punctuation around them.

A bitmap of fixed size drops nearly all document windows before the join. It lets none of the
benchmark's windows go, whatever the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.llm.tables import stored, without_ids
from authtrail.llm.words import hash_ngrams, hash_words, text_chunks, word_bounds

WINDOW_WORDS = 8
#: Words of a window that must not be placeholders.
LEAST_PLAIN = 4
#: Share of an item's windows that a document must hold, or number of windows in a row (20 words) whatever their share.
LEAST_SHARE, LONG_RUN = 0.5, 13
#: Share of its windows with which an item counts as found as a whole.
WHOLE_SHARE = 0.9
#: Words that may be added or left out at one place of an item.
MOST_SHIFT = 8
BITMAP_BITS = 24
#: Words of a document that are compared with an item at a time, more for very long items.
BLOCK_WORDS = 4096

#: Units of measure, currencies and time that count as units right after a number.
UNITS = (
    "mm cm m km in ft yd mi inches feet yards miles metres meters kilometres kilometers mg g kg lb lbs oz grams kilograms "
    "pounds ounces tons ml l litres liters gallons s sec min h hr hrs seconds minutes hours days weeks months years "
    "mph kph km/h % percent degrees usd eur gbp dollars euros cents"
).split()
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
#: Ways to read a text: names inside sentences only, all capitalised words as names, lower case.
INSIDE, CAPITALS, LOWERED = range(3)
#: With a number of words from 1 to WINDOW_WORDS added: exact windows of so many words.
EXACT = 2


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    return np.sort(hash_words(data, starts, ends))


_UNIT_HASHES = _unit_hashes()
_DIGIT, _NUMERIC, _STOP = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_DIGIT[48:58] = True
_NUMERIC[[*range(48, 58), *b".,:/-+$%()?!;"]] = True
_STOP[list(b".!?:;|\"'()")] = True
_INNER = np.ones(256, bool)
_INNER[list(b"\"'`.,:;!?()[]{}*_")] = False
#: Quotation marks that count as the plain ones.
_QUOTES = str.maketrans("“”„«»‘’‚", "\"\"\"\"\"'''")
#: Texts that are turned to lower case at a time.
LOWERED_TEXTS = 500


def _lowered(column: pa.Array, plain_quotes: bool = False) -> pa.Array:
    texts = (text and text.decode("utf-8", "replace").lower() for text in column.cast(pa.binary()).to_pylist())
    return pa.array([text.translate(_QUOTES) if text and plain_quotes else text or None for text in texts], pa.string())


def templates(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two template words and the original word hash of every word, whether it begins a sentence, and where each text starts.

    A number consists of digits and signs. A name begins with a capital A to Z; in the first
    template it does not begin a text, a line or a sentence. A unit follows a number.
    """
    starts, ends, first = word_bounds(data, bounds)
    words = hash_words(data, starts, ends)
    count = lambda marks: np.append(0, np.cumsum(marks[data], dtype=np.int32))
    digits, numeric = count(_DIGIT), count(_NUMERIC)
    number = (digits[ends] > digits[starts]) & (numeric[ends] - numeric[starts] == ends - starts)
    begins = np.ones(len(words), bool)
    if len(words):
        lines = np.append(0, np.cumsum(data == 10, dtype=np.int32))
        begins[1:] = _STOP[data[ends[:-1] - 1]] | (lines[starts[1:]] > lines[ends[:-1]])
        begins[first[:-1][first[:-1] < len(words)]] = True
    initial = data[starts]
    capital = (initial >= 65) & (initial <= 90)
    unit = np.zeros(len(words), bool)
    unit[1:] = number[:-1] & np.isin(words[1:], _UNIT_HASHES)
    unit[first[:-1][first[:-1] < len(words)]] = False
    inside, capitals = (np.select([number, unit, name], [NUMBER, UNIT, NAME], words) for name in (capital & ~begins, capital))
    return inside, capitals, words, begins, first


def _joined(template: np.ndarray, words: np.ndarray, begins: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words, slots (0 for plain words), word numbers and text starts, with numbers or names in a row as one.

    So "1 200" stands where "1200" stood and "Mary Ann" where "Alice" did.
    """
    single = begins | (template >= UNIT)
    single[1:] |= template[1:] != template[:-1]
    number = np.flatnonzero(single)
    within = np.arange(len(words)) - np.repeat(number, np.diff(np.append(number, len(words))))
    values = np.add.reduceat(words * (2 * within + 1).astype(np.uint64), number)
    return template[number], np.where(template[number] <= UNIT, values, np.uint64(0)), number, np.searchsorted(number, first)


def _windows(
    column: pa.Array, readings: tuple[int, ...], wanted: np.ndarray | None
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, reading, and position, first word, hash and slots of its windows that are in the bitmap (all without one)."""
    for row, data, bounds in text_chunks(column):
        inside, capitals, words, begins, first = templates(data, bounds)
        for reading in readings:
            if len(words) < WINDOW_WORDS:
                continue
            template, slots, number, starts = _joined(capitals if reading == CAPITALS else inside, words, begins, first)
            if len(template) < WINDOW_WORDS:
                continue
            hashes = hash_ngrams(template, WINDOW_WORDS)
            filled = np.append(0, np.cumsum(slots > 0))
            good = filled[WINDOW_WORDS:] - filled[:-WINDOW_WORDS] <= WINDOW_WORDS - LEAST_PLAIN
            for k in range(1, WINDOW_WORDS):
                cut = starts[1:-1] - k
                good[cut[(cut >= 0) & (cut < len(good))]] = False
            if wanted is not None:
                good &= wanted[hashes >> np.uint64(64 - BITMAP_BITS)]
            at = np.flatnonzero(good)
            text = np.searchsorted(starts, at, "right") - 1
            for i in np.unique(text):
                own = at[text == i]
                yield row + int(i), reading, own - starts[i], number[own] - first[i], hashes[own], slots[own[:, None] + np.arange(WINDOW_WORDS)]


def _exact_windows(
    column: pa.Array, lengths: tuple[int, ...] | None, wanted: np.ndarray | None
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``_windows``, for exact windows of the given lengths; without any, of WINDOW_WORDS or all words of a single text."""
    for row, data, bounds in text_chunks(column):
        starts, ends, first = word_bounds(data, bounds)
        if not len(starts):
            continue
        inner = np.append(np.flatnonzero(_INNER[data] & (data > 32)), len(data))
        begin, end = inner[np.searchsorted(inner, starts)], inner[np.searchsorted(inner, ends) - 1] + 1
        bare = begin >= ends
        words = hash_words(data, np.where(bare, starts, begin), np.where(bare, ends, end))
        for length in lengths or (min(WINDOW_WORDS, len(words)),):
            if len(words) < length:
                continue
            hashes = hash_ngrams(words, length)
            at = np.arange(len(hashes)) if wanted is None else np.flatnonzero(wanted[hashes >> np.uint64(64 - BITMAP_BITS)])
            text = np.searchsorted(first, at, "right") - 1
            at, text = at[at + length <= first[text + 1]], text[at + length <= first[text + 1]]
            for i in np.unique(text):
                own = at[text == i]
                yield row + int(i), EXACT + length, own - first[i], own - first[i], hashes[own], np.zeros((len(own), WINDOW_WORDS), np.uint64)


def _window_table(texts: DataFrame, wanted: np.ndarray | None, lengths: tuple[int, ...] = ()) -> DataFrame:
    """The windows of (id, text) as rows: id, reading, position, word, window, slots (0 for plain words).

    ``position`` counts template words, ``word`` the words of the text. With a bitmap there
    are also exact windows of the given lengths; without one, only of texts that have no others.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def windows(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        having = set()
        for column, readings in ((texts, (INSIDE, CAPITALS)), (_lowered(texts), (LOWERED,))):
            for found in _windows(column, readings, shared.value):
                having.add(found[0])
                yield found
        if lengths:
            yield from _exact_windows(_lowered(texts, plain_quotes=True), lengths, shared.value)
        elif shared.value is None:
            for row in set(range(len(texts))) - having:
                for found in _exact_windows(_lowered(texts.slice(row, 1), plain_quotes=True), None, None):
                    yield row, *found[1:]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(begin, LOWERED_TEXTS) for begin in range(0, len(batch), LOWERED_TEXTS)):
                for row, reading, position, word, window, slots in windows(part.column(1)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(part.column(0)[row], len(window)), pa.repeat(pa.scalar(reading, pa.int32()), len(window)),
                         pa.array(position.astype(np.int64)), pa.array(word.astype(np.int64)), pa.array(window.view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(np.arange(0, slots.size + 1, WINDOW_WORDS, dtype=np.int32)), pa.array(slots.ravel().view(np.int64)))],
                        ["id", "reading", "position", "word", "window", "slots"])

    return texts.mapInArrow(cut, "id long, reading int, position long, word long, window long, slots array<long>")


def _chains(at: np.ndarray, position: np.ndarray) -> Iterator[np.ndarray]:
    """Chains of windows that follow one another in document and item, the longest first, then the first in the document.

    Takes where each common window is in the document and in the item; yields their numbers.
    """
    shift = at - position
    order = np.lexsort((at, shift))
    order = order[np.append(True, (np.diff(at[order]) != 0) | (np.diff(shift[order]) != 0))]
    runs = np.split(order, np.flatnonzero((np.diff(at[order]) != 1) | (np.diff(shift[order]) != 0)) + 1)
    runs = sorted(((int(at[run[0]]), int(position[run[0]]), run) for run in runs), key=lambda x: x[:2])
    reach = int(position.max() - position.min()) + MOST_SHIFT
    while runs:
        chains = []
        for k, (begin, place, run) in enumerate(runs):
            best = len(run), -1, 0
            for i in range(k - 1, -1, -1):
                begin_before, place_before, before = runs[i]
                if begin - begin_before > reach:
                    break
                if abs(begin - place - begin_before + place_before) <= MOST_SHIFT and place > place_before:
                    common = max(0, begin_before + len(before) - begin, place_before + len(before) - place)
                    if common < len(run):
                        best = max(best, (chains[i][0] + len(run) - common, i, common))
            chains.append(best)
        k = max(range(len(runs)), key=lambda k: (chains[k][0], -k))
        chain, used = [], set()
        while k >= 0:
            used.add(k)
            chain.append(runs[k][2][chains[k][2]:])
            k = chains[k][1]
        yield np.concatenate(chain[::-1])
        runs = [run for k, run in enumerate(runs) if k not in used]


def _counted(slots: np.ndarray, doc_slots: np.ndarray, item_windows: int) -> np.ndarray:
    """Which windows of a chain count.

    All do if each value of the item stands for one value of the document, with one exception
    at most where the chain is a whole item. Else those do in which it stands for the value that it has in most windows, or
    the unaltered ones if they are more.
    """
    filled = slots != 0
    pairs, pair = np.unique(np.stack([slots[filled], doc_slots[filled]]), axis=1, return_inverse=True)
    if pairs.shape[1] <= len(np.unique(pairs[0])) + (len(slots) >= WHOLE_SHARE * item_windows):
        return np.ones(len(slots), bool)
    window = np.nonzero(filled)[0]
    often = np.bincount(np.unique(np.stack([pair.ravel(), window]), axis=1)[0])
    order = np.lexsort((pairs[0] != pairs[1], -often, pairs[0]))
    usual = np.zeros(len(often), bool)
    usual[order[np.append(True, np.diff(pairs[0][order]) != 0)]] = True
    agreeing = np.ones(len(slots), bool)
    agreeing[window[~usual[pair.ravel()]]] = False
    unaltered = (slots == doc_slots).all(axis=1)
    return unaltered if unaltered.sum() >= agreeing.sum() else agreeing


def _pairs(doc_windows: np.ndarray, item_windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all equal windows, in the document and in the item."""
    order = np.argsort(item_windows, kind="stable")
    low, high = (np.searchsorted(item_windows[order], doc_windows, side) for side in ("left", "right"))
    ends = np.cumsum(high - low)
    in_doc = np.repeat(np.arange(len(doc_windows)), high - low)
    return in_doc, order[np.arange(len(in_doc)) - (ends - high)[in_doc]]


def _best_place(doc: dict[str, np.ndarray], item: dict[str, np.ndarray], item_windows: int) -> tuple[int, int, bool] | None:
    """Number of windows, first word and whether values differ, of the place that holds most of the item; None if none holds enough.

    A document that repeats itself has far more pairs of equal windows than windows. So it is
    read in blocks, which overlap by as much as any chain can cover.
    """
    best, least = None, LEAST_SHARE * item_windows
    order = np.argsort(doc["at"], kind="stable")
    sorted_at = doc["at"][order]
    longest_chain = (1 + MOST_SHIFT) * int(np.ptp(item["position"]) + 1)
    size = max(BLOCK_WORDS, 2 * longest_chain)
    begin = int(sorted_at[0])
    while True:
        first, end = np.searchsorted(sorted_at, [begin, begin + size])
        block = order[first:end]
        in_doc, in_item = _pairs(doc["window"][block], item["window"])
        in_doc = block[in_doc]
        at, position = doc["at"][in_doc], item["position"][in_item]
        for chain in _chains(at, position):
            if len(chain) < min(least, LONG_RUN) or best and len(chain) <= best[0]:
                break
            slots, doc_slots = item["slots"][in_item[chain]], doc["slots"][in_doc[chain]]
            held = chain[_counted(slots, doc_slots, item_windows)]
            if not len(held) or best and len(held) <= best[0]:
                continue
            breaks = np.flatnonzero((np.diff(at[held]) != 1) | (np.diff(position[held]) != 1)) + 1
            longest = np.diff(np.concatenate([[0], breaks, [len(held)]])).max()
            # Where values contradict each other, half is not enough.
            if len(held) > least or len(held) == least and len(held) == len(chain) or longest >= LONG_RUN:
                word = int(doc["word"][in_doc[held[0]]] - item["word"][in_item[held[0]]])
                best = len(held), word, bool((slots != doc_slots).any())
        if end == len(order) or best and best[0] >= item_windows:
            return best
        begin = int(sorted_at[end]) - longest_chain


def _window_lists(column: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """Each row's list of windows as arrays by field."""
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    windows = column.flatten()
    fields = {windows.type.field(k).name: values for k, values in enumerate(windows.flatten())}
    arrays = {name: values.flatten().to_numpy().reshape(-1, WINDOW_WORDS) if name == "slots" else values.to_numpy() for name, values in fields.items()}
    for begin, end in zip(np.append(0, ends[:-1]), ends, strict=True):
        yield {name: values[begin:end] for name, values in arrays.items()}


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs of document and item (doc_id, item_id, reading, item_windows, common, item) of which the document holds enough."""
    for batch in batches:
        if not len(batch):
            continue
        found = zip(_window_lists(batch.column(4)), _window_lists(batch.column(5)), batch.column(3).to_pylist(), strict=True)
        rows = [(row, *best) for row, pair in enumerate(found) if (best := _best_place(*pair))]
        row, windows, begin, altered = zip(*rows, strict=True) if rows else ((), (), (), ())
        kept = batch.take(pa.array(row, pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns[:4], pa.array(windows, pa.int64()), pa.array(begin, pa.int64()), pa.array(altered, pa.bool_())],
            ["doc_id", "item_id", "reading", "item_windows", "windows", "position", "altered"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold items of a benchmark (item_id, text).

    Returns one row for each such document and item: doc_id, item_id, windows (of the item
    that the document holds in order), item_windows, position (the word where the item would
    begin) and altered, which tells that names, numbers or units differ. Of several places
    the one with the most windows counts, then an unaltered one, then the first.
    Items of fewer than eight words are found where their exact words stand, so one of a single
    common word is found in many documents. Nulls and empty texts are never found. Repeated items
    are found alike.
    """
    items = stored(_window_table(benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null"), None), "benchmark-windows")
    wanted = np.zeros(1 << BITMAP_BITS, bool)
    wanted[items.select(F.shiftrightunsigned("window", 64 - BITMAP_BITS).alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    lengths = tuple(sorted(row["reading"] - EXACT for row in items.where(F.col("reading") > EXACT).select("reading").distinct().collect()))
    found = _window_table(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null"), wanted, lengths)
    items = items.withColumnRenamed("id", "item_id")
    sizes = items.groupBy("item_id", "reading").agg(F.countDistinct("position").alias("item_windows"))
    whole = items.groupBy("item_id", "reading").agg(F.collect_set(F.struct("window", "position", "word", "slots")).alias("item"))
    # A document's window is listed once for an item, however often the item repeats it.
    common = (
        found.join(items.select("item_id", "reading", "window").distinct(), ["window", "reading"]).groupBy(F.col("id").alias("doc_id"), "item_id", "reading")
        .agg(F.collect_list(F.struct("window", F.col("position").alias("at"), "word", "slots")).alias("common"))
        .join(sizes, ["item_id", "reading"]).where(F.size("common") >= F.least(LEAST_SHARE * F.col("item_windows"), F.lit(LONG_RUN)))
        .join(whole, ["item_id", "reading"])
    )
    return (
        common.select("doc_id", "item_id", "reading", "item_windows", "common", "item")
        .mapInArrow(_judge, "doc_id long, item_id long, reading int, item_windows long, windows long, position long, altered boolean")
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("windows", "item_windows", "position", "altered"), F.struct("windows", ~F.col("altered"), -F.col("position"), -F.col("reading"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged. Rows without an id stay."""
    found = stored(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return without_ids(docs, found)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which rows of the table ``documents`` hold which items of the table ``benchmark``."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
