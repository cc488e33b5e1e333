"""Operators on documents, each against a plain version on small rows made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from authtrail.llm import decontamination, language_model, mixing, quality, sharding, tables, token_lengths

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "ri", "tu") for b in ("n", "s", "ll") for c in ("a", "e", "o", "um")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shingles string"


def _text(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    base, tail = _text(0, 120), _text(1, 120)
    texts = [base, base, base + " extra", base.upper(), "new " + base, tail, tail[: len(tail) // 2] + " x y", None, "", " \t\n", "one", "One", "a b c d e f g h",
             "a b c d e f g", "b c d e f g h i", _text(3, 30_000), "é ü ß", "\0 odd"]
    texts += [_text(100 + k, 20 + k) for k in range(30)]
    texts += [" ".join([*base.split()[:k], "cut", *base.split()[k:]]) for k in range(5, 115, 3)]
    rows = [(k, t, None if k % 9 == 0 else "en", None if k % 7 == 0 else f"s{k % 4}", None, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _groups_by_all_pairs(docs):
    """Number of shingles and smallest linked id of every document, from comparing all pairs."""
    sets = {}
    for row in docs.collect():
        words = _words(row["text"])
        sets[row["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_mix_takes_each_source_near_its_target(docs, empty):
    rows = mixing.mix_sources(docs.where("doc_id <> 15").withColumn("_size", mixing.word_count("text"))).collect()
    taken, target, largest = Counter(), {}, Counter()
    for r in rows:
        taken[r["source"]] += r["_copies"] * r["_size"]
        target[r["source"]] = r["_target"]
        largest[r["source"]] = max(largest[r["source"]], r["_size"])
        assert r["_copies"] in (0, 1, 2) and r["_size"] == len(_words(r["text"]))
    assert all(abs(taken[s] - target[s]) <= 2 * largest[s] for s in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(r["_size"] for r in rows))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_shards_are_even_and_computable(docs, empty):
    found = sharding.sharded(docs, ["doc_id"], shards=7).collect()
    ids = sorted(r["doc_id"] for r in found)
    assert len(found) == docs.count()
    assert all(ids[sharding.row_at(r["shard"], r["slot"], len(ids), 7)] == r["doc_id"] for r in found)
    sizes = Counter(r["shard"] for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sharding.sharded_documents(empty).count() == 0
    for rows in (1, 2, 3, 1000, 4097):
        places = sharding.permuted(np.arange(rows), rows, seed=5)
        assert sorted(places) == list(range(rows))
        assert (sharding.permuted(places, rows, 5, backward=True) == np.arange(rows)).all()


def test_benchmark_items_are_found_with_other_names_and_numbers(spark, empty):
    item = "A train leaves the station with Alice and travels 60 km in 2 hours before Alice gets off at the 60 km mark today"
    texts = {
        1: f"Before it. {item} and after", 2: item.replace("Alice", "Robert").replace("60", "75"),
        3: item.replace("60 km mark", "61 km mark").replace("before Alice", "before Peter"), 4: None, 5: "", 6: _text(5, 500),
        10: f"SO! {item.upper()}!"}
    found = decontamination.contaminated(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["altered"]) for r in found} == {(1, 7, False), (2, 7, True), (10, 7, False)}
    assert decontamination.contaminated(empty, spark.createDataFrame([(7, item)], "item_id long, text string")).count() == 0


def _found(spark, item, texts):
    """Numbers of the texts in which the item is found."""
    rows = decontamination.contaminated(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    return {r["doc_id"] for r in rows.collect()}


def test_benchmark_items_are_found_in_part_and_with_words_added_or_left_out(spark):
    words = _text(8, 59).split()
    assert _found(spark, " ".join(words), [_text(9, 40) + " " + " ".join(words[10:42]), " ".join(words[10:22])]) == {0}
    words = words[:30]
    assert _found(spark, " ".join(words), [" ".join([*words[:15], "added", *words[15:]]), " ".join(words[:15] + words[16:])]) == {0, 1}
    item = "we saw that Alice paid 1200 coins and then Alice left with 1200 more of the coins"
    assert _found(spark, item, [item.replace("Alice", "Mary Ann").replace("1200", "1 200")]) == {0}


def test_benchmark_items_are_found_when_their_sentences_begin_with_another_name(spark):
    item = "Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have?"
    assert _found(spark, item, [item.replace("Tom", "Ben").replace("5", "7").replace("3", "4"), "Tom has 5 apples."]) == {0}


def test_benchmark_items_are_found_when_equal_values_become_different_ones(spark):
    words = _text(11, 59).split()
    words[12], words[40] = "60", "60"
    assert _found(spark, " ".join(words), [" ".join([*words[:40], "61", *words[41:]])]) == {0}
    item = "if a basket holds 5 apples and 5 pears how many fruits does it hold"
    assert _found(spark, item, [item.replace("5 apples", "6 apples").replace("5 pears", "8 pears")]) == {0}
    words = _text(12, 60).split()
    words[5], words[8], words[11], words[14] = "60", "60", "60", "60"
    changed = [*words[:5], "61", *words[6:8], "62", *words[9:11], "63", *words[12:14], "64", *words[15:]]
    assert _found(spark, " ".join(words), [" ".join(changed)]) == {0}


def test_short_benchmark_items_are_found_by_their_exact_words(spark):
    item = "What is the capital of France?"
    texts = [item, f"They asked: “{item}” Then they left.", "What is the capital of Spain?", "What is the capital of", "x " * 9 + item.upper()]
    assert _found(spark, item, texts) == {0, 1, 4}
    assert _found(spark, "1 + 2 = 3", ["so 1 + 2 = 3, as we know", "so 1 + 2 = 4"]) == {0}


def test_benchmark_passages_equal_the_longest_common_runs(spark):
    rng = random.Random(13)
    items = {k: _text(200 + k, rng.randrange(10, 70)).split() for k in range(12)}
    texts = []
    for k in range(150):
        item = items[k % 12]
        begin = rng.randrange(len(item))
        texts.append(_text(300 + k, rng.choice([0, 5, 9000])).split() + item[begin:begin + rng.randrange(60)] + _text(500 + k, 30).split())
    expected = set()
    for doc_id, words in enumerate(texts):
        for item_id, item in items.items():
            runs, longest = [0] * (len(item) + 1), 0
            for word in words:
                runs = [0] + [runs[k] + 1 if word == item[k] else 0 for k in range(len(item))]
                longest = max(longest, *runs)
            windows = len(item) - 7
            if longest - 7 >= min(windows / 2, 13):
                expected.add((doc_id, item_id, longest - 7))
    found = decontamination.contaminated(
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["windows"]) for r in found.collect()} == expected and len(expected) > 30


def test_benchmark_items_in_texts_that_repeat_one_word(spark):
    item = "ha " * 60 + "end of the joke"
    assert _found(spark, item, ["ha " * 200_000, "ho " * 200_000, "ha " * 100_000 + "end of the joke", "ha ha"]) == {0, 2}


def test_base_score_is_exact_and_the_model_beats_it_on_held_out_text(spark, docs, empty):
    chain = random.Random(2)
    lines = []
    for k in range(300):
        at, words = chain.randrange(48), []
        for _ in range(150):
            at = (at * 5 + chain.choice((1, 2, 3))) % 48
            words.append(WORDS[at])
        lines.append((k, " ".join(words)))
    texts = spark.createDataFrame(lines, "doc_id long, text string")
    held_out = language_model.scored(texts.where("doc_id >= 250"), texts.where("doc_id < 250")).collect()
    counts = Counter(w for k, t in lines if k < 250 for w in [*t.split(), ""])
    total = sum(counts.values())
    for r in held_out:
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*lines[r["doc_id"]][1].split(), ""])
        assert math.isclose(r["base_score"], expected, rel_tol=1e-9) and r["train_tokens"] == total
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)
    odd = {r["doc_id"]: r for r in language_model.scored(docs, texts).collect()}
    assert odd[7]["n_tokens"] == odd[8]["n_tokens"] == 1 and len(odd) == docs.count()
    assert language_model.scored(empty, texts).count() == 0


def test_capital_letters_make_no_word_of_their_own(spark):
    upper, lower = (spark.createDataFrame([(k, text)], "doc_id long, text string") for k, text in enumerate(("It IS so", "it is so it")))
    counts = Counter({"it": 3, "is": 2, "so": 2, "": 2})
    for r in language_model.scored(upper.union(lower), upper.union(lower)).collect():
        words = ["it", "is", "so", *["it"] * r["doc_id"], ""]
        expected = sum(math.log10((counts[w] + 0.1) / (9 + 0.1 * 5)) for w in words)
        assert r["n_known"] == r["n_tokens"] == len(words) and r["train_tokens"] == 9
        assert math.isclose(r["base_score"], expected, rel_tol=1e-9)


def test_probabilities_of_all_next_classes_add_up_to_one():
    parameters = language_model.new_parameters(np.arange(language_model.CLASSES))
    sums = language_model.log_sums(parameters)
    last = np.arange(language_model.CLASSES)
    runs = np.stack([np.full_like(last, 3), np.full_like(last, 600), last], axis=1).ravel()
    found = language_model.class_log_probabilities(parameters, sums, runs, np.arange(0, len(runs), 3))
    assert math.isclose(np.exp(found[2::3]).sum(), 1, rel_tol=1e-3)


def test_quality_rejects_what_does_not_read_like_trusted_text(spark, empty):
    good = [(k, _text(k, 80) + ".", "en") for k in range(600)]
    bad = [(1000 + k, " | ".join(_text(k, 60).upper().split()), "en") for k in range(20)]
    odd = [(2000, None, "en"), (2001, "", None), (None, "x", None)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1) for k in range(500)] + [(1000, 0), (None, 1)], "doc_id long, quality int")
    verdict = {r["doc_id"]: r["accepted"] for r in quality.judged(docs, labels).collect()}
    assert not any(verdict[1000 + k] for k in range(20))
    assert sum(verdict[k] for k in range(500, 600)) >= 97 and verdict[2000] and verdict[2001]
    assert quality.accepted_documents(docs, labels).columns == docs.columns
    assert quality.judged(empty, labels).count() == 0
    assert all(r["accepted"] for r in quality.judged(docs, labels.limit(0)).collect())


def test_every_trusted_document_is_counted_or_sets_the_thresholds(spark, monkeypatch):
    train, counted = quality.train, []

    def counting(trusted):
        counted.append(trusted.count())
        return train(trusted.limit(50))

    monkeypatch.setattr(quality, "train", counting)
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat('text ', id) as text", "'en' as lang")
    quality.judged(docs, docs.selectExpr("doc_id", "1 as quality"))
    assert counted == [docs.where("pmod(hash(doc_id), 2) = 0").count()] and 29_000 < counted[0] < 31_000


def _smoothed(texts, order):
    """Interpolated modified Kneser-Ney by plain dictionaries: a function from (history, letter) to its probability."""
    levels = {order: Counter(t[k:k + order] for t in texts for k in range(len(t) - order + 1))}
    # Lower orders count different longer n-grams; the longer ones are those that end where the highest order ends.
    seen = {size: {t[k - size:k] for t in texts for k in range(order, len(t) + 1)} for size in range(1, order + 1)}
    for size in range(order - 1, 0, -1):
        levels[size] = Counter(g[1:] for g in seen[size + 1])
    letters = len(levels[1])

    def discounts(level):
        n1, n2, n3, n4 = (max(1, sum(n == k for n in level.values())) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        return [0, *(min(max(d, 0), k) for k, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), start=1))]

    def probability(history, letter):
        level, d = levels[len(history) + 1], discounts(levels[len(history) + 1])
        after = {g: n for g, n in level.items() if g[:-1] == history}
        below = probability(history[1:], letter) if history else 1 / (letters + 1)
        if not after:
            return below
        own, total = after.get(history + letter, 0), sum(after.values())
        return (own - d[min(own, 3)]) / total + sum(d[min(n, 3)] for n in after.values()) / total * below

    return probability


def test_letter_probabilities_equal_a_plain_model(spark, monkeypatch):
    draw = random.Random(8)
    texts = ["".join(draw.choices("abcdé ж", (9, 5, 3, 2, 1, 4, 1), k=60)) for _ in range(25)] + ["", "ab"]
    model = quality.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    plain = _smoothed(texts, quality.ORDER)
    monkeypatch.setattr(quality, "LEAST_PROBABILITY", 1e-12)
    for text in ("abcd éжabba cad", "xyz abжx", "ddddжж  жé"):
        letters = quality._letters(text)
        ends = np.arange(quality.ORDER - 1, len(letters))
        expected = [plain(text[k - quality.ORDER + 1:k], text[k]) for k in ends]
        assert np.allclose(np.exp(quality.log_probabilities(letters, ends, model)), expected, rtol=1e-4)


def test_quality_tells_letters_of_every_script_apart(spark):
    latin = [(k, _text(k, 80), "en") for k in range(600)]
    greek = str.maketrans("bakoritunslem", "βακοριτυνσλεμ")
    own = [(1000 + k, _text(k, 80).translate(greek), "el") for k in range(620)]
    junk = [(2000 + k, "".join(random.Random(k).sample(t, len(t))), "el") for k, (_, t, _) in enumerate(own[:20])]
    docs = spark.createDataFrame(latin + own + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1) for k, *_ in latin + own[:600]], "doc_id long, quality int")
    verdict = {r["doc_id"]: r["accepted"] for r in quality.judged(docs, labels).collect()}
    assert sum(verdict[1000 + k] for k in range(600, 620)) >= 19 and not any(verdict[2000 + k] for k in range(20))


def test_quality_without_text_to_trust_accepts_everything(spark):
    docs = spark.createDataFrame([(k, None if k % 2 else "ab", "en") for k in range(20)] + [(99, "some text", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1) for k in range(20)], "doc_id long, quality int")
    assert all(r["accepted"] for r in quality.judged(docs, labels).collect())


def test_rows_are_picked_by_id_exactly_however_few_marks_there_are(spark, monkeypatch):
    rows = spark.createDataFrame([(k % 50 if k % 9 else None, k) for k in range(120)], "doc_id int, n int")
    ids = spark.createDataFrame([(k,) for k in [*range(0, 80, 3), None, 3]], "doc_id long")
    wanted = {k for k in range(120) if k % 9 and k % 50 % 3 == 0}
    for marks in (1, 7, 1 << 22):
        monkeypatch.setattr(tables, "ID_MARKS", marks)
        assert sorted(r["n"] for r in tables.with_ids(rows, ids).collect()) == sorted(wanted)
        assert sorted(r["n"] for r in tables.without_ids(rows, ids).collect()) == sorted(set(range(120)) - wanted)


def test_context_limits_equal_direct_counts(spark, docs, empty):
    lengths = [0, 0, 3, 5, 5, 2000, 70_000]
    rows = token_lengths.context_limits(spark.createDataFrame([(n,) for n in lengths], "tokens long")).collect()
    assert {r["context_limit"] for r in rows} == set(lengths)
    for r in rows:
        limit = r["context_limit"]
        assert r["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert (r["documents"], r["longer_documents"]) == (lengths.count(limit), sum(n > limit for n in lengths))
        assert math.isclose(r["fitting_share"], sum(n <= limit for n in lengths) / len(lengths))
    assert token_lengths.encoded_lengths(docs).where("tokens = 0").count() == 2
    assert token_lengths.context_limits(token_lengths.encoded_lengths(empty)).count() == 0
