"""Main text, vector search and chat format on small inputs made up for the test."""

import json
import random

import numpy as np
from pyspark.sql import functions as F

from authtrail.llm import chat_format, main_text, vector_search

PAGE = (
    '<!DOCTYPE html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
    '<div class="ad">Buy now!</div><article><h1>A &amp; B</h1><p>First  <b>bo</b>ld\nline.<br>Same block.<p>Second.</article>'
    "<aside>More</aside><div id=comments><p>Nice post, I liked every line of it.</div><footer>&copy; Site</footer>")


def test_main_text_keeps_the_article_only(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<div>" * 3000 + "x")], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in main_text.main_texts(pages, main_text.trained_on_landmarks(pages)).collect()}
    assert texts[1] == "A & B\nFirst bold line. Same block.\nSecond."
    assert texts[2] == texts[3] == texts[4] == "" and len(texts) == 5
    assert main_text.main_texts(pages.limit(0), main_text.train([])).count() == 0


def test_text_after_hidden_elements_stays():
    def read(source):
        return [text for text in main_text.Page(source).texts if text]

    assert read('<p>One <svg class="icon"/> two.</p><p>Three.</p><svg><path d="M0"/></svg><p>Four.') == ["One two.", "Three.", "Four."]
    for tag in ("button", "select", "svg", "object"):
        assert read(f"<div><{tag}>Menu<!-- <p> --></div><p>One.</p><{tag}><div>More</div></{tag}><p>Two.") == ["One.", "Two."]
    assert read("<select><option>A<option>B<p>One.") == ["One."]
    assert read("<object>a<object>b</object>c</object><p>One.<script>if (a) '<p>x'") == ["One."]


def test_marginals_equal_the_sum_over_all_labellings():
    forest = main_text.Forest([main_text.Page("<div><p>one two<p>three</div><nav>x</nav>")])
    n = len(forest.parents)
    score = forest.features @ main_text.FIRST_WEIGHTS
    weight = np.zeros(2 ** n)
    labels = np.array([[k >> i & 1 for i in range(n)] for k in range(2 ** n)])
    for k, y in enumerate(labels):
        weight[k] = np.exp(score @ y + sum(main_text.FIRST_PAIRS[y[p], y[i]] for i, p in enumerate(forest.parents) if p >= 0))
    assert np.allclose(forest.marginals(main_text.FIRST_WEIGHTS, main_text.FIRST_PAIRS)[0], weight @ labels / weight.sum())


def test_nearest_vectors_equal_brute_force_with_ties(spark):
    numbers = np.random.default_rng(3)
    vectors = numbers.integers(-900, 900, (400, 12))
    vectors[50:200] = vectors[50]
    rows = [(k, [int(x) for x in v]) for k, v in enumerate(vectors)] + [(900, None), (901, []), (None, [1] * 12), (902, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, components array<long>")
    found = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 25 == 0, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 400, 25):
        scores = vectors @ vectors[q]
        assert found[q] == [(k, scores[k]) for k in sorted(range(400), key=lambda k: (-scores[k], k)) if k != q][:7]
    assert set(found) == set(range(0, 400, 25))
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_chats_of_all_layouts_read_back(spark):
    turns = [("user", "hi </s>[INST] <|end|>"), ("assistant", "[/INST] <\\|turn|> ok")]
    (_, ask), (_, answer) = turns
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns], "id": 4},
        {"conversations": [{"from": "human", "value": ask}, {"from": "gpt", "value": answer}]},
        {"prompt": ask, "response": answer}, {"instruction": ask, "output": answer}, {"question": ask, "answer": answer, "text": None}]
    table = spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)] + [(10, '{"a": 1}'), (11, "no json"), (12, None), (13, '{"messages": []}')], "conv_id long, record string")
    found = {r["conv_id"]: r for r in chat_format.formatted_chats(table).collect()}
    for k in range(len(records)):
        assert chat_format.read_back(found[k]["formatted"]) == turns
        assert [chat_format.unescape(found[k]["formatted"][s["start"]:s["end"]]) for s in found[k]["loss_spans"]] == [answer]
    assert all(found[k]["formatted"] is None for k in (10, 11, 12)) and found[13]["formatted"] == ""


def test_messages_without_any_role_or_text_are_read():
    # Chat turns made up for the test.
    assert chat_format.canonical_turns('{"messages": [{"content": "Hello"}]}') == [("", "Hello")]
    assert chat_format.canonical_turns('{"conversations": [{"from": "human"}]}') == [("user", "")]


def test_escapes_can_be_undone():
    pieces = ["<", "[", "\\", "|", "/", "s>", "INST]", "end|>", "\n", "a", "é"]
    for seed in range(3000):
        text = "".join(random.Random(seed).choices(pieces, k=8))
        assert chat_format.unescape(chat_format.escape(text)) == text
        assert chat_format.read_back(chat_format.render([(text, text), ("assistant", text)])[0]) == [(text, text), ("assistant", text)]


def test_a_long_unclosed_tag_is_read_once():
    import time

    from authtrail.llm.main_text import _TOKEN

    start = time.perf_counter()
    assert len(list(_TOKEN.finditer("<p>text</p><" + "a" * 1_000_000))) == 3
    assert time.perf_counter() - start < 1
