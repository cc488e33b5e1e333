"""Token alignment against a walk over the tokens one by one, on small texts made up for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from authtrail.llm import token_alignment as ta


def _byte_of():
    """The byte behind each character in which the byte-level vocabulary is written."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


def _walk(text, first, second, byte_of):
    """Groups and overlapping pairs of one text, or None if it has no tokens."""
    if not text:
        return None
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    bytes_a = [bytes(byte_of[c] for c in first.id_to_token(k)) for k in a]
    names = [second.id_to_piece(k) for k in b]
    bytes_b = [bytes([int(n[3:-1], 16)]) if second.is_byte(k) else n.replace("▁", " ").encode() for k, n in zip(b, names)]
    if b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
        return None
    links, groups, i, j = [], [([a[0]], [b[0]])], 0, 0
    end_a, end_b = len(bytes_a[0]), len(bytes_b[0])
    while True:
        links.append((a[i], b[j]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a and step_b:
            if i + 1 == len(a):
                return len(a), len(b), groups, links
            groups.append(([], []))
        if step_a:
            i, end_a = i + 1, end_a + len(bytes_a[i + 1])
            groups[-1][0].append(a[i])
        if step_b:
            j, end_b = j + 1, end_b + len(bytes_b[j + 1])
            groups[-1][1].append(b[j])


def test_alignment_equals_a_walk_over_the_tokens(spark, monkeypatch):
    monkeypatch.setattr(ta, "PIECE_STEPS", 7)
    monkeypatch.setattr(ta, "CHUNK_CHARACTERS", 300)
    monkeypatch.setattr(ta, "BLOCK_CHARACTERS", 1000)
    draw = random.Random(5)
    words = ["the", "  ", "\n", "Größe", "naïve", "日本語", "don't", "<s>", "<|endoftext|>", "antidisestablishment", "12,345.67", "\0", "\t", "🙂", "�", "<0x0A>"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "a▁b", "a", "a", "\r\n", " ".join(draw.choices(words, k=20_000))]
    docs = spark.createDataFrame([(k % 125, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECES_FILE))
    walks = [_walk(text, first, second, _byte_of()) for text in texts]
    counts = Counter(pair for walk in walks if walk for pair in set(walk[3]))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    expected = []
    for k, walk in enumerate(walks):
        row = (k % 125, 0, 0, 0, 0, "", 0, 0)
        if walk:
            shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in walk[2])
            row = (k % 125, walk[0], walk[1], len(walk[2]), len(walk[3]), hashlib.sha256(shown.encode()).hexdigest(),
                   sum(counts[p] == most[p[0]] for p in walk[3]), sum(counts[p] for p in walk[3]))
        expected.append(row)
    aligned = ta.aligned_documents(docs)
    assert aligned.select("block").distinct().count() > 5
    assert sorted(map(tuple, ta.with_pair_counts(aligned, ta.pair_counts(aligned)).collect())) == sorted(expected)
    none = ta.aligned_documents(docs.limit(0))
    assert ta.with_pair_counts(none, ta.pair_counts(none)).count() == 0


def test_pieces_of_any_size_merge_alike():
    draw = np.random.default_rng(2)
    for _ in range(60):
        ends = [np.unique(np.append(draw.integers(1, 200, draw.integers(0, 120)), 200)) for _ in range(2)]
        whole = [set(zip(*pair)) for pair in zip(*[iter(ta.align(*ends, steps=10_000))] * 2)]
        for steps in (1, 2, 5, 64):
            cut = ta.align(*ends, steps=steps)
            assert [set(zip(*pair)) for pair in (cut[:2], cut[2:])] == whole
            assert len(cut[0]) == len(np.union1d(*ends)) and len(cut[2]) == len(np.intersect1d(*ends))
