"""The manifest against trees built node by node, on small documents made up for the test."""

import hashlib

from authtrail.llm.merkle import manifest, proof_digest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, digest string, tree int"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _tree(nodes):
    """Top of a tree, and for every leaf the digests before and after its way up."""
    ways, covered = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, wider = [], []
        for start in range(0, len(nodes), 3):
            family = nodes[start:start + 3]
            for k in range(len(family)):
                for leaf in covered[start + k]:
                    ways[leaf].append((family[:k], family[k + 1:]))
            parents.append(_hash("".join(family)))
            wider.append(sum(covered[start:start + 3], []))
        nodes, covered = parents, wider
    return nodes[0], ways


def _expected(rows):
    by_source = {}
    for doc_id, source, lang, n_chars, text, received, *_ in rows:
        by_source.setdefault(source, []).append(
            (-1 if doc_id is None else doc_id, _leaf(doc_id, source, lang, n_chars, text), _leaf(doc_id, source, lang, n_chars, received), doc_id))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for _, leaf, *_ in sorted(by_source[s], key=lambda x: x[:2])]) for s in names}
    root, upper = _tree([trees[s][0] for s in names])
    result = []
    for source, above in zip(names, upper):
        for (_, leaf, received, doc_id), way in zip(sorted(by_source[source], key=lambda x: x[:2]), trees[source][1]):
            for before, after in way + above:
                received = _hash("".join([*before, received, *after]))
            proof = _hash("".join("".join(before + after) for before, after in way + above))
            result.append((doc_id, leaf, trees[source][0], root, proof, received, received == root))
    return sorted(result, key=str)


def _found(docs):
    return sorted(map(tuple, manifest(docs, "received").select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), "folded_root", "verified").collect()), key=str)


def test_manifest_equals_trees_built_by_hand(spark):
    rows = [(k, None if k % 11 == 0 else f"s{k % 4}" if k % 3 else "big", None if k % 5 else "é", k, f"text {k}\n" * (k % 3), f"text {k}\n" * (k % 3), "clash", 1)
            for k in range(90)]
    rows += [(500, "alone", None, None, None, None, None, None), (501, "two", "", 0, "", None, None, None), (502, "two", "en", 9, "x" * 200_000, "x" * 199_999, None, None)]
    rows += [(3, "big", "en", 1, "same id", "same id", None, None)] * 2 + [(None, "big", "en", 1, "no id", "other", None, None)]
    found = _found(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert found == _expected(rows)
    assert {r[0] for r in found if not r[-1]} == {501, 502, None}


def test_single_documents_and_empty_tables(spark):
    one = [(1, "a", "en", 3, "abc", "abc", None, None)]
    assert _found(spark.createDataFrame(one, SCHEMA)) == _expected(one)
    assert _expected(one)[0][1] == _expected(one)[0][3]
    assert _found(spark.createDataFrame([], SCHEMA)) == []
