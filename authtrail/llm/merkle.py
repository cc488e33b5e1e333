"""Merkle manifest of documents: one root digest, and a proof for every document.

The documents of a source are the leaves of a tree, in order of their ids; every three nodes
in a row have a parent, the digest of theirs. The tops of all sources are the leaves of one
more tree, whose top is the root. A document is proven by the digests beside its way up:
folded into its own one after another, they give the root only if nothing was changed.

Every node is labelled with the interval of leaf ranks it covers. All nodes of a level cover
equally many, so a node's parent is found by an equality join on the bucket its interval lies
in, and its siblings are the parent's members outside its own interval. Going down from the
top, every level takes over its parents' way to the root. No step sees more than three nodes
of a family, however many documents a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.llm.tables import numbered, stored

#: Nodes under one parent; a level's last parent may have fewer.
FANOUT = 3
#: What a document's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, joined."""
    return F.sha2(F.concat(*parts), 256)


def document_digest(**replaced: Column) -> Column:
    """Digest of a document's fields: each its length in bytes, a colon and its value, or - for null.

    ``replaced`` gives columns to use instead of the fields of these names.
    """
    values = [replaced.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``leaves``, from the leaves up.

    ``leaves`` has tree, size (the tree's leaves), low (a leaf's rank from 0) and digest; other
    columns are kept in the first level. Nodes cover the ranks from low to below high; parents
    also list their members. A node that covers its whole tree is the top and has no parent.
    """
    levels = [stored(leaves.withColumn("high", F.col("low") + 1), "tree-leaves")]
    width, largest = 1, levels[0].agg(F.max("size")).first()[0] or 0
    while width < largest:
        width *= FANOUT
        members = F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("members")
        families = levels[-1].where("high - low < size").groupBy("tree", "size", F.expr(f"low div {width}")).agg(members)
        levels.append(stored(families.select(
            "tree", "size", F.col("members")[0]["low"].alias("low"), F.element_at("members", -1)["high"].alias("high"),
            F.sha2(F.array_join("members.digest", ""), 256).alias("digest"), "members"), "tree-level"))
    return levels


def with_proofs(levels: list[DataFrame]) -> DataFrame:
    """The first of ``levels`` with ``proof``: for each step up, the digests before and after the own one."""
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    above = None
    for level, nodes in reversed(list(enumerate(levels))):
        if above is None:
            above = nodes.withColumn("proof", nothing)
            continue
        width = FANOUT ** (level + 1)
        parents = above.select(
            F.col("tree").alias("parent_tree"), F.expr(f"low div {width}").alias("parent_bucket"),
            F.col("low").alias("parent_low"), F.col("high").alias("parent_high"),
            F.col("members").alias("family"), F.col("proof").alias("parent_proof"))
        inside = ((F.col("tree") == F.col("parent_tree")) & (F.expr(f"low div {width}") == F.col("parent_bucket"))
                  & (F.col("low") >= F.col("parent_low")) & (F.col("high") <= F.col("parent_high")))
        beside = F.struct(
            F.array_join(F.filter("family", lambda m: m["high"] <= F.col("low"))["digest"], "").alias("before"),
            F.array_join(F.filter("family", lambda m: m["low"] >= F.col("high"))["digest"], "").alias("after"))
        proof = F.when(F.col("parent_low").isNull(), nothing).otherwise(F.concat(F.array(beside), F.col("parent_proof")))
        above = nodes.join(parents, inside, "left").select(*nodes.columns, proof.alias("proof"))
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: digest_of(step["before"], own, step["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Digest, proof and root for every row of ``docs``, and whether the text ``received`` is the registered one.

    ``docs`` has the columns of documents; ``received`` names one more with each document's text
    as it came back, by default the text itself. Returns doc_id, leaf, subroot (the source's
    top), root, proof, folded_root (where the received text leads) and verified.

    Null fields have a digest of their own, and null sources form one source, the first. Rows
    with one doc_id are ordered by their digests, so equal rows are leaves side by side. No rows
    give no rows; further columns take no part.
    """
    leaves = docs.select("doc_id", "source", document_digest().alias("digest"),
                         document_digest(text=F.col(received or "text")).alias("received"))
    placed = numbered(stored(leaves, "leaves"), ["source", "doc_id", "digest"], "ordered-leaves", "row")
    sources = stored(placed.groupBy("source").agg(F.min("row").alias("tree"), F.count("*").alias("size")), "sources")
    starts = sources.withColumnRenamed("source", "named")
    levels = tree_levels(placed.join(starts, F.col("source").eqNullSafe(F.col("named"))).select(
        "tree", "size", (F.col("row") - F.col("tree")).alias("low"), "digest", "doc_id", "received"))

    tops = [level.where("high - low = size").select(F.col("tree").alias("source_tree"), "digest") for level in levels]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.union(more)
    ranked = numbered(subroots, ["source_tree"], "subroots", "low")
    upper = tree_levels(ranked.withColumns({"tree": F.lit(0).cast("long"), "size": F.count("*").over(Window.partitionBy())}))
    by_source = with_proofs(upper).select(
        "source_tree", F.col("digest").alias("subroot"), F.col("proof").alias("upper_proof"), folded(F.col("digest"), F.col("proof")).alias("root"))

    proven = with_proofs(levels).join(by_source, F.col("tree") == F.col("source_tree")).withColumn("proof", F.concat("proof", "upper_proof"))
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", folded(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
