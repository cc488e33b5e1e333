"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected number of copies is its
source's target over the source's size. The expected copies are summed up along the source,
one random offset is added, and a document is emitted once for every whole number its part
of the sum crosses. Documents are taken in order of size, so short and long ones are drawn
alike and a source's words come out near its target, off by about one long document.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authtrail.llm.tables import numbered, stored

#: Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input.
MIX_SHARE = 1.5
#: No source is taken more often than this.
MOST_COPIES = 2
#: Copies are counted in parts of 2**-24, so sums over many documents stay exact.
_UNIT_BITS = 24


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add each source's target to a table with one row per source (source, source_size).

    The mix is shared by weight; what a source cannot take, because its target would exceed
    MOST_COPIES times its size, is shared again among the others. With the sources ordered by
    the share at which they are full, the common share is the largest that the words left
    over by the full ones allow. Sources are weighted by name in code point order, null last.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    return (
        sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
        .withColumn("most", (F.col("source_size") * MOST_COPIES).cast("double"))
        .withColumn("left_over", F.sum("source_size").over(everything) * MIX_SHARE
                    - F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most"))
        .withColumn("sharing", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("share", F.max(F.col("left_over") / F.col("sharing")).over(everything))
        .withColumn("target", F.least("most", F.col("share") * F.col("weight")))
        .drop("weight", "most", "left_over", "sharing", "share")
    )


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add _size, _source_size, _target and _copies to every row of ``docs``.

    ``docs`` needs doc_id, source and _size (see word_count); other columns are carried
    along, but none may begin with an underscore. Null sources form one source; a source without words gets the target 0 and no
    copies. The result depends on the rows and the seed only, not on how they are stored.
    """
    order = [F.asc_nulls_last("source"), F.asc("_size"), F.asc("doc_id")]
    if "_text" in docs.columns:
        order.append(F.asc("_text"))
    placed = numbered(docs, order, "mix", "_row")
    sources = stored(placed.groupBy("source").agg(F.sum("_size").alias("source_size"), F.min("_row").alias("_first_row")), "sources")
    targets = stored(source_targets(sources), "source-targets")
    step = F.coalesce(F.floor(F.try_divide("target", "source_size") * (1 << _UNIT_BITS)), F.lit(0)).cast("long")
    targets = targets.select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
                             F.col("target").alias("_target"), "_first_row", step.alias("_step"))
    offset = random.Random(seed).randrange(1 << _UNIT_BITS)
    before = (F.col("_row") - F.col("_first_row")) * F.col("_step") + F.lit(offset)
    return placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_copies", (F.shiftright(before + F.col("_step"), _UNIT_BITS) - F.shiftright(before, _UNIT_BITS)).cast("int")
    ).drop("_source", "_row", "_first_row", "_step")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it was drawn, with its columns unchanged."""
    # The document travels as one column, so its columns may have any names.
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", F.xxhash64("text").alias("_text"), word_count("text").alias("_size"))
    return mix_sources(rows, seed).where("_copies > 0").select("document", F.explode(F.sequence(F.lit(1), "_copies"))).select("document.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document of the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("_size")), "document-sizes")
    return mix_sources(sizes).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_copies") * F.col("_size")).cast("long").alias("taken"))
