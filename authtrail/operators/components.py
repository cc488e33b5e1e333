"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.sources.store import run_folder, write_table


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie every node of a batch of links (a, b) to the smallest node that these links lead to."""
    for batch in batches:
        ends = np.concatenate([batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)])
        nodes, place = np.unique(ends, return_inverse=True)
        a, b = np.split(place, 2)
        root = np.arange(len(nodes))
        while (apart := root[a] != root[b]).any():
            x, y = root[a[apart]], root[b[apart]]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
        tied = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[x], batch.schema.field(0).type) for x in (tied, root[tied])], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns a, b) with the smallest node it can reach.

    Every pass first ties nodes to the smallest node that nearby rows lead to. Where a node then
    has several ties, all of them lead to the smallest; then every tie is moved on by one step.
    Ties only ever point closer to the smallest node, so a chain of n nodes needs about log(n)
    passes at most. Every pass is written to the shared folder, so plans stay small however many
    there are. Returns node, component; loops and repeated links change nothing.
    """
    def stored(rows: DataFrame) -> DataFrame:
        return write_table(rows, run_folder(rows.sparkSession, "links"))

    edges, unfinished = links.where("a <> b").select("a", "b"), True
    while unfinished:
        # A batch gives a node one tie at most, so even a node with very many links has few here.
        near = edges.select("a", "b").mapInArrow(_gather, edges.select("a", "b").schema).groupBy("a").agg(F.collect_set("b").alias("near"))
        low = F.array_min("near")
        tied = stored(near.select(F.explode(F.array_union(F.array("a"), F.array_remove("near", low))).alias("a"), low.alias("b"), (F.size("near") > 1).alias("open")))
        further = tied.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("further"))
        edges = stored(tied.join(further, "b", "left").select(
            "a", F.coalesce("further", "b").alias("b"), (F.col("open") | F.col("further").isNotNull()).alias("open")))
        unfinished = not edges.where("open").isEmpty()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
