"""Connected components, against a plain union of sets."""

import random

from authtrail.operators.components import connected_components


def _components(links):
    found = {x: {x} for link in links for x in link}
    for a, b in links:
        if found[a] is not found[b]:
            found[a] |= found[b]
            found |= dict.fromkeys(found[b], found[a])
    return {x: min(nodes) for x, nodes in found.items()}


def _labels(spark, links, kind="long", files=12):
    rows = connected_components(spark.createDataFrame(links, f"a {kind}, b {kind}").repartition(files)).collect()
    labels = {r["node"]: r["component"] for r in rows}
    assert len(labels) == len(rows)
    return labels


def test_components_of_random_links_chains_and_stars(spark):
    pick = random.Random(4)
    links = [(pick.randrange(900), pick.randrange(900)) for _ in range(500)]
    assert _labels(spark, [*links, (None, 3), (5, None)]) == _components([(a, b) for a, b in links if a != b])
    star = [(50_000, k) for k in range(12_000)]
    assert set(_labels(spark, star).values()) == {0}
    names = [(f"db{pick.randrange(80)}\U0001F600", f"db{pick.randrange(80)}\uFFEE") for _ in range(70)]
    assert _labels(spark, names, "string") == _components(names)
    assert _labels(spark, []) == {}


def test_a_long_chain_takes_few_tasks(spark):
    nodes = list(range(1500))
    random.Random(4).shuffle(nodes)
    context = spark.sparkContext
    context.setJobGroup("chain", "components of a chain")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert set(_labels(spark, list(zip(nodes, nodes[1:], strict=False))).values()) == {0}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("chain") for s in tracker.getJobInfo(job).stageIds}
    assert sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s))) < 400
