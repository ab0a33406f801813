"""Connected components of graphs."""

from __future__ import annotations

from tillroll.llm.components import connected_components


def test_chains_and_stars_are_found_in_few_shuffles(spark):
    chain = [(i, i + 1) for i in range(10, 30)]
    star = [(100, i) for i in range(101, 140)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (3, 2), (2, 3)], "a long, b long")
    sc = spark.sparkContext
    sc.setJobGroup("components", "components")
    try:
        found = connected_components(edges)
        jobs = sc.statusTracker().getJobIdsForGroup("components")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert {(r.id, r.component) for r in found.collect()} == {
        *((i, 10) for i in range(11, 31)), *((i, 100) for i in range(101, 140)), (3, 2)}
    assert len(jobs) < 50  # each shuffle is a job of its own
