"""Connected components against a plain union of sets."""

import random

from dockyard.operators.iterative import connected_components


def test_components_of_random_graphs_and_chains(spark):
    rng = random.Random(4)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 160)] + [(7, 7)]
    nodes = set(range(60)) | set(range(100, 161)) | {999}
    groups = {n: {n} for n in nodes}
    for a, b in links:
        if groups[a] is not groups[b]:
            joined = groups[a] | groups[b]
            groups.update(dict.fromkeys(joined, joined))
    got = connected_components(spark.createDataFrame(links, "src int, dst int"), spark.createDataFrame([(n,) for n in nodes], "id int")).collect()
    assert {tuple(r) for r in got} == {(n, min(groups[n]), len(groups[n])) for n in nodes} and len(got) == len(nodes)
