"""Test data: 30 projects on a graph with cycles, a hub node, invalid packages and a package from an unknown system."""

import random

from stackmine.sources.scratch import materialize

_rng = random.Random(2)
EDGE_PAIRS = sorted(
    {tuple(_rng.sample(range(12), 2)) for _ in range(20)}
    | {(40, n) for n in range(41, 70)}
)
ROOTS = [
    (project, root) for project in range(29) for root in _rng.sample(range(14), 3)
] + [(29, 40), (29, 1)]


def package(node_id):
    return "conda" if node_id == 7 else "pip", f"n{node_id}"


def is_valid(node_id):
    return node_id != 7 and node_id % 5 > 0


def walk_inputs(spark):
    direct_deps = [(project, None, *package(root)) for project, root in ROOTS]
    edges = [
        tuple("\0".join(["all", *package(node_id)]) for node_id in pair)
        for pair in EDGE_PAIRS
    ]
    snapshot = [(f"n{n}", f"N{n}", is_valid(n)) for n in range(70)]
    tables = [
        (
            direct_deps,
            "project_id bigint, only_rules string, pkg_system string, pkg_key string",
        ),
        (edges, "src string, dst string"),
        (snapshot, "pkg_key string, registry_name string, is_valid boolean"),
    ]
    return [materialize(spark.createDataFrame(*table)) for table in tables]
