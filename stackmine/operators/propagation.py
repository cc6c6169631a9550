"""Graph metrics computed by message passing, with one value per node and no stored transitive closure.

``nodes`` has a ``node`` column and ``edges`` has distinct ``(src, dst)`` rows without self-loops. Both
are read many times and should be materialized. Node ids are non-negative longs in no meaningful order,
which is what makes minimum-id propagation converge quickly.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    when,
)

from stackmine.operators.joins import skew_join, union_all
from stackmine.sources.scratch import IterationCheckpoint, materialize

_STEPS_PER_PASS = 6
_SKETCH_LOG2_BUCKETS = 11
# Up to this size a sketch stores its nodes individually, so each new node changes its estimate.
_MAX_LISTED_NODES = 128
# One idle step would suffice, except that a hash collision masks a new node about once in a million times.
_IDLE_STEPS_TO_CONVERGE = 2
_PASSES_BEFORE_SHORTCUTS = 4

Transform = Callable[[Column], Column]


def _identity(value: Column) -> Column:
    return value


def propagate_until_converged(
    values: DataFrame,
    edges: DataFrame,
    merge: Transform,
    shortcut: Callable[[DataFrame], DataFrame],
    carry: Transform = _identity,
    measure: Transform = _identity,
) -> DataFrame:
    """Aggregate each node's ``value`` with those of its successors using ``merge``, until no value changes.

    ``carry`` transforms a value as it is sent from ``dst`` to ``src``. ``measure`` maps a value to the
    number used for change detection. ``shortcut`` updates the ``(node, value, changed)`` rows between
    passes, so that a long chain does not cost one step per edge.
    """
    # Add a self-loop so each node receives its own value and a step reads the values only once.
    edges_with_loops = edges.select("src", "dst").union(values.select("node", "node"))
    value = col("value")
    is_self_loop = col("src") == col("dst")
    merged_value = merge(when(is_self_loop, value).otherwise(carry(value))).alias(
        "value"
    )
    previous_measure = F.max(when(is_self_loop, measure(value))).alias("before")
    checkpoint = IterationCheckpoint()
    while True:
        for _ in range(_STEPS_PER_PASS):
            messages = skew_join(
                edges_with_loops, values.select(col("node").alias("dst"), value), "dst"
            )
            values = messages.groupBy(col("src").alias("node")).agg(
                merged_value, previous_measure
            )
        values = checkpoint.write(
            values.select(
                "node", value, (measure(value) != col("before")).alias("changed")
            )
        )
        if values.where("changed").isEmpty():
            break
        values = shortcut(values)
    return values.drop("changed")


def _merge_along_chains(sketches: DataFrame, edges: DataFrame) -> DataFrame:
    """Point each node at a successor that is still changing, then merge sketches by pointer jumping."""
    changed_nodes = sketches.where("changed").select(col("node").alias("dst"))
    pointers = (
        skew_join(edges, changed_nodes, "dst")
        .groupBy(col("src").alias("node"))
        .agg(F.min("dst").alias("next"))
    )
    checkpoint = IterationCheckpoint()
    has_next = isnotnull("next")
    linked_sketches = checkpoint.write(
        sketches.drop("changed").join(pointers, "node", "left")
    )
    for _ in range(changed_nodes.count().bit_length()):
        with_successor = skew_join(
            linked_sketches.where(has_next),
            linked_sketches.toDF("next", "ahead", "after_next"),
            "next",
        )
        merged = with_successor.select(
            "node", hll_union("value", "ahead"), "after_next"
        )
        linked_sketches = checkpoint.write(
            linked_sketches.where(~has_next).union(merged)
        )
    return linked_sketches


def _propagate_sketches(sketches: DataFrame, edges_with_loops: DataFrame) -> DataFrame:
    """Propagate the ``(node, value, est_size, n_idle)`` sketches by one hop and add a ``changed`` flag.

    ``n_idle`` counts the consecutive steps in which a small sketch has not changed. Idle sketches are
    not resent along the edges, and a converged node keeps only its size.
    """
    is_self_loop = col("src") == col("dst")
    n_idle = col("n_idle")
    size = col("est_size")
    previous_size = col("before")
    is_active = n_idle < _IDLE_STEPS_TO_CONVERGE
    messages = skew_join(
        edges_with_loops, sketches.withColumnRenamed("node", "dst"), "dst"
    ).where(is_self_loop | (n_idle == 0))
    merged = messages.groupBy(col("src").alias("node")).agg(
        hll_union_agg("value").alias("value"),
        F.max(when(is_self_loop, size)).alias("before"),
        F.max(when(is_self_loop, n_idle)).alias("n_idle"),
    )
    return (
        merged.withColumn(
            "est_size",
            when(is_active, hll_sketch_estimate("value")).otherwise(previous_size),
        )
        .withColumn(
            "n_idle",
            when(
                (size == previous_size) & (size <= _MAX_LISTED_NODES), n_idle + 1
            ).otherwise(0),
        )
        .select(
            "node",
            when(is_active, col("value")).alias("value"),
            size,
            n_idle,
            (size != previous_size).alias("changed"),
        )
    )


def approx_reach(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, est_size)``, the approximate number of nodes reachable from each node, including itself.

    Each node keeps a HyperLogLog sketch of at most two kilobytes, with a standard error of 2.3%. A node
    that reaches no new nodes at some distance reaches none beyond it, and has already propagated its
    full sketch. It has then converged and is pruned from the graph along with its edges.
    """
    initial_sketches = nodes.groupBy("node").agg(
        hll_sketch_agg("node", _SKETCH_LOG2_BUCKETS).alias("value")
    )
    sketches = materialize(initial_sketches).withColumns(
        {"est_size": lit(1), "n_idle": lit(0)}
    )
    final_sizes = []
    for _ in range(_PASSES_BEFORE_SHORTCUTS):
        edges_with_loops = edges.select("src", "dst").union(
            sketches.select("node", "node")
        )
        for _ in range(_STEPS_PER_PASS):
            sketches = _propagate_sketches(sketches, edges_with_loops)
        sketches = materialize(sketches)
        if sketches.where("changed").isEmpty():
            return union_all([*final_sizes, sketches.select("node", "est_size")])
        final_sizes.append(sketches.where(isnull("value")).select("node", "est_size"))
        sketches = sketches.where(isnotnull("value"))
        for endpoint in ("dst", "src"):
            edges = skew_join(
                edges, sketches.select("node").toDF(endpoint), endpoint, "left_semi"
            )
        edges = materialize(edges)
    converged = propagate_until_converged(
        sketches.select("node", "value"),
        edges,
        hll_union_agg,
        shortcut=lambda unconverged: _merge_along_chains(unconverged, edges),
        measure=hll_sketch_estimate,
    )
    return union_all(
        [
            *final_sizes,
            converged.select("node", hll_sketch_estimate("value").alias("est_size")),
        ]
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as ``(node, score)``. Dangling nodes' scores are redistributed evenly, so scores sum to 1.

    The uniform share is stored as the score of a virtual node with a null id. It links to every node,
    and any score that flows into a dangling node also flows into it. This avoids a global sum in each
    iteration, so several iterations can run between checkpoints.
    """
    out_degrees = edges.groupBy(col("src").alias("node")).agg(
        count("*").alias("degree")
    )
    nodes = materialize(nodes.select("node").join(out_degrees, "node", "left"))
    n_nodes, n_non_dangling = nodes.agg(
        greatest(count("*"), lit(1)), count("degree")
    ).first()
    single_row = nodes.sparkSession.range(1, numPartitions=1)
    virtual_node = lit(None).cast("bigint")
    weight = col("weight")
    teleport_score = (1 - damping) / n_nodes

    weighted_edges = skew_join(edges, nodes.toDF("src", "degree"), "src").withColumn(
        "weight", damping / col("degree")
    )
    edges_to_nodes = weighted_edges.select("src", "dst", weight).union(
        nodes.select(virtual_node, "node", lit(1.0))
    )
    dangling_nodes = nodes.where(isnull("degree")).select(col("node").alias("dst"))
    edges_to_virtual = skew_join(edges_to_nodes, dangling_nodes, "dst").select(
        "src", virtual_node, weight * damping / n_nodes
    )
    # The zero-weight self-loop prevents the virtual node from being dropped when there are no dangling nodes.
    transitions = materialize(
        edges_to_nodes.union(edges_to_virtual).union(
            single_row.select(virtual_node, virtual_node, lit(0.0))
        )
    )

    initial_virtual_score = (
        teleport_score + damping * (1 - n_non_dangling / n_nodes) / n_nodes
    )
    scores = nodes.select("node", lit(1 / n_nodes)).union(
        single_row.select(virtual_node, lit(initial_virtual_score))
    )
    new_score = F.sum(col("score") * weight) + when(
        isnull("dst"), teleport_score
    ).otherwise(0)
    checkpoint = IterationCheckpoint()
    for iteration in range(1, iterations + 1):
        scores = (
            skew_join(transitions, scores.toDF("src", "score"), "src")
            .groupBy("dst")
            .agg(new_score.alias("score"))
        )
        if iteration % _STEPS_PER_PASS == 0:
            scores = checkpoint.write(scores)
    return scores.toDF("node", "score").where(isnotnull("node"))
