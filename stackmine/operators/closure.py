"""Compute the transitive dependencies of many projects at once by traversing the package graph.

Each task traverses a project from all of its roots together, so traversal results are not shuffled.
If a project's closure is too large for one task, or there are fewer projects than tasks, the graph is
traversed once per distinct root instead. The per-root results are then joined and aggregated by project.

``direct`` has ``(project_id, only_rules, pkg_system, pkg_key)``, ``routes`` is the materialized output
of ``build_rule_set_edges``, and ``snapshot`` is the registry snapshot.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    shiftleft,
    split,
    struct,
    when,
)

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.functions import ColumnOrName
from stackmine.functions.arrays import collect_sorted
from stackmine.functions.names import PACKAGE_KEY_COLUMNS, package_label
from stackmine.operators import depth_first, joint_walks, traversal
from stackmine.operators.graph import DST_COLUMNS, RULE_FLAGS, SRC_COLUMNS
from stackmine.operators.joins import rank_rows, salted_join, skew_join
from stackmine.operators.registry import validate_packages
from stackmine.sources.scratch import materialize

ALL_RULES = "all"
# Sorts before every other character, so node names sort like (rules, system, key).
_SEPARATOR = "\0"
_REACHED_SCHEMA = (
    "array<struct<pkg_system: string, pkg_key: string, is_valid: boolean, hops: int>>"
)
_PLAN_FLAGS = joint_walks.make_flag_decoder(
    is_direct=joint_walks.IS_ROOT, is_transitive=joint_walks.IS_BELOW_ROOT
)


def node_name(rules: ColumnOrName, system: ColumnOrName, key: ColumnOrName) -> Column:
    return concat_ws(_SEPARATOR, rules, system, key)


def split_node_key(node: ColumnOrName) -> dict[str, Column]:
    parts = split(node, _SEPARATOR, 3)
    return {
        name: get(parts, index)
        for index, name in enumerate(["rules", *PACKAGE_KEY_COLUMNS])
    }


def build_rule_set_edges(
    edges: DataFrame, rule_sets: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return ``(src, dst)`` edges with a separate subgraph per rule set, so that one traversal covers them all.

    ``rule_sets`` maps each name to an edge predicate. It defaults to the rule sets that a request can select.
    """
    rule_sets = rule_sets or {
        ALL_RULES: lit(True),
        **{name: col(flag) for name, flag in RULE_FLAGS.items()},
    }
    matching_rule_sets = array(
        *(when(predicate, name) for name, predicate in rule_sets.items())
    )
    # Filtering nulls inside the array would need a lambda, which Spark's codegen does not support.
    exploded = edges.withColumn("rules", explode(matching_rule_sets)).where(
        isnotnull("rules")
    )
    return exploded.select(
        node_name("rules", *SRC_COLUMNS).alias("src"),
        node_name("rules", *DST_COLUMNS).alias("dst"),
    )


def project_roots(direct: DataFrame) -> DataFrame:
    """Return ``(project_id, root)``: the direct dependencies as nodes in the subgraph of the project's rule set."""
    rules = coalesce("only_rules", lit(ALL_RULES))
    return direct.select(
        "project_id", node_name(rules, *PACKAGE_KEY_COLUMNS).alias("root")
    )


def by_project(roots: DataFrame, walks: DataFrame) -> DataFrame:
    """Join each project to the traversal rows in ``walks`` that start from its roots.

    Salting spreads a root with many projects or a large traversal across tasks. A root's rows are never
    replicated more times than it has projects.
    """
    return salted_join(roots, materialize(walks), "root", fans_out=True)


def _validate_reached_packages(
    walks: DataFrame, snapshot: DataFrame, ecosystems: Ecosystems
) -> DataFrame:
    return validate_packages(
        walks.withColumns(split_node_key("node")).drop("rules"), snapshot, ecosystems
    )


def dependency_closure(
    direct: DataFrame,
    routes: DataFrame,
    snapshot: DataFrame,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
    nested: bool = False,
) -> DataFrame:
    """Return ``(project_id, pkg_system, pkg_key, hops, is_valid)``. Traversal continues through invalid packages.

    If ``nested``, return one row per project, with the other columns in a ``packages`` array of structs.
    """
    validate = partial(
        _validate_reached_packages, snapshot=snapshot, ecosystems=ecosystems
    )

    def describe(nodes: DataFrame) -> DataFrame:
        return validate(nodes).withColumn(
            "about", struct(*PACKAGE_KEY_COLUMNS, "is_valid")
        )

    def format_output(node_lists: DataFrame) -> DataFrame:
        if nested:
            return node_lists.select(
                "project_id", col("nodes").cast(_REACHED_SCHEMA).alias("packages")
            )
        return node_lists.select("project_id", inline("nodes")).withColumnRenamed(
            "mark", "hops"
        )

    def traverse_by_root(roots: DataFrame) -> DataFrame:
        reached = by_project(roots, validate(traversal.reachable(roots, routes)))
        rows = reached.groupBy("project_id", *PACKAGE_KEY_COLUMNS, "is_valid").agg(
            F.min("hops").alias("hops")
        )
        packages = collect_list(struct(*PACKAGE_KEY_COLUMNS, "is_valid", "hops")).alias(
            "packages"
        )
        return rows.groupBy("project_id").agg(packages) if nested else rows

    closure = joint_walks.traverse(
        project_roots(direct),
        routes,
        joint_walks.distances,
        describe,
        format_output,
        traverse_by_root,
    )
    return (
        closure
        if nested
        else closure.select("project_id", *PACKAGE_KEY_COLUMNS, "hops", "is_valid")
    )


def dependency_paths(
    direct: DataFrame,
    routes: DataFrame,
    snapshot: DataFrame,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
) -> DataFrame:
    """Return ``(project_id, pkg_system, pkg_key, chain)``: a shortest path to each valid indirect dependency."""

    def format_label(node: Column) -> Column:
        parts = split_node_key(node)
        return package_label(parts["pkg_system"], parts["pkg_key"])

    roots = project_roots(direct)
    paths = _validate_reached_packages(
        traversal.reachable(roots, routes, format_label), snapshot, ecosystems
    ).where("is_valid")
    shortest = F.min(struct("hops", "path"))
    best = (
        by_project(roots, paths)
        .groupBy("project_id", *PACKAGE_KEY_COLUMNS)
        .agg(shortest.alias("best"))
    )
    return best.where(col("best.hops") > 0).select(
        "project_id", *PACKAGE_KEY_COLUMNS, col("best.path").alias("chain")
    )


def _add_plan_details(
    nodes: DataFrame,
    snapshot: DataFrame,
    ecosystems: Ecosystems,
    details: DataFrame | None = None,
) -> DataFrame:
    """Add ``about``: a struct of plan fields for each node's package, or null if it is excluded from plans."""
    entries = _validate_reached_packages(nodes, snapshot, ecosystems)
    fields = [*PACKAGE_KEY_COLUMNS, "install_name"]
    if details is not None:
        entries = skew_join(entries, details, PACKAGE_KEY_COLUMNS, "left")
        fields = fields + details.drop(*PACKAGE_KEY_COLUMNS).columns
    is_planned = col("is_valid") | ~col("pkg_system").isin(*ecosystems.systems)
    return entries.withColumn("about", when(is_planned, struct(*fields)))


def _plan_packages_by_root(
    roots: DataFrame, routes: DataFrame, describe: joint_walks.DataFrameTransform
) -> DataFrame:
    """Compute the result of ``plan_packages`` with one traversal per distinct root.

    The set visited by earlier roots is closed under dependencies, so skipping it preserves the order of a
    later root's remaining nodes. Each package is therefore assigned to the first root that reaches it, at
    its position in that root's traversal.
    """
    walks = describe(depth_first.dfs_post_order(roots, routes)).where(
        isnotnull("about")
    )
    fields = walks.schema["about"].dataType.names
    walks = walks.select(
        "root", "step", "about.*", (col("node") == col("root")).alias("is_root")
    )
    roots = roots.withColumn(
        "root_no", row_number().over(Window.partitionBy("project_id").orderBy("root"))
    )
    # Pack the position into one bigint to avoid a sort-based aggregation. The lowest bit flags the root package.
    position = (
        shiftleft(col("root_no").cast("bigint"), 32)
        + 2 * col("step")
        + col("is_root").cast("int")
    )
    return (
        by_project(roots, walks)
        .groupBy("project_id", *fields)
        .agg(bool_or("is_root").alias("is_direct"), F.min(position).alias("position"))
        .withColumn("is_transitive", col("position") % 2 == 0)
    )


def plan_packages(
    direct: DataFrame,
    routes: DataFrame,
    snapshot: DataFrame,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
) -> DataFrame:
    """Return ``(project_id, pkg_system, pkg_key, install_name, is_direct, is_transitive, position)``.

    Sorting a project's rows by ``position`` gives the depth-first post-order from its roots, taken in
    ascending order with one shared visited set.

    Packages from an unsupported system are kept, without an ``install_name``, so that callers can reject
    such plans. Other invalid packages are traversed but excluded from the result.
    """
    describe = partial(_add_plan_details, snapshot=snapshot, ecosystems=ecosystems)

    def explode_packages(node_lists: DataFrame) -> DataFrame:
        rows = node_lists.select(
            "project_id", posexplode("nodes").alias("position", "package")
        )
        return rows.select("project_id", "package.*", col("position").cast("bigint"))

    roots = project_roots(direct)
    traverse_by_root = partial(_plan_packages_by_root, routes=routes, describe=describe)
    planned = joint_walks.traverse(
        roots,
        routes,
        joint_walks.post_order,
        describe,
        explode_packages,
        traverse_by_root,
        _PLAN_FLAGS,
    )
    return planned.select(
        "project_id",
        *PACKAGE_KEY_COLUMNS,
        "install_name",
        "is_direct",
        "position",
        "is_transitive",
    )


def collect_package_lists(planned: DataFrame) -> DataFrame:
    """Return ``(project_id, packages)``: each project's ``plan_packages`` rows as an array sorted by position."""
    package = struct(*planned.drop("project_id", "position").columns).alias("package")
    return planned.groupBy("project_id").agg(
        collect_sorted("position", package)["package"].alias("packages")
    )


def plan_package_lists(
    direct: DataFrame,
    routes: DataFrame,
    snapshot: DataFrame,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
    details: DataFrame | None = None,
) -> DataFrame:
    """Compute ``collect_package_lists(plan_packages(...))`` without exploding and re-sorting the traversals.

    ``details`` has at most one row per package. Its non-key columns become fields of the package structs.
    """
    describe = partial(
        _add_plan_details, snapshot=snapshot, ecosystems=ecosystems, details=details
    )

    def format_output(node_lists: DataFrame) -> DataFrame:
        return node_lists.withColumnRenamed("nodes", "packages")

    def traverse_by_root(roots: DataFrame) -> DataFrame:
        return collect_package_lists(_plan_packages_by_root(roots, routes, describe))

    all_roots = project_roots(direct)
    return joint_walks.traverse(
        all_roots,
        routes,
        joint_walks.post_order,
        describe,
        format_output,
        traverse_by_root,
        _PLAN_FLAGS,
    )


def install_order(planned: DataFrame, routes: DataFrame) -> DataFrame:
    """Assign a 1-based ``install_pos`` to each project's installable packages from ``plan_packages``.

    A plan can be as large as the graph. Plans that are too large for one task are ranked across partitions.
    """

    def rank_with_window(plans: DataFrame) -> DataFrame:
        return plans.withColumn(
            "rank_no",
            row_number().over(Window.partitionBy("project_id").orderBy("position")),
        )

    installable, max_rows = (
        planned.where(isnotnull("install_name")),
        depth_first.MAX_EDGES_PER_TASK,
    )
    if is_large_graph := routes.count() > max_rows:
        installable = materialize(installable)
        oversized = materialize(
            installable.groupBy("project_id").count().where(col("count") > max_rows)
        )
    if is_large_graph and not oversized.isEmpty():
        small, large = (
            skew_join(installable, oversized, "project_id", how)
            for how in ("left_anti", "left_semi")
        )
        ranked = rank_with_window(small).unionByName(
            rank_rows(large, ["project_id"], ["position"]).drop("group_size")
        )
    else:
        ranked = rank_with_window(installable)
    install_pos = col("rank_no").cast("int").alias("install_pos")
    return ranked.select(
        "project_id",
        install_pos,
        *PACKAGE_KEY_COLUMNS,
        "install_name",
        "is_direct",
        "is_transitive",
    )
