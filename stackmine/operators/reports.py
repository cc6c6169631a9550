"""Reports that compare the corpus, the package graph and the inferred environments."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stackmine.functions import requirements
from stackmine.functions.arrays import collect_sorted, size_as_long, filter_map
from stackmine.functions.dates import utc_month
from stackmine.functions.names import (
    PACKAGE_KEY_COLUMNS,
    mention_key,
    normalized_token,
    package_label,
    package_token,
    token_of,
)
from stackmine.functions.urls import strip_trailing_slashes
from stackmine.operators import (
    closure,
    extraction,
    graph,
    joint_walks,
    pairs,
    traversal,
)
from stackmine.operators.baskets import count_items, to_itemsets, to_weighted_baskets
from stackmine.operators.components import Condensation
from stackmine.operators.graph import (
    DST_COLUMNS,
    EDGE_COLUMNS,
    SRC_COLUMNS,
    PackageGraph,
    deduplicate_packages,
)
from stackmine.operators.joins import salted_join, skew_join, union_all
from stackmine.operators.registry import validate_packages
from stackmine.operators.rules import DEFAULT_MIN_CONFIDENCE
from stackmine.sources.scratch import materialize

# Gives a standard error of 1.2%. Low-cardinality HLL sketches store values individually and are practically exact.
_SKETCH_LG_CONFIG_K = 13


def _filter_package_mentions(mentions: DataFrame) -> DataFrame:
    keyed = mentions.withColumn(
        "pkg_key", mention_key(col("pkg_system"), col("mention"))
    )
    return keyed.where((col("kind") == "pkg") & (col("pkg_key") != ""))


def corpus_package_usage(
    mentions: DataFrame, packages: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Count each package's files, repositories and spellings, and check it against the graph and the registry.

    ``mentions`` has columns ``(file_id, repo, pkg_system, kind, mention)``.
    """
    usage = (
        _filter_package_mentions(mentions)
        .groupBy(*PACKAGE_KEY_COLUMNS)
        .agg(
            count_distinct("file_id").alias("n_files"),
            count_distinct("repo").alias("n_repos"),
            count_distinct("mention").alias("n_spellings"),
        )
    )
    enriched = usage.join(deduplicate_packages(packages), PACKAGE_KEY_COLUMNS, "left")
    enriched = enriched.select(
        *usage.columns, isnotnull("canonical_id").alias("in_graph")
    )
    return validate_packages(enriched, snapshot).drop("install_name")


def audit_apt_packages(
    mentions: DataFrame, packages: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compare the apt packages the graph expects with those actually installed, for each file that uses pip.

    Returns ``(file_id, n_pip, n_unknown, confirmed, missing, unexplained)``. The graph is traversed once
    per distinct pip package, and files are joined only to the reachable apt packages, as one array per pip package.
    """
    installed = materialize(
        _filter_package_mentions(mentions)
        .select("file_id", *PACKAGE_KEY_COLUMNS)
        .distinct()
    )
    is_apt = col("pkg_system") == "apt"
    pkg_key = col("pkg_key")
    node = closure.node_name(lit(closure.ALL_RULES), *PACKAGE_KEY_COLUMNS)
    roots = installed.where(~is_apt).select("file_id", node.alias("root"))
    routes = materialize(
        closure.build_rule_set_edges(edges, {closure.ALL_RULES: lit(True)})
    )
    reachable_apt = (
        traversal.reachable(roots, routes)
        .withColumns(closure.split_node_key("node"))
        .where(is_apt)
    )
    apt_deps = reachable_apt.groupBy("root").agg(collect_list(pkg_key).alias("needs"))
    apt_deps = apt_deps.withColumns(closure.split_node_key("root")).select(
        *PACKAGE_KEY_COLUMNS, "needs"
    )
    enriched = skew_join(
        installed,
        deduplicate_packages(packages).join(apt_deps, PACKAGE_KEY_COLUMNS, "full"),
        PACKAGE_KEY_COLUMNS,
        "left",
    )
    file_stats = enriched.groupBy("file_id").agg(
        count_if(~is_apt).alias("n_pip"),
        count_if(~is_apt & isnull("canonical_id")).alias("n_unknown"),
        collect_list(when(is_apt, pkg_key)).alias("installed"),
        flatten(collect_list("needs")).alias("expected"),
    )
    return file_stats.where(col("n_pip") > 0).select(
        "file_id",
        "n_pip",
        "n_unknown",
        sort_array(array_intersect("expected", "installed")).alias("confirmed"),
        sort_array(array_except("expected", "installed")).alias("missing"),
        sort_array(array_except("installed", "expected")).alias("unexplained"),
    )


def approx_package_reach(files: DataFrame) -> DataFrame:
    """Estimate how many repositories install each package, per month and overall (period ``all``).

    Returns ``(token, period, est_repos)``. Only one HLL sketch per task, package and month is shuffled,
    and the total is the union of the monthly sketches.
    """
    mentions = files.select(
        "repo", "saved_at", explode(extraction.file_mentions()).alias("found")
    )
    # Hash the repository name first, because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("repo"), _SKETCH_LG_CONFIG_K)
    monthly_sketches = (
        mentions.where(col("found.kind") == "pkg")
        .groupBy(
            token_of(col("found")).alias("token"), utc_month("saved_at").alias("month")
        )
        .agg(sketch.alias("sketch"))
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        monthly_sketches.withColumn("period", periods)
        .groupBy("token", "period")
        .agg(estimate.alias("est_repos"))
    )


def association_evidence(
    edges: DataFrame, baskets: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Count the baskets containing each association edge's source and both its endpoints, and assign a ``verdict``."""
    normalized = baskets.select(transform("tokens", normalized_token).alias("tokens"))
    weighted_baskets = materialize(to_weighted_baskets(to_itemsets(normalized)))
    item_counts = count_items(weighted_baskets)
    edges = edges.select(
        *EDGE_COLUMNS,
        package_token(*SRC_COLUMNS).alias("from"),
        package_token(*DST_COLUMNS).alias("to"),
    )
    edges = skew_join(edges, item_counts.toDF("from", "n_src"), "from", "left")
    edges = skew_join(edges, item_counts.toDF("to", "n_dst"), "to", "left").fillna(
        0, ["n_src", "n_dst"]
    )

    # Search from the less frequent endpoint to avoid fanning out the baskets of a popular package with many edges.
    endpoints = when(col("n_src") <= col("n_dst"), array("from", "to")).otherwise(
        array("to", "from")
    )
    edges = materialize(
        edges.select(
            *EDGE_COLUMNS, "n_src", endpoints[0].alias("src"), endpoints[1].alias("dst")
        )
    )
    matched_pairs = pairs.find_pairs(
        weighted_baskets, edges.select("src", "dst").distinct()
    )
    pair_counts = matched_pairs.groupBy("src", "dst").agg(
        F.sum("weight").alias("n_both")
    )

    confidence = try_divide("n_both", "n_src")
    verdict = (
        when(col("n_src") == 0, "unseen")
        .when(confidence >= min_confidence, "supported")
        .otherwise("weak")
    )
    edge_stats = edges.join(pair_counts, ["src", "dst"], "left").fillna(0, ["n_both"])
    return edge_stats.select(
        *EDGE_COLUMNS,
        "n_src",
        "n_both",
        confidence.alias("observed_confidence"),
        verdict.alias("verdict"),
    )


def _count_packages_by_root(
    roots: DataFrame, edges: DataFrame, choices: dict[str, Column], snapshot: DataFrame
) -> DataFrame:
    """Compute the ``rule_source_comparison`` counts with one traversal per distinct root and rule set."""
    direct_deps = roots.withColumns(closure.split_node_key("root"))
    deps_by_rule_set = direct_deps.select(
        "pkg_key", explode(lit(list(choices))).alias("rules")
    )
    roots = deps_by_rule_set.select(
        closure.node_name("rules", lit("pip"), "pkg_key").alias("root")
    )
    reachable = traversal.reachable(
        roots, materialize(closure.build_rule_set_edges(edges, choices))
    )
    reachable = reachable.withColumns(
        {
            **closure.split_node_key("node"),
            "root": closure.split_node_key("root")["pkg_key"],
        }
    )

    # Aggregate the traversals into flags first, so projects are joined once rather than once per rule set.
    flags = reachable.groupBy("root", *PACKAGE_KEY_COLUMNS).agg(
        *(bool_or(col("rules") == name).alias(name) for name in choices)
    )
    flags = validate_packages(flags, snapshot).where("is_valid")
    flags = flags.withColumn(
        "direct", (col("pkg_system") == "pip") & (col("pkg_key") == col("root"))
    )
    flag_names = ["direct", *choices]
    return (
        closure.by_project(
            direct_deps.select("project_id", col("pkg_key").alias("root")), flags
        )
        .groupBy("project_id", *PACKAGE_KEY_COLUMNS)
        .agg(*(bool_or(flag).alias(flag) for flag in flag_names))
        .groupBy("project_id")
        .agg(*(count_if(flag).alias(f"n_{flag}") for flag in flag_names))
    )


def rule_source_comparison(
    requests: DataFrame,
    direct_deps: DataFrame,
    package_graph: PackageGraph,
    associations: DataFrame,
    snapshot: DataFrame,
) -> DataFrame:
    """Count the valid packages that each request installs directly and under each rule set.

    The ``strong`` rule set adds only the strong associations to the resource edges. Each edge has a bitmask
    of the rule sets that may use it, so a single traversal of one copy of the graph covers them all.
    """
    nodes = package_graph.packages
    edges = graph.build_dependency_edges(
        package_graph, graph.resolve_associations(nodes, associations)
    )
    edges = edges.join(
        graph.build_association_edges(
            nodes, graph.filter_strong_associations(associations)
        ),
        EDGE_COLUMNS,
        "left",
    )
    choices = {
        "deps": col("by_resource"),
        "assoc": col("by_association"),
        "both": lit(True),
        "strong": col("by_resource") | isnotnull("n_associations"),
    }
    # The "direct" bit is never set on an edge, so only roots have it.
    flag_bits = {
        flag: 1 << position for position, flag in enumerate(["direct", *choices])
    }
    edge_mask = sum(
        when(predicate, flag_bits[name]).otherwise(0)
        for name, predicate in choices.items()
    )
    node_key = partial(closure.node_name, lit(closure.ALL_RULES))
    routes = materialize(
        edges.select(node_key(*SRC_COLUMNS), edge_mask, node_key(*DST_COLUMNS)).toDF(
            "src", "ordinal", "dst"
        )
    )
    roots = direct_deps.select(
        "project_id", node_key(lit("pip"), "pkg_key").alias("root")
    )

    def annotate_nodes(df: DataFrame) -> DataFrame:
        validated = validate_packages(
            df.withColumns(closure.split_node_key("node")), snapshot
        )
        return validated.withColumn("about", when(col("is_valid"), struct("is_valid")))

    def count_flagged(flag: str) -> Column:
        return size_as_long(
            F.filter("nodes.mark", lambda mask: mask.bitwiseAND(flag_bits[flag]) != 0)
        ).alias(f"n_{flag}")

    def select_counts(node_lists: DataFrame) -> DataFrame:
        return node_lists.select("project_id", *map(count_flagged, flag_bits))

    count_by_root = partial(
        _count_packages_by_root, edges=edges, choices=choices, snapshot=snapshot
    )
    counts = joint_walks.traverse(
        roots,
        routes,
        joint_walks.open_bits,
        annotate_nodes,
        select_counts,
        count_by_root,
    )
    return requests.select("project_id").join(counts, "project_id", "left").fillna(0)


def extract_declared_requirements(
    projects: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Return the projects with a top-level ``requirements.txt``, with its distinct pip keys in ``declared``."""
    suffix = "/requirements.txt"
    path = col("file_path")
    candidates = source_files.where(path.endswith(suffix) & isnotnull("source_text"))
    requirements_files = skew_join(candidates, projects, "project_id")
    requirements_files = requirements_files.where(
        path == concat(strip_trailing_slashes("project_path"), lit(suffix))
    )
    pkg_keys = filter_map(
        requirements.extract_mentions(col("source_text")),
        lambda mention: when(
            mention["kind"] == "pkg",
            mention_key(mention["pkg_system"], mention["mention"]),
        ),
    )
    # Wrap the parsing in a generator so that predicate pushdown cannot move it below the join.
    declared = explode(array(array_distinct(array_remove(pkg_keys, ""))))
    return requirements_files.select(*projects.columns, declared.alias("declared"))


def declared_vs_inferred(declared: DataFrame, project_closure: DataFrame) -> DataFrame:
    """Return ``(project_id, n_declared, n_confirmed, unused, undeclared)`` for projects that declare requirements."""
    installed = project_closure.where(col("is_valid") & (col("pkg_system") == "pip"))
    installed = skew_join(installed, declared, "project_id", "left_semi")
    # The outer explode keeps one row with a null key for a project with no declared packages.
    declared_keys = declared.select(
        "project_id", posexplode_outer("declared").alias("line", "pkg_key")
    )
    pkg_key = col("pkg_key")
    is_declared = isnotnull("line")
    is_installed = isnotnull("hops")
    return (
        declared_keys.join(installed, ["project_id", "pkg_key"], "full")
        .groupBy("project_id")
        .agg(
            count_if(is_declared).alias("n_declared"),
            count_if(is_declared & is_installed).alias("n_confirmed"),
            collect_sorted(when(is_declared & ~is_installed, pkg_key)).alias("unused"),
            collect_sorted(when(~is_declared & (col("hops") == 0), pkg_key)).alias(
                "undeclared"
            ),
        )
    )


def shared_environments(project_closure: DataFrame) -> DataFrame:
    """Return ``(first_project_id, environment, n_projects)`` for each distinct set of installed packages.

    ``project_closure`` is the output of ``closure.dependency_closure``. Its nested form avoids a group-by on project.
    """

    def label_if_valid(package: Column) -> Column:
        return when(
            package["is_valid"],
            package_label(package["pkg_system"], package["pkg_key"]),
        )

    if "packages" in project_closure.columns:
        with_valid_packages = project_closure.where(
            array_contains("packages.is_valid", True)
        )
        environments = with_valid_packages.select(
            "project_id", sort_array(filter_map("packages", label_if_valid))
        )
    else:
        environments = (
            project_closure.where("is_valid")
            .groupBy("project_id")
            .agg(collect_sorted(package_label()))
        )
    return (
        environments.toDF("project_id", "environment")
        .groupBy("environment")
        .agg(
            F.min("project_id").alias("first_project_id"),
            count("*").alias("n_projects"),
        )
        .select("first_project_id", "environment", "n_projects")
    )


def package_impact(
    packages: DataFrame, direct_deps: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count the other packages and the projects that depend on each package, both directly and in total.

    Packages in a cycle share the same dependents, so the transitive closure is computed on the condensed
    graph, where each strongly connected component is one node weighted by its package count.
    """
    roots = closure.project_roots(direct_deps)
    condensed = Condensation.of(routes, roots.select("root"))
    members = condensed.members.withColumns(closure.split_node_key("name"))
    has_all_rules = col("rules") == closure.ALL_RULES
    component_sizes = (
        members.where(has_all_rules).groupBy(col("component").alias("root")).count()
    )
    root_components = skew_join(
        roots.toDF("project_id", "name"), condensed.members, "name"
    )
    root_components = materialize(
        root_components.select("project_id", col("component").alias("root"))
    )
    reachable = traversal.reachable(
        component_sizes.select("root").union(root_components.select("root")),
        condensed.edges,
    )
    reachable = reachable.select("root", col("node").alias("component"))

    dependents = (
        skew_join(reachable, component_sizes, "root")
        .groupBy("component")
        .agg((F.sum("count") - 1).alias("n_dependents"))
    )
    projects_by_component = salted_join(
        root_components, reachable, "root", fans_out=True
    ).groupBy("component")
    totals = dependents.join(
        projects_by_component.agg(count_distinct("project_id").alias("n_projects")),
        "component",
        "full",
    )
    partial_counts = [
        routes.withColumns(
            {**closure.split_node_key("dst"), "n_direct_dependents": lit(1)}
        ).where(has_all_rules),
        roots.withColumns(
            {**closure.split_node_key("root"), "n_direct_projects": lit(1)}
        ),
        skew_join(members, totals, "component"),
    ]
    metric_cols = [
        "n_direct_dependents",
        "n_dependents",
        "n_direct_projects",
        "n_projects",
    ]
    counts = union_all(partial_counts, pad=True).groupBy(*PACKAGE_KEY_COLUMNS)
    counts = counts.agg(*(F.sum(name).alias(name) for name in metric_cols))
    return (
        deduplicate_packages(packages)
        .select(*PACKAGE_KEY_COLUMNS)
        .join(counts, PACKAGE_KEY_COLUMNS, "left")
        .fillna(0)
    )
