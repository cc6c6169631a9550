"""Validate inference requests and resolve imported modules to installable packages.

``imports`` contains distinct ``(project_id, module_name)`` rows, which are resolved against pip unless a
``pkg_system`` column is present. ``module_index`` is the output of ``build_module_index``, and
``snapshot`` is the registry snapshot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    explode,
    isnotnull,
    least,
    left,
    length,
    lit,
    sequence,
    substring,
    when,
)

from stackmine.ecosystems import DEFAULT_LANGUAGE, DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.functions.names import PACKAGE_KEY_COLUMNS, package_key
from stackmine.operators.graph import (
    RULE_FLAGS,
    PackageGraph,
    add_package_keys,
    get_package_links,
)
from stackmine.operators.joins import skew_join
from stackmine.operators.registry import validate_packages

OUTPUT_FORMATS = ("dockerfile", "install-commands", "metadata")

# Names are joined on a prefix of at most this length and then compared in full, which bounds
# the number of join keys per module without losing matches.
_JOIN_KEY_LENGTH = 64
_MODULE_KEY_COLUMNS = ["pkg_system", "module_name"]


def validate_requests(
    projects: DataFrame, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> DataFrame:
    """Fill in each project's default options and record the first failed check in ``error``."""

    def option_or_default(name: str, default: str | None) -> Column:
        return when(col(name) != "", col(name)).otherwise(default)

    requests = projects.withColumns(
        {
            "lang": option_or_default("lang", DEFAULT_LANGUAGE),
            "out_format": option_or_default("out_format", OUTPUT_FORMATS[0]),
            "only_rules": option_or_default("only_rules", None),
        }
    )
    error = (
        when(~col("out_format").isin(*OUTPUT_FORMATS), "format")
        .when(~col("only_rules").isin(*RULE_FLAGS), "only")
        .when(~col("lang").isin(*ecosystems.languages), "language")
    )
    return requests.withColumn("error", error)


def get_provided_modules(graph: PackageGraph) -> DataFrame:
    """Return ``(resource_name, pkg_key)`` for the modules that pip packages provide."""
    return (
        get_package_links(graph, "provides")
        .where(col("pkg_system") == "pip")
        .select("resource_name", "pkg_key")
    )


def build_module_index(graph: PackageGraph) -> DataFrame:
    """Build a ``(name, pkg_system, pkg_key, is_resource)`` lookup table from module and package names to packages.

    Only package systems that some language resolves its imports against are indexed.
    """
    module_names = get_package_links(graph, "provides").select(
        "resource_name", *PACKAGE_KEY_COLUMNS, lit(True)
    )
    package_names = add_package_keys(graph.packages, graph.ecosystems).select(
        "pkg_name", *PACKAGE_KEY_COLUMNS, lit(False)
    )
    names = module_names.union(package_names).toDF(
        "name", *PACKAGE_KEY_COLUMNS, "is_resource"
    )
    return names.where(col("pkg_system").isin(graph.ecosystems.importable))


def _with_default_pkg_system(imports: DataFrame) -> DataFrame:
    return (
        imports
        if "pkg_system" in imports.columns
        else imports.withColumn("pkg_system", lit("pip"))
    )


def _matches(modules: DataFrame, module_index: DataFrame) -> DataFrame:
    """Return the index rows that match each module. Exploding modules into their prefixes allows an equi-join."""
    module, name = col("module_name"), col("name")
    prefix_lengths = explode(
        sequence(lit(1), least(length(module), lit(_JOIN_KEY_LENGTH)))
    )
    prefixes = modules.select(
        *_MODULE_KEY_COLUMNS, prefix_lengths.alias("length")
    ).withColumn("start", left(module, "length"))
    keyed_index = module_index.withColumn("start", substring(name, 1, _JOIN_KEY_LENGTH))
    on_boundary = (module == name) | module.startswith(concat(name, lit(".")))
    is_match = (module == name) | (col("is_resource") & module.startswith(name))
    matches = skew_join(prefixes, keyed_index, ["pkg_system", "start"]).where(is_match)
    return matches.select(
        *_MODULE_KEY_COLUMNS, "pkg_key", "is_resource", on_boundary.alias("on_boundary")
    )


def lookup_packages(imports: DataFrame, module_index: DataFrame) -> DataFrame:
    """Return ``(module_name, pkg_key, by_resource, by_name, on_boundary)`` for every package that may provide a module.

    A package matches if it provides a prefix of the module name or has exactly the same name. The
    prefix need not end at a dot; ``on_boundary`` is true if any match covers whole name segments.
    """
    is_resource = col("is_resource")
    matches = _matches(
        _with_default_pkg_system(imports).select(_MODULE_KEY_COLUMNS).distinct(),
        module_index,
    )
    return matches.groupBy("module_name", "pkg_key").agg(
        bool_or(is_resource).alias("by_resource"),
        bool_or(~is_resource).alias("by_name"),
        bool_or("on_boundary").alias("on_boundary"),
    )


def _find_candidate_packages(
    modules: DataFrame,
    module_index: DataFrame,
    whole_segments: bool = False,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
) -> DataFrame:
    """Return each module's candidate ``pkg_key`` values: graph matches (``from_graph``) plus its own name as a fallback."""
    matches = _matches(modules, module_index)
    if whole_segments:
        matches = matches.where("on_boundary")
    fallbacks = modules.select(
        *_MODULE_KEY_COLUMNS,
        package_key(*map(col, _MODULE_KEY_COLUMNS), ecosystems),
        lit(False)
    )
    return matches.select(
        *_MODULE_KEY_COLUMNS, "pkg_key", lit(True).alias("from_graph")
    ).union(fallbacks)


def direct_dependencies(
    imports: DataFrame,
    module_index: DataFrame,
    snapshot: DataFrame,
    whole_segments: bool = False,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
) -> DataFrame:
    """Resolve imports to valid packages, returning ``(project_id, pkg_system, pkg_key, install_name, from_graph)``.

    Each distinct module is resolved once, regardless of how many projects import it. With ``whole_segments``, the
    provider of ``six`` does not match ``sixer``.
    """
    imports = _with_default_pkg_system(imports)
    candidates = _find_candidate_packages(
        imports.select(_MODULE_KEY_COLUMNS).distinct(),
        module_index,
        whole_segments,
        ecosystems,
    )
    resolved = validate_packages(candidates, snapshot, ecosystems).where("is_valid")
    return (
        skew_join(imports, resolved, _MODULE_KEY_COLUMNS)
        .groupBy("project_id", *PACKAGE_KEY_COLUMNS, "install_name")
        .agg(bool_or("from_graph").alias("from_graph"))
    )


def unresolved_imports(
    imports: DataFrame, module_index: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return ``(module_name, n_projects, reason)`` for modules with no valid candidate package."""
    modules = imports.groupBy("module_name").agg(count("*").alias("n_projects"))
    reason = (
        when(bool_or("is_valid"), None)
        .when(bool_or("from_graph"), "invalid_match")
        .when(count("is_valid") > 0, "not_released")
        .otherwise("unknown")
    )
    candidates = skew_join(
        _find_candidate_packages(_with_default_pkg_system(modules), module_index),
        snapshot,
        "pkg_key",
        "left",
    )
    reasons = (
        candidates.groupBy("module_name")
        .agg(reason.alias("reason"))
        .where(isnotnull("reason"))
    )
    return modules.join(reasons, "module_name")
