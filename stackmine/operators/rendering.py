"""Render install plans as steps, commands, Dockerfiles, requirements files and JSON documents.

``plans`` is the output of ``build_install_plans``. Every output except the summary and the metadata is
a projection of it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    exists,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.functions import render
from stackmine.functions.arrays import collect_sorted, size_as_long, coalesce_empty
from stackmine.operators.closure import collect_package_lists
from stackmine.operators.python_sources import (
    FILE_KEY_COLUMNS,
    qualify_calls,
    extract_third_party_imports,
)


def build_install_plans(requests: DataFrame, planned_packages: DataFrame) -> DataFrame:
    """Return each request with its ``packages`` in install order and a ``needs_other_system`` flag.

    ``planned_packages`` is the output of ``closure.plan_package_lists`` or ``closure.plan_packages``.
    """
    package_lists = (
        collect_package_lists(planned_packages)
        if "position" in planned_packages.columns
        else planned_packages
    )
    flagged = package_lists.withColumn(
        "needs_other_system",
        exists("packages.install_name", lambda name: name.isNull()),
    )
    installable = F.filter(
        "packages", lambda package: package["install_name"].isNotNull()
    )
    # Skip the filter when there is nothing to remove, so the array is copied in bulk rather than element by element.
    packages = when(col("needs_other_system"), installable).otherwise(col("packages"))
    plans = flagged.select(
        "project_id", packages.alias("packages"), "needs_other_system"
    )
    # Force a sort-merge join: Spark estimates the lists' size from their much smaller roots and would broadcast them.
    joined = requests.join(plans.hint("merge"), "project_id", "left")
    return joined.withColumn("packages", coalesce_empty("packages")).fillna(
        False, ["needs_other_system"]
    )


def install_steps(
    plans: DataFrame, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> DataFrame:
    """Return ``(project_id, step_no, command, args, pinned_args)``. Packages must have a ``version`` field."""
    package_schema = plans.schema["packages"].dataType.elementType

    def build_setup_step(system: Column) -> Column:
        return struct(
            *(
                system if field == "pkg_system" else lit(None)
                for field in package_schema.names
            )
        )

    setup_steps = transform(
        render.systems_requiring_setup(col("packages"), ecosystems), build_setup_step
    )
    steps = concat(setup_steps.cast(ArrayType(package_schema.toNullable())), "packages")
    # Explode before rendering so Spark can use code generation instead of evaluating higher-order functions.
    exploded = plans.select("project_id", posexplode(steps).alias("index", "step"))
    system, name, version = (
        col("step")[field] for field in ("pkg_system", "install_name", "version")
    )
    pinned_name = render.pinned_name(system, name, version, ecosystems)
    return exploded.select(
        "project_id",
        (col("index") + 1).alias("step_no"),
        render.lookup_setting(
            system, ecosystems.systems, lambda config: config.command
        ).alias("command"),
        render.step_args(system, name, ecosystems).alias("args"),
        render.step_args(system, pinned_name, ecosystems).alias("pinned_args"),
    )


def with_rendered_outputs(
    plans: DataFrame, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS, separator: str = ","
) -> DataFrame:
    """Add ``dockerfile_data``, ``dockerfile`` and ``install_commands``. Only the selected columns are computed."""
    *request_cols, packages = map(col, ("project_path", "lang", "cmd", "packages"))
    return plans.withColumns(
        {
            "dockerfile_data": render.dockerfile_data(
                *request_cols, render.install_steps(packages, ecosystems), ecosystems
            ),
            "dockerfile": render.dockerfile(*request_cols, packages, ecosystems),
            "install_commands": render.install_commands(
                packages, ecosystems, separator
            ),
        }
    )


def render_install_commands(
    plans: DataFrame, separator: str = ",", ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> DataFrame:
    """Return ``(project_id, install_commands)`` with all install steps on one line."""
    return with_rendered_outputs(plans, ecosystems, separator).select(
        "project_id", "install_commands"
    )


def render_dockerfiles(
    plans: DataFrame, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> DataFrame:
    """Return ``(project_id, n_packages, dockerfile)``. Each Dockerfile installs the dependencies and runs the project."""
    return with_rendered_outputs(plans, ecosystems).select(
        "project_id", size_as_long("packages").alias("n_packages"), "dockerfile"
    )


def render_requirements(plans: DataFrame) -> DataFrame:
    """Return ``(project_id, requirements_text, n_packages)``, listing the pip packages in install order."""
    text = render.render_requirements_file(col("packages"))
    pip_names = render.pip_names(col("packages"))
    return plans.select(
        "project_id",
        text.alias("requirements_text"),
        size_as_long(pip_names).alias("n_packages"),
    )


def _transitive_packages() -> Column:
    return F.filter("packages", lambda package: package["is_transitive"])


def _count_not_in(names: Column, excluded: Column) -> Column:
    """Count the ``names`` not in ``excluded``. ``array_except`` runs in linear time but drops duplicates."""
    has_duplicates = size(array_distinct(names)) < size(names)
    filtered_names = F.filter(names, lambda name: ~array_contains(excluded, name))
    return size_as_long(
        when(has_duplicates, filtered_names).otherwise(array_except(names, excluded))
    )


def _with_summary_columns(
    plans: DataFrame, imports: DataFrame, direct_deps: DataFrame
) -> DataFrame:
    """Add ``imports``, ``direct_names`` and ``n_name_resolutions``, the number of graph matches not imported by name."""
    project_imports = imports.groupBy("project_id").agg(
        collect_sorted("module_name").alias("imports")
    )
    project_deps = direct_deps.groupBy("project_id").agg(
        collect_sorted("pkg_key", "install_name")["install_name"].alias("direct_names"),
        collect_list(when(col("from_graph"), col("install_name"))).alias(
            "graph_matches"
        ),
    )
    joined = plans.join(project_imports, "project_id", "left").join(
        project_deps, "project_id", "left"
    )
    array_cols = {
        name: coalesce_empty(name)
        for name in ("imports", "direct_names", "graph_matches")
    }
    n_resolutions = _count_not_in(col("graph_matches"), col("imports"))
    return (
        joined.withColumns(array_cols)
        .withColumn("n_name_resolutions", n_resolutions)
        .drop("graph_matches")
    )


def inference_summary(
    plans: DataFrame, imports: DataFrame, direct_deps: DataFrame
) -> DataFrame:
    """Count and list each project's imports, direct dependencies and transitive dependencies."""
    summary = _with_summary_columns(plans, imports, direct_deps).withColumn(
        "transitive_names", _transitive_packages()["install_name"]
    )
    return summary.select(
        "project_id",
        size_as_long("imports").alias("n_imports"),
        "imports",
        size_as_long("direct_names").alias("n_direct"),
        "direct_names",
        "n_name_resolutions",
        size_as_long("transitive_names").alias("n_transitive"),
        "transitive_names",
    )


def collect_parse_results(parsed_files: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Return ``(project_id, files)``, where ``files`` maps each path to its third-party imports and qualified calls."""
    references = parsed_files.select(*FILE_KEY_COLUMNS)
    for extracted in (
        extract_third_party_imports(parsed_files, stdlib),
        qualify_calls(parsed_files, stdlib),
    ):
        references = references.unionByName(extracted, allowMissingColumns=True)
    imports, calls = (collect_sorted(name) for name in ("module_name", "call_name"))
    files = references.groupBy(*FILE_KEY_COLUMNS).agg(
        struct(imports.alias("imports"), calls.alias("calls")).alias("result")
    )
    results_by_path = map_from_entries(collect_sorted("file_path", "result"))
    return files.groupBy("project_id").agg(results_by_path.alias("files"))


def render_metadata(
    plans: DataFrame,
    imports: DataFrame,
    direct_deps: DataFrame,
    parse_results: DataFrame,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
) -> DataFrame:
    """Return ``(project_id, metadata_json)``. ``parse_results`` is the output of ``collect_parse_results``."""

    def build_item(name: Column, system: Column) -> Column:
        return struct(name.alias("name"), system.alias("system"))

    def build_items(packages: Column) -> Column:
        return transform(
            packages,
            lambda package: build_item(package["install_name"], package["pkg_system"]),
        )

    def build_section(values: Column, *extra_fields: Column) -> Column:
        return struct(size(values).alias("count"), *extra_fields, values.alias("items"))

    language_system = render.lookup_setting(
        col("lang"), ecosystems.languages, lambda language: language.system
    )
    direct_items = transform(
        "direct_names", lambda name: build_item(name, language_system)
    )
    document = struct(
        build_section(col("imports")).alias("importedResources"),
        build_section(
            direct_items, col("n_name_resolutions").alias("nameResolutions")
        ).alias("directDependencies"),
        build_section(build_items(_transitive_packages())).alias(
            "transitiveDependencies"
        ),
        coalesce("files", create_map()).alias("packageParseResult"),
        build_items(col("packages")).alias("dependencies"),
        col("dockerfile_data").alias("dockerfileData"),
        "dockerfile",
        col("install_commands").alias("installCommands"),
    )
    enriched = _with_summary_columns(plans, imports, direct_deps).join(
        parse_results, "project_id", "left"
    )
    return with_rendered_outputs(enriched, ecosystems).select(
        "project_id", to_json(document).alias("metadata_json")
    )
