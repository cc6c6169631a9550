"""Extract imports and calls from Python projects.

``parsed`` is the output of ``parse_sources``, and ``stdlib`` lists the top-level modules of
the standard library in ``module_name``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    desc,
    explode,
    inline,
    isnotnull,
    last,
    length,
    lit,
    posexplode,
    struct,
    substring_index,
    transform,
    when,
)

from stackmine.functions import ColumnOrName
from stackmine.functions.arrays import collect_sorted
from stackmine.functions.import_scan import scan_imports
from stackmine.functions.python_syntax import parse_python_syntax
from stackmine.functions.urls import last_segment, strip_trailing_slashes
from stackmine.operators.joins import skew_join, top_n_per_key
from stackmine.operators.key_filters import prefilter_by_keys

FILE_KEY_COLUMNS = ["project_id", "file_path"]


def top_module(name: ColumnOrName) -> Column:
    return substring_index(name, ".", 1)


def _scan_import_events(text: Column) -> Column:
    def to_import_event(module: Column) -> Column:
        return struct(lit("import"), module, module, lit(None), lit(None))

    return transform(scan_imports(text), to_import_event)


def parse_sources(
    files: DataFrame, with_calls: bool | Column = False, recover: bool = False
) -> DataFrame:
    """Parse source files into ``(project_id, file_path, n_chars, parse_status, events)``.

    A file that fails to parse has no events. With ``recover``, its imports come from a text scan
    instead, which allows environments to be inferred for Python 2 projects. There is no limit on nesting depth.
    """
    text = col("source_text")
    parsed = files.withColumn("syntax", parse_python_syntax(text, with_calls)).select(
        *FILE_KEY_COLUMNS, text, "syntax.*"
    )
    if recover:
        scanned_events = _scan_import_events(text).cast(
            parsed.schema["events"].dataType
        )
        has_syntax_error = col("parse_status") == "syntax_error"
        parsed = parsed.withColumn(
            "events", when(has_syntax_error, scanned_events).otherwise(col("events"))
        )
    return parsed.select(
        *FILE_KEY_COLUMNS,
        length(text).cast("bigint").alias("n_chars"),
        "parse_status",
        "events"
    )


def prefilter_project_files(projects: DataFrame, source_files: DataFrame) -> DataFrame:
    """Filter files to a small set of ``projects`` without shuffling source text. A few false positives may remain."""
    # Ids are mostly ingested in order, so a range predicate lets the scan skip most files.
    min_id, max_id = projects.agg(F.min("project_id"), F.max("project_id")).first()
    return prefilter_by_keys(
        source_files.where(col("project_id").between(min_id, max_id)),
        projects,
        "project_id",
    )


def parse_projects(
    projects: DataFrame,
    source_files: DataFrame,
    with_calls: bool | Column = False,
    recover: bool = False,
) -> DataFrame:
    """Run ``parse_sources`` on the file at each project's path, or on the ``.py`` files directly under that path.

    ``.py`` files are parsed before any shuffle, so only their events are joined to the projects.
    The few single-file projects without a ``.py`` extension are selected first with a semi join.
    """
    path = col("file_path")
    root = col("root")
    is_py_file = col("file_path").endswith(".py")
    roots = projects.select(
        "project_id", strip_trailing_slashes("project_path").alias("root")
    )
    non_py_files = skew_join(
        source_files.where(~is_py_file),
        roots.toDF(*FILE_KEY_COLUMNS).where(~is_py_file),
        FILE_KEY_COLUMNS,
        "left_semi",
    )
    parsed = parse_sources(
        source_files.where(is_py_file).unionByName(non_py_files), with_calls, recover
    )
    is_in_root_dir = is_py_file & (path == concat(root, lit("/"), last_segment(path)))
    return (
        skew_join(parsed, roots, "project_id")
        .where((path == root) | is_in_root_dir)
        .drop("root")
    )


def _mark_third_party(df: DataFrame, module_col: str, stdlib: DataFrame) -> DataFrame:
    """Add ``is_third_party``, true when the top-level module of ``module_col`` is not in the standard library."""
    stdlib_lookup = stdlib.select(
        col("module_name").alias("top_module"), lit(False).alias("is_third_party")
    )
    joined = skew_join(
        df.withColumn("top_module", top_module(module_col)),
        stdlib_lookup,
        "top_module",
        "left",
    )
    return joined.fillna(True, ["is_third_party"]).drop("top_module")


def extract_python_imports(parsed: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Return one ``(project_id, file_path, module_name, is_third_party)`` row per file and imported module."""
    modules = parsed.select(
        *FILE_KEY_COLUMNS, explode(array_distinct("events.module")).alias("module_name")
    )
    return _mark_third_party(
        modules.where(isnotnull("module_name")), "module_name", stdlib
    )


def extract_third_party_imports(parsed: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Return ``(project_id, file_path, module_name)`` for imports from outside the standard library."""
    return (
        extract_python_imports(parsed, stdlib)
        .where("is_third_party")
        .drop("is_third_party")
    )


def aggregate_project_imports(parsed: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Return ``(project_id, module_name, n_files)`` for each project's distinct third-party imports."""
    return (
        extract_third_party_imports(parsed, stdlib)
        .groupBy("project_id", "module_name")
        .agg(F.count("*").alias("n_files"))
    )


def build_recovery_report(parsed: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Return ``(project_id, n_unparsed, recovered)``: the count of unparsable files and the modules only they import."""
    is_unparsed = col("parse_status") == "syntax_error"
    scanned_imports, parsed_imports = (
        aggregate_project_imports(parsed.where(condition), stdlib)
        for condition in (is_unparsed, ~is_unparsed)
    )
    recovered_by_project = scanned_imports.join(
        parsed_imports, ["project_id", "module_name"], "left_anti"
    ).groupBy("project_id")
    unparsed_counts = (
        parsed.where(is_unparsed)
        .groupBy("project_id")
        .agg(F.count("*").alias("n_unparsed"))
    )
    return unparsed_counts.join(
        recovered_by_project.agg(collect_sorted("module_name").alias("recovered")),
        "project_id",
        "left",
    )


def extract_python_call_sites(parsed: DataFrame) -> DataFrame:
    """Return ``(project_id, file_path, call_root, call_suffix, n_calls)`` without resolving aliases."""
    calls = parsed.select(*FILE_KEY_COLUMNS, inline("events")).where(
        col("kind") == "call"
    )
    by_call_site = calls.groupBy(
        *FILE_KEY_COLUMNS,
        col("name").alias("call_root"),
        col("suffix").alias("call_suffix")
    )
    return by_call_site.agg(F.count("*").alias("n_calls"))


def qualify_calls(parsed: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Return ``(project_id, file_path, call_name)`` for each distinct call, using its fully qualified name.

    A call's root is resolved through one level of aliasing, then prefixed with the third-party
    module it was imported from. Scopes are ignored: the most recent preceding binding in the file is used.
    The three as-of lookups share a single shuffle by file.
    """
    kind = col("kind")
    name = col("name")
    alias = col("alias")
    is_import = kind.isin("import", "from")
    is_call = kind == "call"

    def forward_fill(value: Column, partition_key: Column) -> Column:
        return last(value, ignorenulls=True).over(
            Window.partitionBy(*FILE_KEY_COLUMNS, partition_key).orderBy("seq")
        )

    events = parsed.select(
        *FILE_KEY_COLUMNS, posexplode("events").alias("seq", "event")
    ).select(*FILE_KEY_COLUMNS, "seq", "event.*")
    events = _mark_third_party(events, "module", stdlib).repartition(*FILE_KEY_COLUMNS)

    # An assignment only creates an alias if an earlier import bound the name it refers to.
    local_name = when(is_import, coalesce(alias, name)).otherwise(name)
    events = events.withColumn(
        "is_imported", forward_fill(when(is_import, True), local_name)
    )
    alias_target = when(alias.isNotNull() & col("is_imported"), name)
    resolved_name = when(is_call, forward_fill(alias_target, coalesce(alias, name)))
    events = events.withColumn("root", coalesce(resolved_name, name))
    origin_module = when((kind == "from") & col("is_third_party"), col("module"))
    events = events.withColumn("origin", forward_fill(origin_module, col("root")))

    call_name = concat(concat_ws(".", "origin", "root"), "suffix")
    return (
        events.where(is_call)
        .select(*FILE_KEY_COLUMNS, call_name.alias("call_name"))
        .distinct()
    )


def api_usage_ranking(
    parsed: DataFrame, stdlib: DataFrame, count: int = 5
) -> DataFrame:
    """Return ``(library, rank_no, call_name, n_projects, n_files)`` for each library's most widely used calls."""
    calls = qualify_calls(parsed, stdlib).where(col("call_name").contains("."))
    imported_libraries = extract_third_party_imports(parsed, stdlib).select(
        *FILE_KEY_COLUMNS, top_module("module_name").alias("library")
    )
    usage = (
        calls.withColumn("library", top_module("call_name"))
        .join(imported_libraries, [*FILE_KEY_COLUMNS, "library"], "left_semi")
        .groupBy("library", "call_name")
        .agg(
            count_distinct("project_id").alias("n_projects"),
            F.count("*").alias("n_files"),
        )
    )
    ranked = top_n_per_key(usage, ["library"], [desc("n_projects"), "call_name"], count)
    return ranked.select("library", "rank_no", "call_name", "n_projects", "n_files")
