"""Build a snapshot of each package's current state from raw registry responses.

Responses come from pip's registry by default. A log may include responses for other package systems, in
the same format, if it identifies them in a ``pkg_system`` column. The snapshot then includes that column too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline_outer,
    json_array_length,
    lit,
    map_values,
    regexp_replace,
    struct,
    substr,
    when,
)

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.functions.arrays import let
from stackmine.functions.names import PACKAGE_KEY_COLUMNS, package_key
from stackmine.operators.joins import max_row_per_key, skew_join

RESPONSE_ORDER_COLUMNS = ["fetched_at", "lookup_id"]
SNAPSHOT_COLUMNS = ["pkg_key", "registry_name", "n_release_files", "is_valid"]

# Spark coerces any JSON value to a string field, so real strings and keys are prefixed with "_" to distinguish them.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_ENVELOPE_SCHEMA = (
    "body struct<_info: struct<_name: string>, _releases: map<string, string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _build_record_struct(name: Column, n_release_files: Column) -> Column:
    return struct(
        name.alias("registry_name"),
        n_release_files.cast("bigint").alias("n_release_files"),
    )


def _parse_response_body(body: Column) -> Column:
    """Parse a response body into a record. Return null unless it is a single JSON object with a string name."""
    # Spark's parser ignores trailing content after the first value. Only a single complete value is
    # valid both as an array element and as an object field, so the body is parsed both ways.
    is_single_value = json_array_length(concat(lit("["), body, lit("]"))) == 1
    envelope = concat(
        lit('{"body":'), regexp_replace(body, _JSON_STRING_PATTERN, '"_$1"'), lit("}")
    )

    def add_file_count(acc: Column, files: Column) -> Column:
        return acc + coalesce(json_array_length(files), lit(0))

    def extract_record(parsed: Column) -> Column:
        name = parsed["body"]["_info"]["_name"]
        releases = parsed["body"]["_releases"]
        n_files = coalesce(
            aggregate(map_values(releases), lit(0), add_file_count), lit(0)
        )
        return when(
            name.startswith("_"), _build_record_struct(substr(name, lit(2)), n_files)
        )

    return when(
        is_single_value,
        let(
            from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS), extract_record
        ),
    )


def _system(df: DataFrame) -> Column:
    return (
        coalesce("pkg_system", lit("pip")) if "pkg_system" in df.columns else lit("pip")
    )


def parse_registry_responses(
    registry_log: DataFrame, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> DataFrame:
    """Add ``pkg_key``, ``registry_name``, ``n_release_files``, ``is_valid`` and ``is_usable`` to the log.

    A response is usable if it is a 404, meaning the package does not exist, or a 200 with a parsable body.
    """
    status = col("http_status")
    not_found_record = _build_record_struct(lit(None).cast("string"), lit(0))
    record = when(status == 404, not_found_record).when(
        status == 200, _parse_response_body(col("body"))
    )
    pkg_key = package_key(_system(registry_log), col("asked_name"), ecosystems)
    # Use a generator so the record is parsed once, regardless of downstream filters.
    responses = registry_log.select(
        "*", pkg_key.alias("pkg_key"), inline_outer(array(record))
    )
    n_files = col("n_release_files")
    return responses.withColumns(
        {"is_valid": n_files > 0, "is_usable": n_files.isNotNull()}
    )


def get_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the failed lookups and unparsable responses, with a ``reason`` column."""
    reason = when(col("http_status") == 200, "unreadable_body").otherwise(
        "failed_lookup"
    )
    return responses.where(~col("is_usable")).select(
        "lookup_id",
        "asked_name",
        "fetched_at",
        "http_status",
        "body",
        reason.alias("reason"),
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the snapshot columns, ``fetched_at`` and ``lookup_id`` of each package's latest usable response."""
    return max_row_per_key(
        responses.where("is_usable").select(*SNAPSHOT_COLUMNS, *RESPONSE_ORDER_COLUMNS),
        ["pkg_key"],
        RESPONSE_ORDER_COLUMNS,
    )


def registry_snapshot(
    registry_log: DataFrame, ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS
) -> DataFrame:
    """Return ``(pkg_key, registry_name, n_release_files, is_valid)``. A package is valid if it has a release file."""
    responses = parse_registry_responses(registry_log, ecosystems)
    if "pkg_system" not in registry_log.columns:
        return get_latest_responses(responses).select(*SNAPSHOT_COLUMNS)
    usable_responses = responses.where("is_usable").select(
        _system(responses).alias("pkg_system"),
        *SNAPSHOT_COLUMNS,
        *RESPONSE_ORDER_COLUMNS
    )
    return max_row_per_key(
        usable_responses, PACKAGE_KEY_COLUMNS, RESPONSE_ORDER_COLUMNS
    ).drop(*RESPONSE_ORDER_COLUMNS)


def validate_packages(
    packages: DataFrame,
    snapshot: DataFrame,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
) -> DataFrame:
    """Add ``is_valid`` and ``install_name`` to rows with ``(pkg_system, pkg_key)``.

    Packages from a trusted system, such as apt, are always valid. Packages from other systems, such as pip,
    must be valid in their registry and use its canonical name. Packages from an unknown system are invalid.
    """
    pkg_system = col("pkg_system")
    pkg_key = col("pkg_key")
    valid_packages = snapshot.where("is_valid").select(
        _system(snapshot).alias("pkg_system"), pkg_key, "registry_name"
    )
    install_name = when(pkg_system.isin(ecosystems.trusted), pkg_key).when(
        pkg_system.isin(*ecosystems.systems), col("registry_name")
    )
    return skew_join(packages, valid_packages, PACKAGE_KEY_COLUMNS, "left").select(
        *packages.columns,
        install_name.isNotNull().alias("is_valid"),
        install_name.alias("install_name")
    )
