"""Resolve ``-r`` includes in corpus files against the fetched requirements files they reference.

``files`` holds ``(file_id, ftype, remote_path, fname, file_text)``, and ``contents`` is the output
of ``crawl.get_latest_contents``. Expansion has four steps:

1. ``parse_corpus`` parses each corpus file, and ``extract_include_links`` the few responses that may have includes.
2. ``traverse_includes`` computes the read order of each corpus file from the links alone.
3. ``parse_fetched`` parses each reachable response once, regardless of how many files include it.
4. ``expand`` attaches the mentions in read order. Files without includes skip every shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from stackmine.functions import ColumnOrName, installs, requirements
from stackmine.functions.arrays import (
    collect_sorted,
    explode_if_nonempty,
    coalesce_empty,
)
from stackmine.functions.names import token_of
from stackmine.functions.text import decode_utf8
from stackmine.functions.urls import file_url, parent_path, resolve_path
from stackmine.operators import crawl, depth_first, extraction
from stackmine.operators.joins import max_row_per_key, skew_join
from stackmine.operators.key_filters import prefilter_by_keys
from stackmine.sources.scratch import materialize


def _extract_includes(mentions: ColumnOrName, base_path: ColumnOrName) -> Column:
    """Return ``array<struct<ordinal, dst>>`` with each include's 1-based position in ``mentions`` and its URL."""

    def to_include(mention: Column, index: Column) -> Column:
        target_url = resolve_path(base_path, mention["mention"])
        return when(
            mention["kind"] == "req",
            struct((index + 1).alias("ordinal"), target_url.alias("dst")),
        )

    return coalesce_empty(array_compact(transform(mentions, to_include)))


def resolve_includes(files: DataFrame, contents: DataFrame) -> DataFrame:
    """Return ``(file_id, seq, url, outcome, http_status, tokens)`` for each direct include."""
    includes = files.select(
        "file_id", inline(_extract_includes(extraction.file_mentions(), "remote_path"))
    )
    includes = materialize(includes.toDF("file_id", "seq", "url"))
    targets = (
        includes.select("url")
        .distinct()
        .join(prefilter_by_keys(contents, includes, "url"), "url", "left")
    )
    tokens = coalesce_empty(
        transform(requirements.extract_mentions(col("body_text")), token_of)
    )
    outcome = crawl.fetch_outcome("fetched")
    resolved = targets.select(
        "url", outcome.alias("outcome"), "http_status", tokens.alias("tokens")
    )
    return skew_join(includes, resolved, "url")


def parse_corpus(
    files: DataFrame,
    keep_cols: Sequence[str] = (),
    lenient: bool = False,
    ftype: str | None = None,
) -> DataFrame:
    """Return ``(file_id, *keep_cols, url, mentions, includes)`` for files with mentions, optionally of one type."""
    files = extraction.filter_by_file_type(files, ftype) if ftype else files
    mentions = explode_if_nonempty(extraction.file_mentions(lenient, ftype)).alias(
        "mentions"
    )
    parsed = files.select(
        "file_id", *keep_cols, "remote_path", file_url().alias("url"), mentions
    )
    return parsed.withColumn(
        "includes", _extract_includes("mentions", "remote_path")
    ).drop("remote_path")


def extract_include_links(fetch_log: DataFrame) -> DataFrame:
    """Return ``(url, includes)`` for each URL whose latest response has includes, without shuffling bodies."""
    text = when(
        col("body").cast("string").rlike(installs.INCLUDE_OPTION),
        decode_utf8(col("body")),
    )
    includes = _extract_includes(
        requirements.extract_mentions(text), parent_path("url")
    ).alias("includes")
    responses = fetch_log.where(isnotnull("body")).select(
        "url", *crawl.RESPONSE_ORDER, includes
    )
    latest = max_row_per_key(responses, ["url"], crawl.RESPONSE_ORDER)
    return latest.where(size("includes") > 0).select("url", "includes")


def _segment_node_id(
    url: Column,
    file_id: Column | None = None,
    after: Column | None = None,
    until: Column | None = None,
) -> Column:
    """Build the include-graph node ID of a file segment. A file's own ID represents its last segment."""
    id_parts = (
        coalesce(lit(part).cast("string"), lit("")) for part in (file_id, after, until)
    )
    return concat_ws(":", *id_parts, url)


def _build_segment_edges(files_with_includes: DataFrame) -> DataFrame:
    """Build two ordered edges per include: from its file to the preceding segment, then to the included file."""
    file_id, url = col("file_id"), col("url")

    def build_targets(include: Column, index: Column) -> Column:
        after = coalesce(get("includes", index - 1)["ordinal"], lit(0))
        return array(
            _segment_node_id(url, file_id, after, include["ordinal"]),
            _segment_node_id(include["dst"]),
        )

    edges = files_with_includes.select(
        _segment_node_id(url, file_id),
        posexplode(flatten(transform("includes", build_targets))),
    )
    return edges.toDF("src", "ordinal", "dst")


def traverse_includes(parsed: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(file_id, step, url, depth, after, until)`` for the segments of each expanded file, in order.

    A segment lies between mention positions ``after`` and ``until`` of the file at ``url``. Both are null
    for the segment after the last include. The traversal is depth-first and visits each URL once per
    corpus file, so it terminates on cycles. ``parsed`` should be materialized.
    """
    corpus_links = parsed.where(size("includes") > 0).select(
        "file_id", "url", "includes"
    )
    edges = materialize(
        _build_segment_edges(corpus_links.unionByName(links, allowMissingColumns=True))
    )
    # A file's corpus text takes precedence over the fetched copy of its URL, even if they differ.
    roots = corpus_links.select(
        _segment_node_id(col("url"), col("file_id")), _segment_node_id(col("url"))
    ).toDF("root", "barred")
    id_parts = split("node", ":", 4)
    return depth_first.dfs_post_order(roots, edges).select(
        substring_index("root", ":", 1).cast("bigint").alias("file_id"),
        "step",
        id_parts[3].alias("url"),
        # In the graph, a segment preceding an include is one level deeper than its file.
        (col("depth") - (id_parts[2] != "").cast("int")).alias("depth"),
        id_parts[1].try_cast("int").alias("after"),
        id_parts[2].try_cast("int").alias("until"),
    )


def _included_files(visits: DataFrame) -> DataFrame:
    return visits.where((col("depth") > 0) & isnull("until"))


def parse_fetched(fetch_log: DataFrame, visits: DataFrame) -> DataFrame:
    """Return ``(url, http_status, mentions, last_include)`` per visited URL; ``mentions`` is null if undecodable.

    A Bloom filter on these URLs is applied during the log scan, so very few other bodies are shuffled.
    """
    urls = _included_files(visits).select("url")
    contents = crawl.get_latest_contents(
        prefilter_by_keys(fetch_log, urls, "url")
    ).join(urls.distinct(), "url")
    parsed = contents.select(
        "url",
        "http_status",
        requirements.extract_mentions(col("body_text")).alias("mentions"),
    )
    ordinals = transform(
        "mentions", lambda mention, index: when(mention["kind"] == "req", index + 1)
    )
    return parsed.withColumn("last_include", zeroifnull(array_max(ordinals)))


def broken_includes(visits: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return ``(file_id, url, include_depth, problem, http_status)`` for includes that failed to fetch or decode."""
    included = _included_files(visits)
    problem = (
        when(isnull("last_include"), "missing")
        .when(isnull("mentions"), "undecodable")
        .when(col("http_status") != 200, "error_page")
    )
    broken = (
        skew_join(included, fetched, "url", "left")
        .withColumn("problem", problem)
        .where(isnotnull("problem"))
    )
    return broken.select(
        "file_id", "url", col("depth").alias("include_depth"), "problem", "http_status"
    )


def _slice_mentions(mentions: Column, after: Column, until: Column) -> Column:
    """Return the package and URL mentions between two positions. A null ``until`` means the end of the file."""
    segment = F.slice(mentions, after + 1, coalesce(until, size(mentions)) - after)
    return coalesce_empty(F.filter(segment, lambda mention: mention["kind"] != "req"))


def _build_passage(url: Column, depth: Column, mentions: Column) -> Column:
    return struct(
        url.alias("source_url"),
        depth.alias("include_depth"),
        mentions.alias("mentions"),
    )


def expand(parsed: DataFrame, fetched: DataFrame, visits: DataFrame) -> DataFrame:
    """Expand the mentions of ``parsed`` into ``passages``, each a ``struct<source_url, include_depth, mentions>``."""
    mentions = col("mentions")
    is_root_file = col("depth") == 0
    included = skew_join(
        visits.where(~is_root_file), fetched.drop("http_status"), "url"
    )
    segments = (
        included.withColumn(
            "mentions",
            _slice_mentions(mentions, coalesce("after", "last_include"), col("until")),
        )
        .unionByName(visits.where(is_root_file), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            collect_sorted("step", "url", "depth", "after", "until", mentions).alias(
                "stretches"
            )
        )
    )

    def to_passage(segment: Column) -> Column:
        after = coalesce(segment["after"], element_at("includes", -1)["ordinal"])
        root_mentions = _slice_mentions(mentions, after, segment["until"])
        return _build_passage(
            segment["url"],
            segment["depth"],
            coalesce(segment["mentions"], root_mentions),
        )

    has_includes = size("includes") > 0
    without_includes = parsed.where(~has_includes).withColumn(
        "passages", array(_build_passage(col("url"), lit(0), mentions))
    )
    with_includes = parsed.where(has_includes).join(segments, "file_id")
    with_includes = with_includes.withColumn(
        "passages", transform("stretches", to_passage)
    ).drop("stretches")
    return without_includes.unionByName(with_includes).drop(
        "url", "mentions", "includes"
    )


def explode_expanded_mentions(expanded: DataFrame) -> DataFrame:
    """Explode to one row per mention, adding ``(seq, source_url, include_depth, pkg_system, kind, mention, token)``."""

    def attach_source(passage: Column) -> Column:
        source_cols = passage["source_url"].alias("source_url"), passage[
            "include_depth"
        ].alias("include_depth")
        return transform(
            passage["mentions"],
            lambda mention: struct(*source_cols, mention.alias("found")),
        )

    keep_cols = expanded.drop("passages").columns
    exploded = expanded.select(
        *keep_cols,
        posexplode(flatten(transform("passages", attach_source))).alias("index", "item")
    )
    seq = (col("index") + 1).alias("seq")
    token = token_of(col("item.found")).alias("token")
    return exploded.select(
        *keep_cols, seq, "item.source_url", "item.include_depth", "item.found.*", token
    )


def build_expanded_baskets(expanded: DataFrame) -> DataFrame:
    """Replace ``passages`` with a flat ``tokens`` array, dropping files that have no tokens."""
    tokens = explode_if_nonempty(transform(flatten("passages.mentions"), token_of))
    return expanded.withColumn("tokens", tokens).drop("passages")
