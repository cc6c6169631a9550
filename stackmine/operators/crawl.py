"""Build a catalog of files and their contents from crawl manifests and an HTTP fetch log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    floor,
    forall,
    lit,
    unix_micros,
    unix_seconds,
    when,
)

from stackmine.functions.text import decode_utf8
from stackmine.functions.urls import last_segment, parent_path
from stackmine.operators.joins import max_row_per_key, skew_join
from stackmine.sources import manifests

DEFAULT_BASE_URL = "https://raw.example"
RESPONSE_ORDER = ["fetched_at", "fetch_id"]
_SLOT_SECONDS = 600


def is_complete_entry() -> Column:
    """Return whether every field of a manifest row is non-null and non-blank."""
    return forall(
        array(*manifests.MANIFEST_COLUMNS),
        lambda field: field.isNotNull() & field.rlike(r"[^ \t]"),
    )


def build_manifest_urls(
    manifest: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Filter to complete manifest rows and add the ``url`` of each listed file."""
    url = concat_ws(
        "/", lit(base_url.rstrip("/")), "repo", last_segment("git_ref"), "file_path"
    )
    return manifest.where(is_complete_entry()).withColumn("url", url)


def build_file_catalog(
    manifest: DataFrame, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Deduplicate manifest entries by file type and URL, using the minimum ``entry_id`` as the ``file_id``."""
    files = (
        build_manifest_urls(manifest, base_url)
        .groupBy("ftype", "url")
        .agg(F.min("entry_id").alias("file_id"), count("*").alias("n_listed"))
    )
    remote_path = parent_path("url").alias("remote_path")
    file_name = last_segment("url").alias("fname")
    return files.select("file_id", "ftype", "url", remote_path, file_name, "n_listed")


def get_latest_contents(fetch_log: DataFrame) -> DataFrame:
    """Return ``(url, fetched_at, http_status, body_text)`` from each URL's latest response.

    An error page replaces earlier content but a failed connection does not. ``body_text`` is null
    when the body is not valid UTF-8.
    """
    latest = max_row_per_key(
        fetch_log.where(col("body").isNotNull()), ["url"], RESPONSE_ORDER
    )
    return latest.select(
        "url", "fetched_at", "http_status", decode_utf8(col("body")).alias("body_text")
    )


def get_latest_responses(fetch_log: DataFrame) -> DataFrame:
    """Add attempt counts to ``get_latest_contents``. They are aggregated separately so that bodies shuffle only once."""
    attempt_counts = fetch_log.groupBy("url").agg(
        count_distinct("fetch_id").alias("n_attempts")
    )
    return get_latest_contents(fetch_log).join(attempt_counts, "url")


def fetch_outcome(success_label: str) -> Column:
    """Classify a row as ``missing``, ``undecodable`` or ``success_label`` after a left join to the contents."""
    return (
        when(col("fetched_at").isNull(), "missing")
        .when(col("body_text").isNull(), "undecodable")
        .otherwise(success_label)
    )


def attach_content(catalog: DataFrame, contents: DataFrame) -> DataFrame:
    """Left join the contents to the catalog, adding ``http_status``, ``file_text`` and ``outcome``."""
    return skew_join(catalog, contents, "url", "left").select(
        *catalog.columns,
        "http_status",
        col("body_text").alias("file_text"),
        fetch_outcome("saved").alias("outcome")
    )


def join_first_fetches(
    entries: DataFrame, fetches: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add ``first_fetched_at`` to ``entries (url, listed_at)``: the URL's next fetch, or null if none is within ``tolerance``.

    This is a forward as-of join. Listings and fetches are unioned into one timeline per URL and split
    into ten-minute buckets: the next fetch is either in the same bucket or the first of a later one.
    This avoids joining each listing to every fetch and spreads a hot URL across partitions.
    """
    listings = entries.select("url", col("listed_at").alias("moment"))
    timeline = (
        fetches.select("url", col("fetched_at").alias("moment"), "fetched_at")
        .unionByName(listings, allowMissingColumns=True)
        .groupBy("url", "moment")
        .agg(F.min("fetched_at").alias("fetched_at"))
        .withColumn("slot", floor(unix_seconds("moment") / _SLOT_SECONDS))
    )
    same_bucket_window = Window.partitionBy("url", "slot").orderBy(desc("moment"))
    later_buckets_window = (
        Window.partitionBy("url")
        .orderBy(desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_bucket_fetches = (
        timeline.groupBy("url", "slot")
        .agg(F.min("fetched_at").alias("first_in_slot"))
        .select(
            "url",
            "slot",
            F.min("first_in_slot").over(later_buckets_window).alias("after_slot"),
        )
    )
    candidates = timeline.withColumn(
        "in_slot", F.min("fetched_at").over(same_bucket_window)
    ).join(next_bucket_fetches, ["url", "slot"])
    next_fetch = coalesce("in_slot", "after_slot")
    is_within_tolerance = unix_micros(next_fetch) - unix_micros(
        "moment"
    ) <= tolerance // timedelta(microseconds=1)
    first_fetches = candidates.select(
        "url",
        col("moment").alias("listed_at"),
        when(is_within_tolerance, next_fetch).alias("first_fetched_at"),
    )
    return skew_join(entries, first_fetches, ["url", "listed_at"])
