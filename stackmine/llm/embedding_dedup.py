"""Link same-label embeddings with high cosine similarity and group them into connected components.

Exact duplicates are merged first. Each distinct vector is list-decoded to the spherical-cap filters
it passes, and only vectors that share a filter are compared, in double precision. The vectors passing
a filter form a *bucket*. Large buckets are split into parts, and each pair of parts is a *tile* of
bounded size that any task can process. Tiles emit link counts and a few edges, never all matching pairs.

Vectors with the same label and dimension form a *space*. If they share a common direction, as the output
of most embedding models does, it is projected out before decoding. Similarity always uses the original vectors.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    first,
    forall,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from stackmine.functions.arrays import collect_sorted
from stackmine.llm.batches import group_starts, iter_slices, align_batches_to_groups
from stackmine.llm.bloom import build_duplicate_filter
from stackmine.llm.cap_filters import CentredCodes, ProductCodes
from stackmine.llm.linkage import assign_component_ids
from stackmine.operators.joins import salted_join, skew_join
from stackmine.sources.scratch import IterationCheckpoint, materialize, task_count

PART_SIZE = 512

_TILE_KEYS = ("bucket", "space", "low_part", "high_part")
# Spaces with fewer vectors or a lower mean cosine similarity cannot overload a filter, so they are not centred.
_MIN_CENTRED_VECTORS = 100
_MIN_CENTRED_COSINE = 0.05
_MAX_CACHED_ROTATIONS = 2048


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, each scaled by a power of two so squares do not overflow or underflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _mean_directions(nodes: DataFrame) -> DataFrame:
    """Return ``(space, n_vectors, axis)``, where ``axis`` is the mean direction, or null if centring is not needed."""
    value = col("value").cast("double")
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    values = nodes.withColumn("norm", norm).select(
        "space", "norm", posexplode("vector").alias("place", "value")
    )
    means = values.groupBy("space", "place").agg(
        count("*").alias("n_vectors"),
        avg(zeroifnull(try_divide(value, "norm"))).alias("mean"),
    )
    n_vectors = F.max("n_vectors")
    mean_cosine = F.sum(F.pow("mean", 2))
    needs_centring = (n_vectors >= _MIN_CENTRED_VECTORS) & (
        mean_cosine >= _MIN_CENTRED_COSINE
    )
    axis = when(needs_centring, collect_sorted("place", "mean")["mean"])
    return means.groupBy("space").agg(n_vectors.alias("n_vectors"), axis.alias("axis"))


def _build_postings(nodes: DataFrame, min_cosine: float, miss_rate: float) -> DataFrame:
    """Return a ``(bucket, node)`` posting for every filter that each vector passes."""
    axes = materialize(_mean_directions(nodes))
    max_space_size, n_axes = axes.agg(
        zeroifnull(F.max("n_vectors")), count("axis")
    ).first()
    codes = ProductCodes.tuned(max_space_size, min_cosine, miss_rate)
    centred = CentredCodes.over(codes, min_cosine, miss_rate) if n_axes else None

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = lru_cache(maxsize=_MAX_CACHED_ROTATIONS)(codes.rotation)
        for chunk in (
            batch[span]
            for batch in batches
            for span in iter_slices(batch["vector"], 1 << 16)
        ):
            lengths = pc.list_value_length(chunk["vector"])
            group_keys = pc.if_else(
                chunk["axis"].is_valid(), pc.negate(lengths), lengths
            )
            for group in (
                chunk.filter(pc.equal(group_keys, key)) for key in pc.unique(group_keys)
            ):
                if group["axis"].null_count:
                    rows, filters = codes.passed_filters(
                        _to_scaled_matrix(group["vector"]), rotation
                    )
                else:
                    rows, filters = centred.passed_filters(
                        _to_scaled_matrix(group["vector"]),
                        _to_scaled_matrix(group["axis"]),
                        rotation,
                    )
                yield group.select(["node", "space"]).take(rows).append_column(
                    "filter", pa.array(filters)
                )

    vectors = nodes.select("node", "space", "vector")
    if n_axes:
        vectors = salted_join(vectors, axes.drop("n_vectors").dropna(), "space", "left")
    else:
        vectors = vectors.withColumn("axis", lit(None).cast("array<double>"))
    filter_matches = vectors.mapInArrow(
        decode, "node bigint, space bigint, filter bigint"
    )
    return filter_matches.select(xxhash64("space", "filter").alias("bucket"), "node")


def _prefilter_shared_buckets(postings: DataFrame) -> DataFrame:
    """Use a Bloom filter to drop most singleton buckets before the shuffle, since most buckets are singletons."""
    checkpoint = IterationCheckpoint()
    bucket = col("bucket")
    postings = checkpoint.write(postings)
    return checkpoint.write(
        postings.where(build_duplicate_filter(postings, bucket)(bucket))
    )


def _bucket_memberships(postings: DataFrame) -> DataFrame:
    """Return ``(node, home, turn, bucket)`` for each non-singleton bucket of a vector.

    Buckets are ordered globally by descending size. ``turn`` is the bucket's position in the vector's list,
    and ``home`` is the vector's first bucket. A pair is counted only in the first bucket it shares.
    """
    members_hash = bit_xor(xxhash64("node")).alias("members")
    buckets = postings.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("first"), members_hash
    )
    # Similar vectors share many filters, so deduplicate buckets with identical members.
    distinct = (
        buckets.where(col("size") > 1)
        .groupBy("size", "first", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    sorted_buckets = sort_array(
        collect_set(struct((-col("size")).alias("smallness"), "bucket"))
    )
    ranked = (
        skew_join(postings, distinct, "bucket")
        .groupBy("node")
        .agg(sorted_buckets.alias("ranks"))
    )
    return ranked.select(
        "node",
        get("ranks", 0).alias("home"),
        posexplode("ranks.bucket").alias("turn", "bucket"),
    )


def _split_buckets(memberships: DataFrame, part_size: int) -> DataFrame:
    """Assign each membership a ``part`` of its bucket, to be compared against the first ``n_others`` parts.

    Members that share the same earlier home bucket were already compared there. They go into separate parts
    that are compared only against the pending members, so a large cluster is compared once, not once per filter.
    """
    by_home = memberships.groupBy("bucket", "home").count()
    sizes = by_home.groupBy("bucket").agg(
        F.min(struct("home", "count")).alias("lead"), F.sum("count").alias("size")
    )
    has_earlier_home = col("lead.home.bucket") != col("bucket")
    n_compared = when(has_earlier_home, col("lead.count")).otherwise(0)
    compared_parts = ceil(n_compared / part_size)
    pending_parts = ceil((col("size") - n_compared) / part_size)

    is_compared = has_earlier_home & (col("home") == col("lead.home"))
    salt = xxhash64("node")
    part = when(is_compared, pending_parts + pmod(salt, compared_parts)).otherwise(
        pmod(salt, pending_parts)
    )
    n_others = when(is_compared, pending_parts).otherwise(
        pending_parts + compared_parts
    )
    return skew_join(memberships, sizes.where(pending_parts > 0), "bucket").withColumns(
        {"part": part, "n_others": n_others}
    )


def _build_tiles(nodes: DataFrame, postings: DataFrame, part_size: int) -> DataFrame:
    """Return one row per vector and tile, with the vector's preceding buckets in ``earlier``."""
    parts = _split_buckets(materialize(_bucket_memberships(postings)), part_size)
    assignments = parts.groupBy("node").agg(
        collect_sorted("turn", "bucket", "part", "n_others").alias("places")
    )
    vectors = nodes.select("node", "space", "vector", "n_copies")
    df = vectors.join(assignments, "node").select(
        "*", posexplode("places").alias("index", "place")
    )
    df = df.select(
        *vectors.columns,
        "place.*",
        F.slice("places.bucket", 1, col("index")).alias("earlier"),
    )
    df = df.withColumn("other_part", explode(sequence(lit(0), col("n_others") - 1)))
    tile_columns = {
        "low_part": least("part", "other_part"),
        "high_part": greatest("part", "other_part"),
    }
    return df.withColumns(tile_columns).drop("turn", "n_others")


def _buckets_overlap(
    buckets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking which pairs of ``left`` and ``right`` rows have a bucket in common."""
    unique_buckets, columns = np.unique(
        buckets.flatten().to_numpy(), return_inverse=True
    )
    incidence = np.zeros((len(buckets), len(unique_buckets)), np.float32)
    incidence[pc.list_parent_indices(buckets).to_numpy(), columns] = 1
    return incidence[left] @ incidence[right].T > 0


def _label_components(
    is_linked: np.ndarray, left: np.ndarray, right: np.ndarray, n_rows: int
) -> np.ndarray:
    """Label each row of a tile with the smallest row index in its connected component."""
    root = np.arange(n_rows, dtype=np.int32)
    while True:
        next_root = root.copy()
        np.minimum.at(
            next_root, root[left], np.where(is_linked, root[right], n_rows).min(axis=1)
        )
        np.minimum.at(
            next_root,
            root[right],
            np.where(is_linked, root[left, None], n_rows).min(axis=0),
        )
        if np.array_equal(next_root, root):
            return root
        while not np.array_equal(root := next_root[next_root], next_root):
            next_root = root


def _verify_tile(tile: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    """Verify a tile's candidate pairs and return a three-row array of (node, component root, link count).

    Only vectors with links in this tile are included. A pair may share several buckets, but counts only in the first.
    """
    vectors = _to_scaled_matrix(tile["vector"])
    part = tile["part"].to_numpy()
    other_part = tile["other_part"].to_numpy()
    left = np.flatnonzero(part <= other_part)
    right = np.flatnonzero(part >= other_part)
    norms = np.linalg.norm(vectors, axis=1)
    is_linked = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    if part[0] == other_part[0]:
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        is_linked &= ~_buckets_overlap(tile["earlier"], left, right)
    if not is_linked.any():
        return np.empty((3, 0), np.int64)

    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += is_linked @ n_copies[right]
    n_links[right] += n_copies[left] @ is_linked
    return np.stack(
        [nodes, nodes[_label_components(is_linked, left, right, len(tile))], n_links]
    )[:, n_links > 0]


def _links(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``(src, dst, n_links)`` per tile: ``dst`` is the local root of ``src``, ``n_links`` a partial count."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _TILE_KEYS):
            starts = [*group_starts(batch, _TILE_KEYS), len(batch)]
            tile_links = [
                _verify_tile(batch[start:stop], min_cosine)
                for start, stop in pairwise(starts)
            ]
            yield pa.record_batch(
                list(np.concatenate(tile_links, axis=1)),
                names=["src", "dst", "n_links"],
            )

    partitioned = tiles.repartition(
        task_count(tiles.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS)
    return partitioned.mapInArrow(verify, "src bigint, dst bigint, n_links bigint")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    miss_rate: float = 1e-5,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``(id, n_links, component_id, kept)`` for each input row.

    Rows are linked if they have the same label and dimension and a cosine similarity of at least ``min_cosine``.
    There are no false positives. A pair exactly at the threshold is missed with probability of about
    ``miss_rate``, and more similar pairs far less often. ``n_links`` is the number of directly linked rows,
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that id.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains a null
    or non-finite value. Duplicate rows are linked to each other and get the same result. Without a
    ``label_column``, all rows are compared. Identical vectors add no comparisons, but counting the links
    among ``n`` distinct, mutually similar vectors takes O(n^2) time, distributed across all tasks.
    """
    label = col(label_column) if label_column else lit(0)
    df = embeddings.select(col(id_column), label, col(vector_column)).toDF(
        "id", "label", "vector"
    )
    is_valid = col("label").isNotNull() & _is_finite_nonzero(col("vector"))
    df = df.withColumn(
        "digest", when(is_valid, unhex(sha2(to_json(struct("label", "vector")), 256)))
    )
    deduplicated = df.where(is_valid).groupBy("digest")
    deduplicated = deduplicated.agg(
        F.min("id").alias("first_id"),
        count("*").alias("n_copies"),
        first("vector").alias("vector"),
        first(xxhash64("label", size("vector"))).alias("space"),
    )
    partitioned = deduplicated.repartition(task_count(df.sparkSession), "digest")
    nodes = materialize(partitioned.withColumn("node", monotonically_increasing_id()))

    postings = _prefilter_shared_buckets(_build_postings(nodes, min_cosine, miss_rate))
    links = materialize(_links(_build_tiles(nodes, postings, part_size), min_cosine))

    link_counts = links.groupBy(col("src").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = assign_component_ids(nodes, links.where(col("src") != col("dst")))
    by_vector = nodes.join(link_counts, "node", "left").join(components, "node", "left")
    by_vector = by_vector.select(
        "digest",
        (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    row_digests = materialize(df.select("id", "digest"))
    component_id = coalesce("component_id", "id")
    valid_df = salted_join(
        row_digests.where(col("digest").isNotNull()), by_vector, "digest"
    )
    return valid_df.unionByName(
        row_digests.where(col("digest").isNull()), allowMissingColumns=True
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
