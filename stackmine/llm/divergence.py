"""Measure the divergence between the term distributions of corpus sources, and find each source's distinctive terms.

For each source in a language, and for the language overall, every ``Vocabulary`` term gets a smoothed relative
frequency (its *share*) in parts per billion. Shares are compared with the triangular discrimination,
``(p - q)^2 / (p + q)``, which is within a constant factor of the Jensen-Shannon divergence. All values are
rounded down to integers, so results do not depend on aggregation order.

Sources are compared in *tiles* of bounded size: two panels (blocks of sources) over one band of term ordinals.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    call_function,
    ceil,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stackmine.llm.batches import clean_text
from stackmine.llm.vocabulary import (
    BAND_TERMS,
    MAX_BROADCAST_BYTES,
    SHARD_TERMS,
    Vocabulary,
    sum_band_counts,
)
from stackmine.operators.joins import skew_join, top_n_per_key, union_all
from stackmine.sources.scratch import materialize, task_count

SCALE = 1_000_000_000
PANEL_SOURCES = 64

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "band", "low_panel", "high_panel"]
_PAIRS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "item": pa.string(),
        "value": pa.int64(),
    }
)


def _share(count: Column, smoothing: int) -> Column:
    """Return the smoothed share of a term with ``count`` occurrences out of ``total``, or 1 if there are no terms."""
    numerator = (count + smoothing).cast("decimal(20, 0)") * SCALE
    denominator = nullif(col("total") + smoothing * col("n_terms"), lit(0))
    return 1 + zeroifnull(call_function("div", numerator, denominator))


def _chi_square_term(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first - second) ** 2 // (first + second)


def _compare_tile(members: pa.Table, used: pa.Table) -> pa.Table:
    """Compute one band's contribution to the divergence of each source pair, in both directions.

    Each pair starts from a baseline in which neither source uses any term. Each source then adds a correction
    for the terms it does use, halved where both use the term. The cost scales with the number of terms used.
    """
    floors = members["floor"].to_numpy()
    panels = members["panel"].to_numpy()
    source_idx = pc.index_in(used["source"], members["source"].combine_chunks()).take(
        pc.list_parent_indices(used["places"])
    )
    coords = (pc.list_flatten(used["places"]).to_numpy(), source_idx.to_numpy())
    width = members["width"][0].as_py()
    shares = np.tile(floors, (width, 1))
    is_used = np.zeros((width, len(members)), bool)
    shares[coords], is_used[coords] = pc.list_flatten(used["shares"]).to_numpy(), True

    baseline = _chi_square_term(floors[:, None], floors)
    doubled_corrections = np.zeros_like(baseline)
    for source in range(len(members)):
        term_mask = is_used[:, source]
        corrections = (
            _chi_square_term(shares[term_mask, source, None], shares[term_mask])
            - baseline[source]
        )
        doubled_corrections[source] = (corrections * (2 - is_used[term_mask])).sum(
            axis=0
        )
    values = width * baseline + (doubled_corrections + doubled_corrections.T) // 2

    is_diagonal = members["low_panel"][0] == members["high_panel"][0]
    sources, items = np.nonzero(
        ~np.eye(len(members), dtype=bool) if is_diagonal else panels[:, None] != panels
    )
    langs, names = members["lang"], members["source"]
    return pa.table(
        [
            langs.take(sources),
            names.take(sources),
            names.take(items),
            values[sources, items],
        ],
        _PAIRS_SCHEMA,
    )


def _replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to every tile in its ``band`` that pairs its ``panel`` with one of the ``n_panels``."""
    df = df.withColumn("other", explode(sequence(lit(0), col("n_panels") - 1)))
    return df.withColumns(
        {"low_panel": least("panel", "other"), "high_panel": greatest("panel", "other")}
    )


def _pairwise_divergences(groups: DataFrame, shares: DataFrame) -> DataFrame:
    band = col("band")
    n_tasks = task_count(groups.sparkSession)
    bands = explode(
        sequence(lit(0), expr(f"greatest(n_terms - 1, 0) div {BAND_TERMS}"))
    )
    width = least(col("n_terms") - band * BAND_TERMS, lit(BAND_TERMS)).alias("width")
    members = _replicate_to_tiles(
        groups.repartition(n_tasks, *_GROUP_KEYS).withColumn("band", bands)
    )
    members = members.select(*_TILE_KEYS, "source", "panel", "floor", width)
    used = _replicate_to_tiles(shares).select(*_TILE_KEYS, "source", "places", "shares")
    members, used = (
        df.repartition(n_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for df in (members, used)
    )
    partial_sums = members.cogroup(used).applyInArrow(
        _compare_tile, from_arrow_schema(_PAIRS_SCHEMA)
    )
    pairs = partial_sums.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )
    return pairs.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
        ),
    )


def _top_distinctive_terms(
    shares: DataFrame, overall: DataFrame, terms: DataFrame, count: int
) -> DataFrame:
    """Return each source's ``count`` most overrepresented terms, selected per band and then across bands.

    Every vocabulary term occurs in its language, so the ``overall`` share arrays are dense and can be indexed directly.
    """

    def score_term(offset: Column, share: Column) -> Column:
        baseline = get("usual_shares", offset)
        value = call_function(
            "div", (share - baseline) * (share - baseline), share + baseline
        )
        ordinal = col("band") * BAND_TERMS + offset
        return when(
            share > baseline,
            struct((-value).alias("negated"), ordinal.alias("ordinal")),
        )

    # Ordinals sort in term order, so they can break ties and only the top rows need a join to the term strings.
    band_top = F.slice(
        sort_array(array_compact(zip_with("places", "shares", score_term))), 1, count
    )
    candidates = (
        skew_join(shares, overall, ["lang", "band"])
        .select(*_GROUP_KEYS, inline_outer(band_top))
        .dropna()
    )
    top = top_n_per_key(
        candidates, _GROUP_KEYS, ["negated", "ordinal"], count
    ).withColumn("value", -col("negated"))
    return skew_join(top, terms, ["lang", "ordinal"]).withColumnsRenamed(
        {"term": "item", "rank_no": "rank"}
    )


def compute_source_divergences(
    docs: DataFrame,
    min_docs: int = 10,
    smoothing: int = 2,
    n_top_terms: int = 10,
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
    shard_terms: int = SHARD_TERMS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return source divergences and distinctive terms as ``(lang, source, part, item, value, rank)``.

    Only terms that occur in at least ``min_docs`` documents of a language are included.
    A term's share is ``1 + floor(SCALE * (count + smoothing) / (total + smoothing * n_terms))``.

    - ``pair`` rows have each other source in the language as ``item``, with the divergence summed over all terms.
    - ``term`` rows have the source's ``n_top_terms`` most overrepresented terms relative to the language,
      among the terms that it uses.

    ``rank`` starts at 1 within each source and part, ordered by descending ``value`` and then by the item's
    UTF-8 bytes. A null text, language or source is treated as an empty string. A source with no terms still
    gets ``pair`` rows, all with value 0 if the language has no terms either. Duplicate rows are counted each
    time they occur. Texts are scanned twice, and are never truncated or shuffled.
    """
    if smoothing < 0 or shard_terms < 1:
        raise ValueError(
            "smoothing must not be negative, and shard_terms must be positive"
        )
    corpus = docs.select(
        *map(clean_text, (language_column, source_column, text_column))
    ).toDF(*_GROUP_KEYS, "text")
    vocabulary = Vocabulary.fit(corpus, min_docs, shard_terms)
    counts = materialize(vocabulary.recount(corpus, max_broadcast_bytes))

    band_total = aggregate(
        "counts", lit(0).cast("long"), lambda acc, count: acc + count
    )
    subtotals = (
        corpus.select(*_GROUP_KEYS, lit(0))
        .union(counts.select(*_GROUP_KEYS, band_total))
        .toDF(*_GROUP_KEYS, "count")
    )
    totals = materialize(
        subtotals.groupBy(*_GROUP_KEYS).agg(F.sum("count").alias("total"))
    )
    n_panels = ceil(F.count("*") / PANEL_SOURCES).alias("n_panels")
    languages = totals.groupBy("lang").agg(F.sum("total").alias("total"), n_panels)
    languages = languages.join(vocabulary.sizes(), "lang", "left").fillna(0, "n_terms")
    group_columns = {
        "panel": pmod(xxhash64("source"), "n_panels"),
        "floor": _share(lit(0), smoothing),
    }
    groups = skew_join(totals, languages.drop("total"), "lang").withColumns(
        group_columns
    )

    term_shares = transform("counts", lambda count: _share(count, smoothing))
    shares = materialize(
        skew_join(counts, groups, _GROUP_KEYS)
        .withColumn("shares", term_shares)
        .drop("counts")
    )
    overall = skew_join(
        sum_band_counts(counts.withColumn("source", lit(""))), languages, "lang"
    )
    overall = overall.select("lang", "band", term_shares.alias("usual_shares"))
    parts = {
        "pair": _pairwise_divergences(groups, shares),
        "term": _top_distinctive_terms(shares, overall, vocabulary.terms, n_top_terms),
    }
    columns = [*_GROUP_KEYS, "part", "item", "value", "rank"]
    return union_all(
        df.withColumn("part", lit(part)).select(columns) for part, df in parts.items()
    )
