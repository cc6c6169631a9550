"""Look up values without a join, in a table that is verified to be small.

A join, even a broadcast join, can only look up array elements by exploding the array, and rebuilding
it requires a shuffle. A small table can be embedded in the query plan as a literal instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType

# Together, these limits keep the literal under a few megabytes.
MAX_ENTRIES = 5_000
MAX_ENTRY_BYTES = 512

# Spark map lookups are linear scans, so the entries are hashed into many small maps.
_N_MAPS = 1024


def build_map_lookup(
    lookup_df: DataFrame, key: str, value: str
) -> Callable[[Column], Column] | None:
    """Return a function that maps a string ``key`` to its ``value`` in ``lookup_df``, or to null if absent.

    Keys must be unique. Returns ``None`` if the table has too many entries, an oversized entry
    or invalid UTF-8, in which case the caller must fall back to a join.
    """
    entry_json = to_json(create_map(key, value))
    is_valid = (octet_length(entry_json) <= MAX_ENTRY_BYTES) & is_valid_utf8(
        struct(key, value).cast("string")
    )
    entries = lookup_df.where(isnotnull(key)).select(
        pmod(F.hash(key), lit(_N_MAPS)), when(is_valid, entry_json)
    )
    collected = entries.take(MAX_ENTRIES + 1)
    if len(collected) > MAX_ENTRIES or any(
        json_text is None for _, json_text in collected
    ):
        return None

    buckets = [[] for _ in range(_N_MAPS)]
    for bucket_id, json_text in collected:
        buckets[bucket_id].append(json_text.removeprefix("{").removesuffix("}"))
    json_objects = ",".join("{" + ",".join(bucket) + "}" for bucket in buckets)
    maps = from_json(
        lit(f"[{json_objects}]"),
        ArrayType(MapType(StringType(), lookup_df.schema[value].dataType)),
    )
    return lambda lookup_key: try_element_at(
        get(maps, pmod(F.hash(lookup_key), lit(_N_MAPS))), lookup_key
    )
