"""Small test corpora. All texts in this module are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu ar en il on ur".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_result _salt _n_salts id row key digest rank count node lane bucket size start position selected score "
    "predicted kept component_id token_ids n_tokens decoded secrets notices n_words host label vector with.dot"
).split()


def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def read_sample_rows(table_name):
    return pq.read_table(f"{sample_dir()}/{table_name}.parquet").to_pylist()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


LONG_TEXT = generate_text("long", 200_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "It's we'll   they've \n\n  don't  ",
    "naïve İstanbul ſ K no-break em\u0085next\x1cfile 　 wide",
    "日本語のテキスト、句読点。 😀😀 é",
    "\x00nul\x7f <|endoftext|> 12,345.678",
    "same text",
    "same text",
    LONG_TEXT,
]

# Includes null IDs and an exact duplicate row.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "same text"),
    (None, "no name at all"),
    (4, "one"),
    (-7, "one"),
]


def create_documents_df(spark, rows):
    """Create a three-partition ``(doc_id, text)`` DataFrame with extra columns whose names collide with operator columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def min_reachable_ids(ids, is_linked):
    """Return the smallest non-null ID in each row's connected component, with edges given by ``is_linked(i, j)``."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component = [start]
            for member in component:
                visited = set(component)
                component += [
                    other
                    for other in range(len(ids))
                    if other not in visited and is_linked(member, other)
                ]
            component_ids |= dict.fromkeys(
                component,
                min(
                    (ids[row] for row in component if ids[row] is not None),
                    default=None,
                ),
            )
    return [component_ids[row] for row in range(len(ids))]
