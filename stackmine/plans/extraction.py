"""Extract baskets for association rule mining from a corpus of build files."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    date_format,
    isnotnull,
    lit,
    sort_array,
    transform,
)

from stackmine.functions import dockerfile
from stackmine.functions.dates import utc_month
from stackmine.functions.names import token_of
from stackmine.operators import extraction, includes
from stackmine.operators.extraction import DOCKERFILE, FILE_TYPES
from stackmine.operators.joins import union_all
from stackmine.plans.concurrency import run_concurrently
from stackmine.sources.basket_files import read_baskets, write_baskets
from stackmine.sources.corpus import read_corpus
from stackmine.sources.folders import Folder, open_job_folder
from stackmine.sources.scratch import materialize
from stackmine.sources.stores import AppendTable

_BATCHES_PER_MONTH = 1_000_000


def extract_file_baskets(
    spark: SparkSession,
    corpus: DataFrame | str,
    ftype: str,
    output: str,
    lenient: bool = False,
) -> DataFrame:
    """Write the baskets of one file type as text lines under ``output``, and return them as ``(file_id, tokens)``.

    ``corpus`` is a DataFrame of files or the root path of numbered folders. Includes are not expanded.
    """
    files = read_corpus(spark, corpus) if isinstance(corpus, str) else corpus
    baskets = extraction.build_file_baskets(files, ftype, lenient)
    samples_path = (
        open_job_folder(spark, output, "extraction", lenient)
        / f"{ftype.lower()}_samples"
    ).path
    write_baskets(baskets.withColumnRenamed("file_id", "basket_id"), samples_path)
    return read_baskets(spark, samples_path).select(
        col("basket_id").alias("file_id"), "tokens"
    )


class ParsedCorpus(NamedTuple):
    """The input DataFrames for ``includes.expand``."""

    parsed: DataFrame
    fetched: DataFrame
    visits: DataFrame


def parse_with_includes(
    files: DataFrame,
    fetch_log: DataFrame,
    job_folder: Folder,
    keep: Sequence[str] = (),
    lenient: bool = False,
) -> ParsedCorpus:
    """Parse the corpus and resolve its includes. These stages are written under ``job_folder``:

    - ``dockerfile_baskets`` and ``requirements_baskets``: each file's direct package mentions
    - ``include_links``: the includes in each fetched response, parsed as a requirements file
    - ``include_visits``: the traversal order of each file's includes
    - ``fetched_files``: the package mentions in the included responses
    """

    def parse_file_type(ftype: str) -> DataFrame:
        return (job_folder / f"{ftype.lower()}_baskets").table(
            lambda: includes.parse_corpus(files, keep, lenient, ftype)
        )

    def extract_links() -> DataFrame:
        return (job_folder / "include_links").table(
            lambda: includes.extract_include_links(fetch_log)
        )

    links, *parsed_dfs = run_concurrently(
        job_folder.spark,
        extract_links,
        *(partial(parse_file_type, ftype) for ftype in FILE_TYPES),
    )
    parsed = union_all(parsed_dfs)
    visits = (job_folder / "include_visits").table(
        lambda: includes.traverse_includes(parsed, links)
    )
    fetched = (job_folder / "fetched_files").table(
        lambda: includes.parse_fetched(fetch_log, visits)
    )
    return ParsedCorpus(parsed, fetched, visits)


def extract_baskets(
    files: DataFrame,
    fetch_log: DataFrame,
    output: str,
    lenient: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse both file types, expand all includes, and return the merged ``(file_id, ftype, *keep, tokens)``.

    Each stage is checkpointed to a folder under ``output``, and a rerun skips completed stages. The stages
    of ``parse_with_includes`` are followed by:

    - ``broken_includes``: a report of the includes that could not be fetched
    - ``baskets`` and ``samples``: the result, as a table and as text lines respectively
    """
    job_folder = open_job_folder(files.sparkSession, output, "extraction", lenient)
    corpus = parse_with_includes(
        files, fetch_log, job_folder, ["ftype", *keep], lenient
    )
    baskets, _ = run_concurrently(
        job_folder.spark,
        lambda: (job_folder / "baskets").table(
            lambda: includes.build_expanded_baskets(includes.expand(*corpus))
        ),
        lambda: (job_folder / "broken_includes").table(
            lambda: includes.broken_includes(corpus.visits, corpus.fetched)
        ),
    )
    write_baskets(
        baskets.withColumnRenamed("file_id", "basket_id"), (job_folder / "samples").path
    )
    return baskets


class BasketStore:
    """An append-only log of ``(basket_id, tokens, origin)``. Existing rows are never merged or rewritten."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "basket_id bigint, tokens array<string>, origin string, saved_at timestamp"
        )
        self._table = AppendTable(Folder(spark, path), schema)

    def create(self, baskets: DataFrame) -> None:
        """Initialize the store with ``baskets`` as batch 0. Does nothing if it already exists."""
        self._table.append(
            0, baskets.select("basket_id", "tokens", lit("existing").alias("origin"))
        )

    @staticmethod
    def _extract(files: DataFrame) -> DataFrame:
        tokens = transform(dockerfile.mentions(col("file_text")), token_of)
        dockerfiles = extraction.filter_by_file_type(files, DOCKERFILE).where(
            isnotnull("file_text")
        )
        columns = (
            col("file_id").alias("basket_id"),
            tokens.alias("tokens"),
            lit("appended").alias("origin"),
        )
        return dockerfiles.select(*columns, "saved_at")

    def append(self, batch_number: int, files: DataFrame) -> None:
        """Append one basket per Dockerfile, empty if it installs nothing. Idempotent per ``batch_number``."""
        self._table.append(batch_number, self._extract(files))

    def append_by_month(self, files: DataFrame) -> None:
        """Append ``files`` as one batch per month of ``saved_at``. The third batch of January 2024 is 202401000002.

        Files are deduplicated against the store by id and ``saved_at``, however the input is split across calls.
        Late-arriving files go into a new batch for their month, and files stored by an interrupted call are skipped.
        """
        month = date_format(utc_month("saved_at"), "yyyyMM").cast("bigint")
        baskets = materialize(self._extract(files))
        for year_month in baskets.agg(sort_array(collect_set(month))).first()[0]:
            batch_range = range(
                year_month * _BATCHES_PER_MONTH, (year_month + 1) * _BATCHES_PER_MONTH
            )
            incoming = baskets.where(month == year_month)
            n_batches = sum(batch in batch_range for batch in self._table.numbers())
            if n_batches:
                stored = self._table.read(
                    col("batch").between(batch_range[0], batch_range[-1])
                )
                incoming = materialize(
                    incoming.join(stored, ["basket_id", "saved_at"], "left_anti")
                )
            if not (n_batches and incoming.isEmpty()):
                self._table.append(batch_range[n_batches], incoming)

    def read(self) -> DataFrame:
        return self._table.read().drop("saved_at")
