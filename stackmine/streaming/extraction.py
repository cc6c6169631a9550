"""Extract baskets from a stream of crawled files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stackmine.operators import includes
from stackmine.sources.folders import Folder
from stackmine.sources.scratch import materialize, task_count
from stackmine.sources.stores import AppendTable
from stackmine.sources.tables import Tables
from stackmine.streaming.runner import start_stream


class BasketStream:
    """Appends ``(file_id, ftype, saved_at, tokens)`` for each file, with its includes fully expanded."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = Folder(spark, output)
        schema = (
            "file_id bigint, ftype string, saved_at timestamp, tokens array<string>"
        )
        self._baskets = AppendTable(self._output / "baskets", schema)

    def start(
        self, files: DataFrame, fetch_log: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on the ``files`` stream. ``fetch_log`` is static; its links are extracted once at startup."""
        links = materialize(includes.extract_include_links(fetch_log))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A micro-batch is often a single file, so repartition to avoid parsing it on a single core.
            repartitioned = batch_df.repartition(task_count(batch_df.sparkSession))
            parsed = materialize(
                includes.parse_corpus(repartitioned, ["ftype", "saved_at"])
            )
            visits = materialize(includes.traverse_includes(parsed, links))
            expanded = includes.expand(
                parsed, materialize(includes.parse_fetched(fetch_log, visits)), visits
            )
            self._baskets.append(batch_id, includes.build_expanded_baskets(expanded))

        return start_stream(files, process_batch, self._baskets, self._output, interval)

    def follow(self, tables: Tables, interval: str | None = None) -> StreamingQuery:
        return self.start(
            tables.stream("build_files"), tables.read("fetch_log"), interval
        )

    def read(self) -> DataFrame:
        return self._baskets.read()
