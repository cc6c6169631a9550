"""Run inference on a stream of submitted projects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.operators.python_sources import prefilter_project_files
from stackmine.plans.concurrency import run_concurrently
from stackmine.plans.inference import RESULT_SCHEMA, InferencePipeline, combine_results
from stackmine.plans.knowledge import KnowledgeBase
from stackmine.sources.folders import Folder
from stackmine.sources.stores import AppendTable
from stackmine.sources.tables import Tables
from stackmine.streaming.runner import start_stream


class InferenceStream:
    """Appends one ``(project_id, out_format, error, output_text)`` row for each submitted project."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
        recover_imports: bool = False,
    ):
        self._output = Folder(spark, output)
        self._ecosystems = ecosystems
        self._recover_imports = recover_imports
        self._answers = AppendTable(self._output / "answers", RESULT_SCHEMA)

    def start(
        self,
        projects: DataFrame,
        source_files: DataFrame,
        knowledge_base: KnowledgeBase,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on the ``projects`` stream. The graph and the registry are materialized once at startup."""
        # Materialize these tables now; inside a micro-batch they would be deleted with that batch's scratch data.
        run_concurrently(
            self._output.spark,
            knowledge_base.index,
            knowledge_base.routes,
            knowledge_base.snapshot,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            files = prefilter_project_files(batch_df, source_files)
            pipeline = InferencePipeline.start(
                batch_df,
                files,
                knowledge_base,
                explain=None,
                recover_imports=self._recover_imports,
            )
            self._answers.append(
                batch_id, combine_results(pipeline.failures(), pipeline.outputs())
            )

        return start_stream(
            projects, process_batch, self._answers, self._output, interval
        )

    def follow(self, tables: Tables, interval: str | None = None) -> StreamingQuery:
        knowledge_base = KnowledgeBase.load(tables, ecosystems=self._ecosystems)
        return self.start(
            tables.stream("projects"),
            tables.read_spread("source_files"),
            knowledge_base,
            interval,
        )

    def read(self) -> DataFrame:
        return self._answers.read()
