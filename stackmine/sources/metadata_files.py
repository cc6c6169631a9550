"""Inference metadata as JSON lines: ``{"project_id":1,"metadata":{...}}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, regexp_extract

from stackmine.sources.folders import Folder

_LINE_PATTERN = r'(?s)\A\{"project_id":(-?[0-9]+),"metadata":(.*)\}\z'


def write_metadata(documents: DataFrame, path: str) -> None:
    """Write ``(project_id, metadata_json)`` rows, with each document nested as a JSON object."""
    line = format_string(
        '{"project_id":%s,"metadata":%s}', "project_id", "metadata_json"
    )
    Folder(documents.sparkSession, path).publish(documents.select(line).write.text)


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows written by ``write_metadata``, preserving each document's raw JSON text."""
    project_id, document = (
        regexp_extract("value", _LINE_PATTERN, group) for group in (1, 2)
    )
    return spark.read.text(path).select(
        project_id.cast("bigint").alias("project_id"), document.alias("metadata_json")
    )
