"""Write a Dockerfile or a requirements file for every install plan.

The rendered text is written to ``table`` under ``output``, one row per project. With ``as_files`` each row is
also written as a plain file in ``files/<project_id>/``, which scales to thousands of projects but not billions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.operators import rendering
from stackmine.sources.folders import Folder
from stackmine.sources.plain_files import write_files


def _export_texts(
    rendered: DataFrame, text_column: str, file_name: str, output: str, as_files: bool
) -> DataFrame:
    output_folder = Folder(rendered.sparkSession, output)
    exported = (output_folder / "table").table(
        lambda: rendered.sortWithinPartitions("project_id")
    )
    if as_files:
        write_files(
            exported,
            concat_ws("/", "project_id", lit(file_name)),
            col(text_column),
            output_folder / "files",
        )
    return exported


def export_dockerfiles(
    plans: DataFrame,
    output: str,
    ecosystems: Ecosystems = DEFAULT_ECOSYSTEMS,
    as_files: bool = False,
) -> DataFrame:
    """Write and return the result of ``rendering.render_dockerfiles``."""
    return _export_texts(
        rendering.render_dockerfiles(plans, ecosystems),
        "dockerfile",
        "Dockerfile",
        output,
        as_files,
    )


def export_requirements(
    plans: DataFrame, output: str, as_files: bool = False
) -> DataFrame:
    """Write and return the result of ``rendering.render_requirements``."""
    return _export_texts(
        rendering.render_requirements(plans),
        "requirements_text",
        "requirements.txt",
        output,
        as_files,
    )
