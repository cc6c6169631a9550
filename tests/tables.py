"""Build input tables for tests."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stackmine.sources.tables import SCHEMAS


def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return Path(os.environ["TEST_DATA_DIR"], "sf0.001")


def create_arrow_table(table_name, rows):
    schema = pq.read_schema(sample_dir() / f"{table_name}.parquet")
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, rows_by_table, base=None):
    """Write every input table as Parquet, appending its rows, if any, to those in the optional ``base`` directory."""
    Path(folder).mkdir(exist_ok=True)
    for name in SCHEMAS:
        base_tables = [pq.read_table(f"{base}/{name}.parquet")] if base else []
        pq.write_table(
            pa.concat_tables(
                [*base_tables, create_arrow_table(name, rows_by_table.get(name, []))]
            ),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the schema of the given input table."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def add_column(folder, table_name, column, values):
    """Append a column to an existing Parquet table."""
    path = f"{folder}/{table_name}.parquet"
    pq.write_table(pq.read_table(path).append_column(column, pa.array(values)), path)
