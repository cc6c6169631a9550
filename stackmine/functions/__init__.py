"""Column expressions used to build the operators."""

from pyspark.sql import Column

ColumnOrName = Column | str
