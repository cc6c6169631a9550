"""Train/test split shared by the basket models."""

from pyspark.sql import Column
from pyspark.sql.functions import col

N_FOLDS = 5


def is_test_basket() -> Column:
    """Return whether a row is in the test set. Splitting by id keeps all rows of a basket in the same split."""
    return col("basket_id") % N_FOLDS == 0
