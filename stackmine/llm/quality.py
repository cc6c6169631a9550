"""Score document quality with gradient-boosted trees, using only text statistics as features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from stackmine.llm.batches import add_columns, clean_text, to_utf8_bytes
from stackmine.llm.boosting import BoostingOptions, Forest, fit_forest
from stackmine.llm.sampling import bounded_sample
from stackmine.llm.text_statistics import STATISTICS, compute_text_statistics

MIN_SCORE = 0.7
MAX_TRAINING_ROWS = 20_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    options: BoostingOptions = BoostingOptions(),
) -> Forest:
    """Train on ``label_column`` (1 good, 0 bad) using a deterministic sample of at most ``max_rows`` documents.

    Features are computed on the executors, so no text is collected to the driver. Labels with a null id or
    a value other than 0 or 1 are ignored, and an id with conflicting labels counts as bad. If there are no
    labels, the model scores every text 0.5.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    valid_labels = valid_labels.where(col("id").isNotNull() & col("label").isin(0, 1))
    sample = bounded_sample(
        valid_labels.groupBy("id").agg(F.min("label").alias("label")),
        col("id"),
        max_rows,
    )
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).alias("text")
    ).join(broadcast(sample), "id")

    def featurize(batch: pa.Array) -> list[list[np.ndarray]]:
        return [list(compute_text_statistics(to_utf8_bytes(batch)))]

    features_df = add_columns(
        texts, clean_text("text"), lambda: featurize, "statistics array<double>"
    ).drop("text")
    # Reapply the limit in case of duplicate ids, and sort to keep training deterministic.
    training_table = (
        features_df.orderBy(xxhash64("id"), "statistics").limit(max_rows).toArrow()
    )
    features = (
        training_table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, training_table["label"].to_numpy(), options)


def score_quality(
    docs: DataFrame,
    model: Forest,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``min_score``, otherwise 0).

    Texts are scored without truncation, and nulls are treated as empty strings. Identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = model.probabilities(compute_text_statistics(to_utf8_bytes(texts)))
        return [scores, (scores >= min_score).astype(np.int32)]

    return add_columns(
        docs,
        clean_text(text_column),
        lambda: score_batch,
        "score double, predicted int",
    )


def drop_low_quality(
    docs: DataFrame,
    model: Forest,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with the input schema unchanged."""
    nested_df = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    return (
        score_quality(nested_df, model, "text", min_score)
        .where(col("predicted") == 1)
        .select("row.*")
    )
