from pyspark.sql.functions import col, lit, pmod, xxhash64

from stackmine.llm.language_model import fit_language_model
from stackmine.llm.sampling import bounded_sample
from tests.compare import assert_same_rows


def _create_skewed_df(spark):
    text_expr = "if(id < 600, translate(string(id * id), '0123456789', 'abcdefghij'), 'Seite nicht gefunden') AS text"
    return spark.range(1_000_600).selectExpr(
        text_expr, "if(id < 300, 'en', 'de') AS lang"
    )


def test_sample_contains_lowest_distinct_hashes_regardless_of_duplicates(spark):
    texts_df = _create_skewed_df(spark).select("text")
    expected_df = (
        texts_df.distinct().orderBy(pmod(xxhash64("text"), lit(1 << 52))).limit(50)
    )
    assert_same_rows(bounded_sample(texts_df, col("text"), 50), expected_df)


def test_duplicates_do_not_affect_language_model(spark):
    docs_df = _create_skewed_df(spark)
    skewed_model, deduped_model = (
        fit_language_model(df, max_docs=50) for df in (docs_df, docs_df.distinct())
    )
    assert (skewed_model.log_probabilities == deduped_model.log_probabilities).all()
