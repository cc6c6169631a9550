import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import array, sort_array

from stackmine.operators import itemsets, lookups, pairs, pattern_growth, rules
from stackmine.operators.baskets import (
    SupportThreshold,
    to_item_vocabulary,
    restrict_to_vocabulary,
    to_itemsets,
)
from stackmine.queries.mining import approx_frequent_itemsets
from stackmine.sources.scratch import materialize
from tests.brute_force import mining as brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.odd_rows import utc_day
from tests.tables import create_input_df


def _create_token_sets_df(spark, baskets):
    return to_itemsets(
        create_input_df(
            spark,
            "install_baskets",
            [(1, list(tokens), utc_day(0)) for tokens in baskets],
        )
    )


def _random_baskets(count, seed=1):
    """Generate baskets from overlapping package stacks plus noise. A third are duplicates of one basket."""
    rng = random.Random(seed)
    stacks = ["abcde", "defg", "hij", "ak"]
    noisy_baskets = [
        {token for token in rng.choice(stacks) if rng.random() < 0.8}
        | set(rng.choices("lmnopqrstuvwxyz", k=2))
        for _ in range(count * 2 // 3)
    ]
    return noisy_baskets + [set("abz")] * (count // 3)


def _counts(itemsets_df):
    return dict(collect_rows(itemsets_df.select("itemset", "freq")))


def test_support_threshold_avoids_floating_point_error():
    assert SupportThreshold(1, 0.07).count_among(100) == 7
    assert SupportThreshold(1, 0.07).count_among(101) == 8
    assert [SupportThreshold().count_among(n) for n in (0, 2500, 2501)] == [5, 5, 6]


@pytest.mark.parametrize("arguments", [(0, 0.1), (1, -0.1), (1, 1.1)])
def test_invalid_support_threshold_raises(arguments):
    with pytest.raises(ValueError, match="min_count"):
        SupportThreshold(*arguments)


@pytest.mark.parametrize("max_entries", [lookups.MAX_ENTRIES, 2])
@pytest.mark.parametrize("odd_token", ['q"\\{,}', "naïve 😀", "", "x" * 600])
def test_vocabulary_filter_gives_same_result_with_inline_lookup_and_join(
    spark, monkeypatch, max_entries, odd_token
):
    monkeypatch.setattr(lookups, "MAX_ENTRIES", max_entries)
    token_sets_df = _create_token_sets_df(
        spark, [["a", "z", odd_token], [odd_token, "a"], "z", "b", "b"]
    )
    vocabulary_df = to_item_vocabulary(
        spark.createDataFrame(
            [("a", 9), ("b", 1), (odd_token, 2)], "token string, freq bigint"
        )
    )
    filtered_rows = restrict_to_vocabulary(
        token_sets_df, vocabulary_df, item="item"
    ).collect()
    assert_same_rows(filtered_rows, [([(2, odd_token), (9, "a")], 2), ([(1, "b")], 2)])


def test_vocabulary_filter_matches_non_utf8_token(spark):
    vocabulary_df = spark.sql("SELECT string(X'FF') AS token")
    assert (
        restrict_to_vocabulary(
            vocabulary_df.select(array("token").alias("itemset")), vocabulary_df
        ).count()
        == 1
    )


def test_small_vocabulary_adds_no_shuffle(spark):
    filtered_df = restrict_to_vocabulary(
        _create_token_sets_df(spark, ["ab", "ac"]),
        spark.createDataFrame([("a",)], "token string"),
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "from_json" not in plan
    assert collect_rows(filtered_df) == [(("a",), 2)]


def test_fp_growth_textbook_example(spark):
    # The six baskets commonly used to teach FP-growth, with one letter per item.
    baskets = ["rzhjp", "zyxwvuts", "z", "rxnos", "yrxzqtp", "yzxeqstm"]
    itemsets_df = materialize(
        itemsets.mine_frequent_itemsets(
            _create_token_sets_df(spark, baskets), SupportThreshold(3, 0)
        )
    )
    min_support_itemsets = dict.fromkeys(
        map(tuple, "r s t y sx tx ty tz xy xz yz txy txz tyz xyz txyz".split()), 3
    )
    assert _counts(itemsets_df) == {("z",): 5, ("x",): 4} | min_support_itemsets
    assert Counter(
        len(rule[1]) for rule in collect_rows(rules.generate_all_rules(itemsets_df))
    ) == {1: 27, 2: 15, 3: 3}


def test_itemsets_and_rules_match_mllib(spark):
    token_sets_df = _create_token_sets_df(spark, _random_baskets(300))
    model = FPGrowth(itemsCol="itemset", minSupport=4.5 / 300, minConfidence=0.7).fit(
        token_sets_df
    )
    itemsets_df = materialize(itemsets.mine_frequent_itemsets(token_sets_df))
    assert_same_rows(
        itemsets_df.select("itemset", "freq"),
        model.freqItemsets.select(sort_array("items"), "freq"),
    )
    columns = sort_array("antecedent"), "consequent", "support", "confidence", "lift"
    assert_same_rows(
        rules.association_rules(itemsets_df).select(*columns),
        model.associationRules.select(*columns),
    )


def test_large_conditional_databases_are_split_before_mining(spark, monkeypatch):
    monkeypatch.setattr(pattern_growth, "MAX_ITEMS_PER_TASK", 40)
    baskets = _random_baskets(300)
    assert _counts(
        itemsets.mine_frequent_itemsets(_create_token_sets_df(spark, baskets))
    ) == brute_force.mine(baskets, 5)


@pytest.mark.parametrize("max_length", [1, None])
def test_apriori_matches_brute_force_up_to_max_length(spark, max_length):
    baskets = _random_baskets(300)
    expected = {
        itemset: freq
        for itemset, freq in brute_force.mine(baskets, 5).items()
        if len(itemset) <= (max_length or 99)
    }
    assert (
        _counts(
            itemsets.mine_apriori_itemsets(
                _create_token_sets_df(spark, baskets), max_length=max_length
            )
        )
        == expected
    )


def test_support_and_confidence_thresholds_are_inclusive(spark):
    itemsets_df = materialize(
        itemsets.mine_frequent_itemsets(
            _create_token_sets_df(spark, ["ab"] * 7 + ["a"] * 3 + ["bc"] * 6),
            SupportThreshold(7, 0),
        )
    )
    assert _counts(itemsets_df) == {("a",): 10, ("b",): 13, ("a", "b"): 7}
    assert collect_rows(
        rules.generate_all_rules(itemsets_df).select(
            "antecedent", "consequent", "confidence"
        )
    ) == [(("a",), ("b",), 0.7)]


def test_basket_with_all_frequent_tokens_is_not_truncated(spark):
    tokens = [f"t{n}" for n in range(1000)]
    baskets = [tokens] + [tokens[n : n + 2] for n in range(0, 1000, 2)] * 4
    assert Counter(
        map(
            len,
            _counts(
                itemsets.mine_frequent_itemsets(_create_token_sets_df(spark, baskets))
            ),
        )
    ) == {1: 1000, 2: 500}


def test_approx_itemsets_count_every_basket_in_large_input(spark, tmp_path):
    tokens_expr = "array('a', concat('b', id % 7), concat('rare', id % 1000)) AS tokens"
    spark.range(280_000).selectExpr("id AS basket_id", tokens_expr).write.parquet(
        f"{tmp_path}/install_baskets.parquet"
    )
    expected = {("a",): 280_000} | {
        (*prefix, f"b{n}"): 40_000 for n in range(7) for prefix in ("", "a")
    }
    assert (
        dict(collect_rows(approx_frequent_itemsets(spark, str(tmp_path)))) == expected
    )


@pytest.mark.parametrize("min_confidence", [0.1, 0.7])
def test_pair_counts_are_exact_when_large_baskets_skip_candidate_generation(
    spark, monkeypatch, min_confidence
):
    monkeypatch.setattr(pairs, "MAX_PROPOSING_SIZE", 5)
    baskets = (
        _random_baskets(300) + [set(f"ABCab{n}") for n in range(6)] + [set("AD")] * 2
    )
    token_counts = Counter(token for tokens in baskets for token in tokens)
    pair_counts = Counter(
        pair for tokens in baskets for pair in permutations(tokens, 2)
    )
    expected = [
        (a, b, n)
        for (a, b), n in pair_counts.items()
        if n >= 5 and n / token_counts[a] >= min_confidence
    ]
    pairs_df = pairs.mine_confident_pairs(
        _create_token_sets_df(spark, baskets), min_confidence=min_confidence
    )
    assert_same_rows(pairs_df.select("src", "dst", "freq"), expected)


def test_large_basket_is_not_expanded_into_all_pairs(spark):
    """All 30,000 tokens in the basket are frequent, so a self-join would produce 900 million pairs."""
    tokens = [f"t{n}" for n in range(30_000)]
    baskets = [tokens] + [tokens[n : n + 2] for n in range(0, len(tokens), 2)] * 4
    assert pairs.mine_confident_pairs(
        _create_token_sets_df(spark, baskets), SupportThreshold(5, 0)
    ).count() == len(tokens)
