"""Learn which package provides a module from the projects that declare their requirements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    length,
    levenshtein,
    regexp_replace,
    when,
)

from stackmine.functions.arrays import collect_sorted, coalesce_empty
from stackmine.functions.names import pip_key
from stackmine.operators.joins import max_row_per_key, salted_join, skew_join
from stackmine.operators.python_sources import top_module
from stackmine.sources.scratch import materialize

_EXACT_NAME_BONUS = 0.5


def _strip_affixes(key: Column) -> Column:
    """Remove the ``python``/``py`` affixes and separators that distributions add to their module name."""
    return regexp_replace(key, r"\A(?:python|py)[-.]?|[-.](?:python|py)\z|[-.]", "")


def learn_providers(
    imports: DataFrame, declared: DataFrame, min_projects: int = 3
) -> DataFrame:
    """Return ``(module_name, n_projects, pkg_key)``: the most likely provider of each common top-level module.

    Every package key declared by a project that imports the module is a candidate. Its score combines
    the Dice coefficient of the declaring and importing projects with the similarity of the two names.
    The package graph is not used.
    ``declared`` is read several times and should be materialized.
    """
    keys = declared.select("project_id", explode("declared").alias("pkg_key"))
    usages = imports.select(
        "project_id", top_module("module_name").alias("module_name")
    ).distinct()
    usages = materialize(
        skew_join(
            usages, keys.select("project_id").distinct(), "project_id", "left_semi"
        )
    )
    modules = usages.groupBy("module_name").agg(count("*").alias("n_projects"))
    modules = modules.where(col("n_projects") >= min_projects)
    usages = skew_join(usages, modules, "module_name")
    key_counts = keys.groupBy("pkg_key").agg(count("*").alias("n_declaring"))

    pairs = salted_join(usages, keys, "project_id", fans_out=True)
    pair_counts = skew_join(
        pairs.groupBy("module_name", "n_projects", "pkg_key").count(),
        key_counts,
        "pkg_key",
    )

    module = pip_key("module_name")
    key = col("pkg_key")
    dice = 2 * col("count") / (col("n_projects") + col("n_declaring"))
    similarity = 1 - levenshtein(
        _strip_affixes(module), _strip_affixes(key)
    ) / greatest(length(module), length(key))
    score = (
        dice
        + similarity * similarity
        + when(module == key, _EXACT_NAME_BONUS).otherwise(0)
    )
    best = max_row_per_key(
        pair_counts.withColumn("score", score), ["module_name"], ["score", "pkg_key"]
    )
    return best.select("module_name", "n_projects", "pkg_key")


def with_known_providers(predicted: DataFrame, provided: DataFrame) -> DataFrame:
    """Add ``known_providers`` from the graph's ``(resource_name, pkg_key)`` rows, to evaluate the predictions."""
    matched = skew_join(
        provided.toDF("module_name", "provider"), predicted, "module_name", "left_semi"
    )
    known = matched.groupBy("module_name").agg(
        collect_sorted("provider").alias("known_providers")
    )
    return predicted.join(known, "module_name", "left").withColumn(
        "known_providers", coalesce_empty("known_providers")
    )
