"""Test the models on synthetic data with a known pattern and enough rows to enforce their accuracy thresholds."""

import random

import pytest

from stackmine.queries import models
from tests.brute_force import quality
from tests.brute_force.data import InputTables
from tests.compare import assert_same_rows, collect_rows
from tests.odd_rows import INSTALL_BASKETS, utc_day
from tests.tables import write_tables


@pytest.fixture(scope="module")
def stacks(tmp_path_factory):
    """Generate baskets from twelve stacks of one apt and four pip packages. The two ``unseen`` tokens occur only in the test split."""
    rng = random.Random(1)
    rows = list(INSTALL_BASKETS)
    for basket_id in range(1500):
        stack_id = rng.randrange(12)
        tokens = [
            f"apt_{stack_id}",
            *(f"pip_{stack_id}{suffix}" for suffix in rng.sample("abcd", 3)),
        ]
        tokens += [
            f"pip_noise{rng.randrange(300)}",
            *(["apt_unseen", "pip_unseen"] if basket_id % 5 == 0 else []),
        ]
        rows.append((basket_id, tokens, utc_day(0)))
    return InputTables(
        write_tables(tmp_path_factory.mktemp("stacks"), {"install_baskets": rows})
    )


@pytest.fixture(scope="module")
def suggested(spark, stacks):
    return collect_rows(models.learned_package_recommender(spark, stacks.folder))


def test_recommender_predicts_held_out_packages_without_test_set_leakage(
    stacks, suggested
):
    assert quality.learned_package_recommender(stacks, suggested)["hit rate"] > 0.5
    assert not any(
        "unseen" in token for _, _, suggestions in suggested for token in suggestions
    )


def test_recommendations_are_unchanged_by_split_or_duplicate_basket_rows(
    spark, stacks, suggested, tmp_path
):
    rows = [
        (row.basket_id, [token], utc_day(0))
        for row in stacks.install_baskets
        for token in row.tokens or ()
    ]
    input_dir = write_tables(tmp_path, {"install_baskets": rows + rows[::3]})
    assert_same_rows(models.learned_package_recommender(spark, input_dir), suggested)


def test_apt_dependencies_are_predicted_from_pip_packages(spark, stacks):
    metrics = quality.learned_apt_needs(
        stacks, collect_rows(models.learned_apt_needs(spark, stacks.folder))
    )
    assert metrics["squared error"] < 0.1 * metrics["of the priors"]


def test_clustering_separates_stacks(spark, stacks):
    metrics = quality.learned_stack_clusters(
        stacks, collect_rows(models.learned_stack_clusters(spark, stacks.folder))
    )
    assert metrics["within clusters"] < 0.6 * metrics["overall"]


def test_import_resolver_learns_package_named_differently_from_its_module(
    spark, tmp_path
):
    rng, projects, files = random.Random(1), [], []
    package_by_module = {
        "PIL": "pillow",
        "bs4": "beautifulsoup4",
        "yaml": "pyyaml",
        "my_lib": "my-lib",
    }
    for project_id in range(200):
        modules = rng.sample(sorted(package_by_module), 2)
        requirements = [
            *(package_by_module[module] for module in modules if rng.random() < 0.8),
            "pytest",
            f"rare{project_id}",
        ]
        projects.append((project_id, "app", None, None, None, None, utc_day(0)))
        files.append((project_id, "app/main.py", f"import {', '.join(modules)}"))
        files.append((project_id, "app/requirements.txt", "\n".join(requirements)))
    result_df = models.learned_import_resolver(
        spark, write_tables(tmp_path, {"projects": projects, "source_files": files})
    )
    assert (
        dict(collect_rows(result_df.select("module_name", "pkg_key")))
        == package_by_module
    )


def test_import_resolver_learns_package_declared_only_in_long_requirements_files(
    spark, tmp_path
):
    requirements_files = (
        [f"pillow\nx{n}\ny{n}" for n in range(10)]
        + ["pytest"]
        + [f"other{n}" for n in range(9)]
    )
    rows_by_table = {
        "projects": [(n, "app", None, None, None, None, utc_day(0)) for n in range(20)],
        "source_files": [(n, "app/main.py", "import PIL") for n in range(20)]
        + [
            (n, "app/requirements.txt", text)
            for n, text in enumerate(requirements_files)
        ],
    }
    assert (
        models.learned_import_resolver(spark, write_tables(tmp_path, rows_by_table))
        .first()
        .pkg_key
        == "pillow"
    )
