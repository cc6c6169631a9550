import pytest

from stackmine.operators import crawl, includes
from stackmine.plans.extraction import parse_with_includes
from stackmine.sources.folders import Folder
from stackmine.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.odd_rows import utc_day
from tests.plans import NO_BROADCAST_CONF, count_shuffled_rows
from tests.tables import write_tables

N_REACHABLE = 50


@pytest.fixture
def tables(spark, settings, tmp_path):
    """Input tables in which the corpus includes only 1% of the fetched files."""
    settings(NO_BROADCAST_CONF)
    files = [
        (
            n,
            "Requirements",
            "a/b",
            f"https://h.example/{n}",
            "r",
            "-r base.txt",
            utc_day(0),
        )
        for n in range(N_REACHABLE)
    ]
    fetch_log = [
        (n, f"https://h.example/{n}/base.txt", utc_day(0), 200, b"p%d" % n)
        for n in range(100 * N_REACHABLE)
    ]
    return Tables(
        spark,
        write_tables(
            tmp_path / "tables", {"build_files": files, "fetch_log": fetch_log}
        ),
    )


def test_bodies_unreachable_from_includes_are_not_shuffled(spark, tables, tmp_path):
    fetch_log = tables.read("fetch_log")
    corpus = parse_with_includes(
        tables.read("build_files"), fetch_log, Folder(spark, f"{tmp_path}/out")
    )
    assert (
        count_shuffled_rows(includes.parse_fetched(fetch_log, corpus.visits), "body")
        == N_REACHABLE
    )
    baskets = includes.build_expanded_baskets(includes.expand(*corpus))
    assert_same_rows(baskets, [(n, [f"pip_p{n}"]) for n in range(N_REACHABLE)])


def test_resolve_includes_shuffles_only_directly_referenced_bodies(tables):
    resolved = includes.resolve_includes(
        tables.read("build_files"), crawl.get_latest_contents(tables.read("fetch_log"))
    )
    assert count_shuffled_rows(resolved, "body") == N_REACHABLE
