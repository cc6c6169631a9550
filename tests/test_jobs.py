"""Tests for batch job outputs, recovery after interruption, and idempotent reruns."""

import pytest
from pyspark.sql.functions import raise_error

from stackmine.operators.baskets import SupportThreshold
from stackmine.operators.extraction import DOCKERFILE
from stackmine.operators.graph import EDGE_COLUMNS, PackageGraph
from stackmine.plans import (
    association_graph,
    crawl,
    extraction,
    inference,
    loading,
    mining,
    recrawl,
)
from stackmine.plans.association_graph import AssociationGraph, GraphStore
from stackmine.plans.end_to_end import corpus_to_dockerfiles
from stackmine.plans.knowledge import KnowledgeBase
from stackmine.sources.basket_files import read_baskets
from stackmine.sources.manifests import write_manifests
from stackmine.sources.rule_files import read_rules_json
from stackmine.sources.tables import Tables
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.odd_rows import utc_day
from tests.stops import stopped_at, get_file_mtimes
from tests.tables import create_input_df

RULE_COLUMNS = [
    "src_system",
    "src_name",
    "dst_system",
    "dst_name",
    "confidence",
    "lift",
]


@pytest.fixture
def tables(spark, data):
    return Tables(spark, data.folder)


def test_csv_crawl_resumes_and_its_folder_output_feeds_extraction(
    spark, data, tables, tmp_path
):
    write_manifests(tables.read("manifest_rows"), f"{tmp_path}/manifests")
    args = f"{tmp_path}/manifests", tables.read("fetch_log"), str(tmp_path)
    with stopped_at("/files"):
        crawl.crawl_corpus(*args)
    files = crawl.crawl_corpus(*args, as_folders=True)

    expected = [row[1:] for row in brute_force.crawl.crawl_corpus(data)]
    assert_same_rows(
        files.select("ftype", "url", "http_status", "file_text", "outcome"), expected
    )
    assert files.select("file_id").distinct().count() == len(expected)
    n_incomplete = sum(
        not brute_force.crawl.is_complete(row) for row in data.manifest_rows
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == n_incomplete
    folder_baskets = collect_rows(
        extraction.extract_file_baskets(
            spark, f"{tmp_path}/folders", DOCKERFILE, f"{tmp_path}/a"
        )
    )
    assert folder_baskets
    assert_same_rows(
        folder_baskets,
        extraction.extract_file_baskets(spark, files, DOCKERFILE, f"{tmp_path}/b"),
    )


def test_corpus_refresh_is_atomic_and_idempotent(spark, data, tables, tmp_path):
    store = crawl.CorpusStore(spark, str(tmp_path))
    crawl_inputs = (tables.read("manifest_rows"), tables.read("fetch_log"))
    store.create(tables.read("build_files"))
    before = collect_rows(store.read())
    with stopped_at("batch=1"):
        store.refresh(*crawl_inputs)
    assert_same_rows(store.read(), before)
    store.refresh(*crawl_inputs)
    store.refresh(*crawl_inputs)
    assert_same_rows(
        store.read(),
        [(*row[:-1], "kept") for row in brute_force.crawl.corpus_refresh_upsert(data)],
    )


def test_interrupted_monthly_batch_and_late_files_are_appended_exactly_once(
    spark, data, tables, tmp_path
):
    store = extraction.BasketStore(spark, str(tmp_path))
    files = tables.read("build_files")
    is_late = "file_id % 9 = 0"
    store.create(tables.read("install_baskets"))
    with stopped_at("batch=202402000000"):
        store.append_by_month(files.where(f"NOT {is_late}"))
    mtimes_before = get_file_mtimes(tmp_path)
    store.append_by_month(files.where(f"NOT {is_late}"))
    store.append_by_month(files.where(is_late))
    store.append(202403000001, files)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    brute_force.check("append_baskets", data, store.read())


def test_recrawl_from_plain_manifests_resumes_after_interruption(spark, tmp_path):
    def build_file_row(file_id, text):
        return (
            file_id,
            "Requirements",
            "o/r",
            "https://raw.example/o/r/main",
            f"{file_id}.txt",
            text,
            utc_day(0),
        )

    def fetch_log_row(name, body):
        return len(name), f"https://raw.example/o/r/main/{name}", utc_day(1), 200, body

    (tmp_path / "lists.csv").write_text("o/r,main,1.txt\no/r,,incomplete\n")
    (tmp_path / "images.csv").write_text("o/r,refs/heads/main,Dockerfile\n")
    args = (
        {f"{tmp_path}/lists.csv": "Requirements", f"{tmp_path}/images.csv": DOCKERFILE},
        create_input_df(
            spark,
            "fetch_log",
            [
                fetch_log_row("1.txt", b"a"),
                fetch_log_row("Dockerfile", b"RUN pip install a new"),
            ],
        ),
        create_input_df(
            spark,
            "build_files",
            [build_file_row(1, "a\nold"), build_file_row(2, "a\nsame")],
        ),
        f"{tmp_path}/out",
        SupportThreshold(1, 0),
    )
    with stopped_at("/versions"):
        recrawl.recrawl_to_graph(*args)
    changes = recrawl.recrawl_to_graph(*args).select(
        "src_name", "dst_name", "edge_change"
    )
    assert_same_rows(
        changes, [("old", "a", "dropped"), ("new", "a", "added"), ("same", "a", "kept")]
    )
    assert Tables(spark, f"{tmp_path}/out/graph").read("associations").count() == 2
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1
    with pytest.raises(ValueError, match="with its ftype"):
        crawl.crawl_corpus(f"{tmp_path}/lists.csv", args[1], f"{tmp_path}/untyped")


def test_mines_rules_from_text_baskets(spark, tmp_path):
    (tmp_path / "baskets.txt").write_text("1 a b \n" * 5 + "\n2\n3 b\n" * 5)
    rules = mining.mine_rules(spark, f"{tmp_path}/baskets.txt", str(tmp_path))
    assert_same_rows(rules, [(["a"], ["b"], 5, 0.5, 1.0, 1.0)])
    assert spark.read.parquet(f"{tmp_path}/itemsets").count() == 3
    assert collect_rows(spark.read.text(f"{tmp_path}/rules_text")) == [
        ('["a"] --> ["b"] conf:1.0000',)
    ]
    with pytest.raises(FileExistsError, match="other options"):
        mining.mine_rules(
            spark, f"{tmp_path}/baskets.txt", str(tmp_path), min_confidence=0.5
        )


def test_graph_node_ids_are_deterministic(spark, tmp_path):
    rule_rows = [("pip", "A", "apt", "b", 0.8, 2.0), ("apt", "b", "pip", "a", 0.9, 3.0)]
    rules = spark.createDataFrame(rule_rows, RULE_COLUMNS)
    first = association_graph.rules_to_graph(rules, f"{tmp_path}/first")
    second = association_graph.rules_to_graph(
        rules.orderBy("src_system"), f"{tmp_path}/second"
    )
    assert first.packages.count() == 3
    assert_same_rows(
        first.packages, Tables(spark, f"{tmp_path}/second/graph").read("packages")
    )
    with pytest.raises(FileExistsError, match="other options"):
        association_graph.rules_to_graph(
            rules.where("confidence > 0.85"), f"{tmp_path}/first"
        )
    with pytest.raises(ValueError, match="belongs to 0 nodes"):
        AssociationGraph(
            second.packages.where("pkg_system = 'pip'"), second.associations
        ).check()


def test_graph_upsert_is_atomic_and_idempotent_and_preserves_ids(spark, tmp_path):
    nodes = [(1, "pip", "My_A"), (2, "apt", "b")]
    name_variant_rules = [
        ("pip", "my-a", "apt", "b", 0.8, 9.0),
        ("pip", "MY_A", "apt", "b", 0.9, 2.0),
    ]
    rules = spark.createDataFrame(
        [*name_variant_rules, ("apt", "b", "pip", "C", 0.7, 1.0)], RULE_COLUMNS
    )
    store = GraphStore(spark, str(tmp_path))
    store.create(
        create_input_df(spark, "packages", nodes),
        create_input_df(spark, "associations", [(7, 1, 2, None, None)]),
    )
    with stopped_at("batch=1"):
        store.upsert(rules)
    assert_same_rows(store.read().packages, nodes)
    for _ in range(2):
        store.upsert(rules)
        edges = store.read().current_edges().select(*EDGE_COLUMNS, "confidence", "lift")
        assert_same_rows(
            edges,
            [("pip", "my-a", "apt", "b", 0.9, 2.0), ("apt", "b", "pip", "c", 0.7, 1.0)],
        )
        assert [
            row[1:] for row in set(collect_rows(store.read().packages)) ^ set(nodes)
        ] == [("pip", "c")]


def test_loaded_graph_has_referential_integrity_and_row_counts_reconcile(
    spark, data, tables, tmp_path
):
    loading.load_graph(
        PackageGraph.load(tables), tables.read("associations"), str(tmp_path)
    )

    def read_column(table, name):
        return [
            value
            for (value,) in collect_rows(
                spark.read.parquet(f"{tmp_path}/{table}").select(name)
            )
        ]

    package_ids = set(read_column("packages", "package_id"))
    quarantined = read_column("quarantine", "table_name")
    src_ids = read_column("associations", "src_id")
    version_ids = read_column("versions", "version_id")
    links_glob = "{provides,needs}"
    assert {
        *src_ids,
        *read_column("associations", "dst_id"),
        *read_column("versions", "package_id"),
    } <= package_ids
    assert set(read_column(links_glob, "version_id")) <= set(version_ids)
    assert sorted(set(read_column(links_glob, "resource_id"))) == sorted(
        read_column("resources", "resource_id")
    )
    assert len(version_ids) + quarantined.count("package_versions") == len(
        data.package_versions
    )
    assert len(src_ids) + quarantined.count("associations") == len(data.associations)
    assert len(read_column(links_glob, "version_id")) + quarantined.count(
        "resource_links"
    ) == len(set(data.resource_links))


def test_invalid_registry_responses_and_rejected_requests_are_saved_with_reason(
    spark, data, tables, tmp_path
):
    loading.load_registry(tables.read("registry_log"), str(tmp_path))
    reasons = spark.read.parquet(f"{tmp_path}/quarantine").select("reason").distinct()
    assert_same_rows(reasons, [("failed_lookup",), ("unreadable_body",)])
    inference.check_requests(tables.read("projects"), str(tmp_path))
    expected = [
        (row[0], row[-1])
        for row in brute_force.inference.validate_requests(data)
        if row[-1]
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected").select("project_id", "error"),
        expected,
    )


def test_interrupted_inference_resumes_without_rereading_sources(
    data, tables, tmp_path
):
    projects = tables.read("projects")
    source_files = tables.read("source_files")
    knowledge = KnowledgeBase.load(tables)
    with stopped_at("/failed"):
        inference.infer_environments(projects, source_files, knowledge, str(tmp_path))
    unreadable_files = source_files.withColumn(
        "source_text", raise_error("read again").cast("string")
    )
    environments = inference.infer_environments(
        projects, unreadable_files, knowledge, str(tmp_path)
    )
    brute_force.check("infer_environments", data, environments)
    formats = {path.name for path in (tmp_path / "outputs").glob("out_format=*")}
    assert formats == {
        "out_format=dockerfile",
        "out_format=install-commands",
        "out_format=metadata",
    }


def test_end_to_end_pipeline_resumes_after_interruption_in_each_stage(
    spark, data, tables, tmp_path
):
    for stage in ("/extraction/baskets", "/graph", "/dockerfiles/table"):
        with stopped_at(stage):
            corpus_to_dockerfiles(tables, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    brute_force.check(
        "corpus_to_dockerfiles", data, corpus_to_dockerfiles(tables, str(tmp_path))
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    samples = read_baskets(spark, f"{tmp_path}/extraction/samples").drop("line_text")
    assert_same_rows(
        samples,
        [(row[0], row[2]) for row in brute_force.extraction.extract_baskets(data)],
    )
    brute_force.check(
        "broken_includes",
        data,
        spark.read.parquet(f"{tmp_path}/extraction/broken_includes"),
    )
    included_urls = {
        url
        for file in data.build_files
        for url, _ in brute_force.extraction.expansion(data, file)[1]
    }
    parsed_urls = [
        row.url
        for row in spark.read.parquet(f"{tmp_path}/extraction/fetched_files").collect()
    ]
    assert sorted(parsed_urls) == sorted(
        included_urls & brute_force.crawl.responses(data).keys()
    )
    n_edges = Tables(spark, f"{tmp_path}/graph").read("associations").count()
    assert read_rules_json(spark, f"{tmp_path}/rules_json").count() == n_edges > 0
