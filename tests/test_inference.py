from dataclasses import replace

import pytest
from pyspark.sql.functions import array_compact, col, sort_array, when

from stackmine.functions.import_scan import scan_imports
from stackmine.operators import closure, depth_first, graph, python_sources, rendering
from stackmine.operators.registry import registry_snapshot
from stackmine.plans import exports
from stackmine.plans.concurrency import run_concurrently
from stackmine.plans.end_to_end import corpus_to_dockerfiles
from stackmine.plans.inference import InferencePipeline
from stackmine.plans.knowledge import KnowledgeBase
from stackmine.plans.plan_store import PlanStore
from stackmine.queries.inference import render_requirements
from stackmine.sources.folders import Folder
from stackmine.sources.tables import Tables
from stackmine.streaming.inference import InferenceStream
from tests import small_ecosystem
from tests.brute_force.data import group_by_key
from tests.brute_force.python_source import analyse_source
from tests.compare import assert_same_rows, collect_rows
from tests.odd_rows import utc_day
from tests.plans import NO_BROADCAST_CONF, count_shuffled_rows
from tests.tables import create_input_df, write_tables

# source -> (install order, direct, transitive, name resolutions)
EXPECTED_PLANS = {
    "import psycopg2": ("libpq-dev psycopg2", 1, 1, 0),
    "import flask.views": ("MarkupSafe Jinja2 Werkzeug Flask", 1, 3, 1),
    "import flask, jinja2": ("MarkupSafe Jinja2 Werkzeug Flask", 2, 3, 2),
    "import yaml": ("six PyYAML", 1, 1, 1),
    "import cyc_a": ("cyc-b cyc-a", 1, 1, 1),
    "import requests, nosuch": ("requests", 1, 0, 0),
    "import sixer": ("six", 1, 0, 1),
    "import os": ("", 0, 0, 0),
}
EXPECTED_CALLS = {
    "import os, numpy as np\nnp.zeros(3).sum()": ["numpy.zeros", "numpy.zeros.sum"],
    "from yaml import load as ld\nld(s)": ["yaml.load"],
    "from json import dumps\ndumps(1)": ["dumps"],
    "import numpy as np\nx = np\nx.ones(1)": ["np.ones"],
    "m.early()\nimport a as m\nm.f()\nimport b as m\nm.f()": ["a.f", "b.f", "m.early"],
    "from .util import x as y\ny()": ["y"],
    "import numpy\nnumpy.f()\ndef (": [],
    "x = " + "1 + " * 2000 + "deep()": ["deep"],
}


def _read_inputs(tables):
    return tables.read("projects"), tables.read("source_files")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("ecosystem"),
            small_ecosystem.with_projects(EXPECTED_PLANS),
        ),
    )


@pytest.fixture(scope="module")
def inference(tables):
    return InferencePipeline.start(*_read_inputs(tables), KnowledgeBase.load(tables))


@pytest.fixture
def published(monkeypatch):
    """Record the names of the folders published during a test."""
    names, original_publish = [], Folder.publish

    def spy(folder, write):
        names.append(folder.path.rpartition("/")[2])
        original_publish(folder, write)

    monkeypatch.setattr(Folder, "publish", spy)
    return names


def test_known_imports_produce_expected_plans(inference):
    order = dict(
        collect_rows(inference.plans.select("project_id", "packages.install_name"))
    )
    counts = sorted(
        collect_rows(
            inference.summary().select(
                "project_id", "n_direct", "n_transitive", "n_name_resolutions"
            )
        )
    )
    assert (
        dict(
            zip(
                EXPECTED_PLANS,
                ((" ".join(order[project]), *rest) for project, *rest in counts),
            )
        )
        == EXPECTED_PLANS
    )


def test_index_and_routes_share_one_link_to_package_join(tables, monkeypatch):
    join_calls = []
    original_keyed_versions = graph.keyed_versions
    monkeypatch.setattr(
        graph,
        "keyed_versions",
        lambda packages: join_calls.append(packages)
        or original_keyed_versions(packages),
    )
    knowledge = KnowledgeBase.load(tables)
    assert ("yaml", "pip", "pyyaml", True) in collect_rows(knowledge.index())
    dependents = knowledge.routes().where(col("dst").endswith("six")).select("src")
    assert_same_rows(dependents, [("all\0pip\0ghost",), ("deps\0pip\0ghost",)])
    assert len(join_calls) == 1


def test_distributed_ranking_preserves_install_order_in_large_graph(
    inference, monkeypatch
):
    planned = closure.plan_packages(*inference.walk_inputs())
    expected = collect_rows(inference.install_order())
    monkeypatch.setattr(depth_first, "MAX_EDGES_PER_TASK", 0)
    assert_same_rows(
        closure.install_order(planned, inference.knowledge.routes()), expected
    )


def test_traversal_is_replicated_at_most_once_per_project(spark, settings):
    """Root 0 has one project and a long traversal, root 1 has three projects, and root 2 has many and a short traversal."""
    settings({"spark.sql.shuffle.partitions": "200", **NO_BROADCAST_CONF})
    roots = spark.range(5_004).selectExpr(
        "id AS project_id", "least((id + 2) div 3, 2) AS root"
    )
    traversals = spark.range(40_002).selectExpr("id div 20000 AS root", "id AS step")
    joined = closure.by_project(roots, traversals)
    assert count_shuffled_rows(joined, "step") < 1.01 * 40_002
    assert count_shuffled_rows(joined, "project_id") < 1.25 * 5_004
    assert joined.count() == 4 * 20_000 + 2 * 5_000


def test_renders_plan_in_each_format(inference):
    plan = inference.plans.where("project_id = 0")
    assert rendering.render_dockerfiles(plan).first().dockerfile.splitlines() == [
        "FROM python:2.7.13",
        "COPY app.py /app.py",
        'RUN ["apt-get","update"]',
        'RUN ["apt-get","install","-y","libpq-dev"]',
        'RUN ["pip","install","psycopg2"]',
        'CMD ["python","/app.py"]',
    ]
    commands = (
        rendering.render_install_commands(plan, separator=" && ")
        .first()
        .install_commands
    )
    assert (
        commands
        == "apt-get update && apt-get install -y libpq-dev && pip install psycopg2"
    )
    assert collect_rows(rendering.render_requirements(plan)) == [(0, "psycopg2\n", 1)]


def test_exports_requirements_as_individual_files(inference, tmp_path):
    exports.export_requirements(inference.plans, str(tmp_path), as_files=True)
    assert len(list(tmp_path.glob("files/*/*"))) == len(EXPECTED_PLANS)
    assert (tmp_path / "files/3/requirements.txt").read_text() == "six\nPyYAML\n"


def test_requirements_are_written_without_materializing_plans(spark, tables, published):
    assert (3, "six\nPyYAML\n", 2) in collect_rows(
        render_requirements(spark, tables.folder)
    )
    assert "table" in published and "plans" not in published


def test_whole_segments_option_prevents_partial_module_name_matches(tables, inference):
    strict = InferencePipeline.start(
        *_read_inputs(tables), replace(inference.knowledge, whole_segments=True)
    )
    dropped_matches = inference.direct.exceptAll(strict.direct).select(
        "project_id", "pkg_key"
    )
    assert collect_rows(dropped_matches) == [
        (list(EXPECTED_PLANS).index("import sixer"), "six")
    ]


def test_refresh_replaces_only_stale_plans_and_is_idempotent(
    spark, tables, inference, tmp_path
):
    store = PlanStore(spark, str(tmp_path))
    store.add(*_read_inputs(tables), inference.knowledge)
    before = dict(collect_rows(store.read().select("project_id", "install_commands")))
    registry_updates = create_input_df(
        spark,
        "registry_log",
        [
            small_ecosystem.registry_log_row(50, "ghost"),
            (51, "requests", utc_day(1), 404, None),
        ],
    )
    updated_knowledge = inference.knowledge.with_registry(
        tables.read("registry_log").union(registry_updates)
    )

    changes = {3: "pip install six,pip install ghost,pip install PyYAML", 5: ""}
    assert_same_rows(
        store.refresh(updated_knowledge),
        [(3, before[3], changes[3], 1, 0), (5, "pip install requests", "", 0, 1)],
    )
    assert (
        dict(collect_rows(store.read().select("project_id", "install_commands")))
        == before | changes
    )
    written_paths = sorted(tmp_path.rglob("*"))
    assert store.refresh(updated_knowledge).isEmpty()
    assert sorted(tmp_path.rglob("*")) == written_paths


def test_plan_store_writes_plans_only_once(
    spark, tables, inference, tmp_path, published
):
    store = PlanStore(spark, str(tmp_path))
    store.add(*_read_inputs(tables), inference.knowledge)
    assert store.refresh(inference.knowledge).isEmpty()
    assert "batch=0" in published and "plans" not in published


def test_calls_are_qualified_by_preceding_import_bindings(spark, tables):
    files = create_input_df(
        spark,
        "source_files",
        [(n, "a.py", text) for n, text in enumerate(EXPECTED_CALLS)],
    )
    calls = python_sources.qualify_calls(
        python_sources.parse_sources(files, True), tables.read("stdlib_modules")
    )
    calls_by_project = group_by_key(
        (project_id, name) for project_id, _, name in sorted(collect_rows(calls))
    )
    assert {
        text: calls_by_project[n] for n, text in enumerate(EXPECTED_CALLS)
    } == EXPECTED_CALLS


def test_calls_are_extracted_only_for_projects_requesting_metadata(spark, inference):
    rows = small_ecosystem.with_projects(["import six\nsix.b()"] * 4)
    projects = create_input_df(spark, "projects", rows["projects"])
    projects = projects.withColumn(
        "out_format", when(col("project_id") == 2, "metadata")
    )
    files = create_input_df(spark, "source_files", rows["source_files"])
    parsed = InferencePipeline.start(
        projects, files, inference.knowledge, explain=None
    ).parsed
    expected = [(n, ["import", "call"] if n == 2 else ["import"]) for n in range(4)]
    assert_same_rows(parsed.select("project_id", "events.kind"), expected)


def test_scan_imports_matches_parser(spark, data):
    edge_cases = [
        "import a as b, \\\n c.d; from e import (f,\n g)  # ; import no\nif x: import é",
        "'''it's\nimport no\n'''; s = '#'; import a\nt = \"\\\"; import no\"",
        "from . import no\nfrom .no import x\nraise A \\\n from no\nimportant = 1",
    ]
    texts = edge_cases + [
        file.source_text
        for file in data.source_files
        if analyse_source(file.source_text, ()).status == "ok"
    ]
    files = create_input_df(
        spark, "source_files", [(n, "a.py", text) for n, text in enumerate(texts)]
    )
    scanned = files.select("source_text", sort_array(scan_imports(col("source_text"))))
    assert_same_rows(
        scanned, [(text, sorted(analyse_source(text, ()).modules)) for text in texts]
    )


def test_scan_imports_ignores_malformed_statements(spark):
    expected = {
        "print 'x'\ntry: import a . b, print as c\nexcept E, e: from d import(f as g, # )\n h,)": [
            "a.b",
            "print",
            "d",
        ],
        "import no as a.b\nimport no,\nfrom no import\nfrom no import (a\nimport no 'x'\nimport no and run it": [],
        "s = 'unclosed; import no\rfrom a import *\r\n'''unclosed\nimport no": ["a"],
    }
    files = create_input_df(
        spark, "source_files", [(1, "a.py", text) for text in expected]
    )
    assert_same_rows(
        files.select("source_text", scan_imports(col("source_text"))), expected.items()
    )


def test_file_exceeding_parser_depth_limit_reports_imports_calls_and_syntax_errors(
    spark, tables
):
    deeply_nested = [
        "x = " + "1 + " * 6000 + "np.inner() + " + "1 + " * 6000 + "1\n",
        "if x: pass\n" + "elif x: pass\n" * 7000 + "else: np.inner()\n",
    ]
    texts = [
        f"import numpy as np\nnp.load(1)\n{text}import yaml as np\nnp.load(2)\n"
        for text in deeply_nested
    ]
    texts += [f'{text}print "x"' for text in texts]
    files = create_input_df(
        spark, "source_files", [(n, "a.py", text) for n, text in enumerate(texts)]
    )
    parsed = python_sources.parse_sources(files, with_calls=True)
    expected_statuses = [("ok", ["numpy", "yaml"]), ("syntax_error", [])] * 2
    assert_same_rows(
        parsed.select("parse_status", array_compact("events.module")), expected_statuses
    )
    expected_calls = [
        (n, "a.py", name)
        for n in (0, 1)
        for name in ("numpy.load", "numpy.inner", "yaml.load")
    ]
    assert_same_rows(
        python_sources.qualify_calls(parsed, tables.read("stdlib_modules")),
        expected_calls,
    )


def test_micro_batch_with_min_and_max_project_ids_parses_only_their_files(
    spark, inference, tmp_path, monkeypatch
):
    rows = small_ecosystem.with_projects(["import six"] * 300)
    tables = Tables(
        spark,
        write_tables(tmp_path / "tables", rows | {"projects": rows["projects"][::299]}),
    )
    parsed_ids = []
    original_parse = python_sources.parse_sources

    def spy(files, *options):
        parsed_ids.extend(collect_rows(files.select("project_id")))
        return original_parse(files, *options)

    monkeypatch.setattr(python_sources, "parse_sources", spy)
    stream = InferenceStream(spark, f"{tmp_path}/stream")
    stream.start(
        tables.stream("projects"), tables.read("source_files"), inference.knowledge
    ).awaitTermination()
    assert (
        sorted(parsed_ids)
        == sorted(collect_rows(stream.read().select("project_id")))
        == [(0,), (299,)]
    )


def test_python_source_text_is_not_shuffled(spark, data, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    parsed = python_sources.parse_projects(*_read_inputs(Tables(spark, data.folder)))
    stack = [parsed._jdf.queryExecution().executedPlan()]
    exchanges = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange" and "source_text" in node.output().toString():
            exchanges.append(node.toString())
    assert all(
        "NOT EndsWith(file_path" in plan and "Union" not in plan for plan in exchanges
    )


def test_all_jobs_can_recover_python2_imports(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path / "tables",
            small_ecosystem.with_projects(["import six\nprint 'x'"]),
        ),
    )
    store = PlanStore(spark, f"{tmp_path}/store")
    stream = InferenceStream(spark, f"{tmp_path}/stream", recover_imports=True)
    dockerfiles, _, _ = run_concurrently(
        spark,
        lambda: corpus_to_dockerfiles(tables, f"{tmp_path}/all", recover_imports=True),
        lambda: store.add(
            *_read_inputs(tables), KnowledgeBase.load(tables), recover_imports=True
        ),
        lambda: stream.follow(tables).awaitTermination(),
    )
    assert store.read().first().install_commands == "pip install six"
    assert (
        '"six"' in dockerfiles.first().dockerfile == stream.read().first().output_text
    )


def test_release_files_are_counted_regardless_of_content(spark):
    bodies = {
        "repeated-key": '{"info":{"name":"A"},"releases":{"1":[{"f":1,"f":2}],"2":[1]}}',
        "not-arrays": r'{"info":{"name":"_\"b\u00e9"},"releases":{"1":"[1,2]","2":{"a":[1]},"3":null}}',
        "not-a-name": '{"info":{"name":7},"releases":{"1":[1]}}',
    }
    registry_log = create_input_df(
        spark,
        "registry_log",
        [(1, name, utc_day(0), 200, body) for name, body in bodies.items()],
    )
    assert_same_rows(
        registry_snapshot(registry_log),
        [("repeated-key", "A", 2, True), ("not-arrays", '_"bé', 0, False)],
    )


def test_source_is_never_executed(spark, tmp_path):
    files = create_input_df(
        spark, "source_files", [(1, "a.py", f"open({str(tmp_path / 'ran')!r}, 'w')")]
    )
    assert python_sources.parse_sources(files, True).first().parse_status == "ok"
    assert not (tmp_path / "ran").exists()
