"""Tests for user-defined package systems and languages. The packages and their links are synthetic."""

import json

import pytest

from stackmine.cli import main
from stackmine.ecosystems import DEFAULT_ECOSYSTEMS, Ecosystems
from stackmine.operators import graph
from stackmine.plans.inference import InferencePipeline
from stackmine.plans.knowledge import KnowledgeBase
from stackmine.plans.plan_store import PlanStore
from stackmine.queries.inference import infer_with_added_systems
from stackmine.sources.tables import Tables
from tests import brute_force
from tests.brute_force.data import InputTables
from tests.compare import assert_same_rows, collect_rows
from tests.odd_rows import utc_day
from tests.small_ecosystem import ROWS, registry_log_row
from tests.tables import add_column, write_tables

EXTRA_ECOSYSTEM_CONFIG = {
    "systems": {
        "conda": {
            "command": "conda",
            "install_args": ["install"],
            "setup_args": ["init"],
            "trusted": True,
        },
        "apk": {
            "command": "apk",
            "install_args": [],
            "setup_args": ["update"],
            "trusted": True,
        },
        "npm": {
            "command": "npm",
            "install_args": ["i", "-g"],
            "version_separator": "@",
            "fold_names": True,
        },
    },
    "languages": {
        "anaconda": {
            "system": "conda",
            "image_name": "mini",
            "image_version": "3",
            "run_command": "ipy",
        }
    },
}
NODES = [
    ("conda", "Num_Py"),
    ("apk", "blas"),
    ("npm", "Left_Pad"),
    ("npm", "left-pad"),
    ("npm", "six"),
    ("gem", "g"),
]
# (language, source). Werkzeug depends on the npm package, and cyc-a depends on the gem.
PROJECTS = [
    ("anaconda", "import numpy, yaml"),
    (None, "import numpy, yaml"),
    (None, "import werkzeug"),
    (None, "import cyc_a"),
    ("py3", "import psycopg2"),
    ("Anaconda", ""),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    edges = [(20, 21), (2, 22), (23, 24), (24, 6), (7, 25), (9, 20)]
    extra_rows = {
        "packages": [(20 + n, *node) for n, node in enumerate(NODES)],
        "package_versions": [(20, 20, "2"), (22, 22, "1.3")],
        "resource_links": [(20, "provides", "numpy")],
        "associations": [(20 + n, *edge, 1.0, 1.0) for n, edge in enumerate(edges)],
        "registry_log": [registry_log_row(20, "LEFT_pad")],
        "projects": [
            (n, "app.py", lang, None, None, None, utc_day(0))
            for n, (lang, _) in enumerate(PROJECTS)
        ],
        "source_files": [(n, "app.py", text) for n, (_, text) in enumerate(PROJECTS)],
    }
    rows = {
        name: ROWS.get(name, []) + extra_rows.get(name, [])
        for name in ROWS | extra_rows
    }
    folder = write_tables(tmp_path_factory.mktemp("systems"), rows)
    add_column(
        folder,
        "registry_log",
        "pkg_system",
        [None] * len(ROWS["registry_log"]) + ["npm"],
    )
    return Tables(spark, folder)


@pytest.fixture(scope="module")
def inference(tables):
    knowledge = KnowledgeBase.load(
        tables, ecosystems=Ecosystems.from_json(json.dumps(EXTRA_ECOSYSTEM_CONFIG))
    )
    return InferencePipeline.start(
        tables.read("projects"), tables.read("source_files"), knowledge, explain=True
    )


def test_each_system_normalizes_validates_and_pins_as_configured(inference):
    """Conda accepts any import name as a package name.

    Two npm nodes normalize to the same package, and pip's registry entry for six does not validate npm's six.
    """
    steps = inference.install_steps(
        graph.get_latest_versions(inference.knowledge.package_graph)
    ).where("project_id < 3")
    assert [
        (n, " ".join([command, *args]))
        for n, _, command, _, args in sorted(collect_rows(steps))
    ] == [
        *(
            (0, step)
            for step in [
                "apk update",
                "conda init",
                "apk blas",
                "conda install Num_Py=2",
            ]
        ),
        *((0, f"conda install {name}") for name in ["numpy", "yaml"]),
        *((1, f"pip install {name}==1.0") for name in ["six", "PyYAML"]),
        *((2, step) for step in ["pip install six==1.0", "npm i -g LEFT_pad@1.3"]),
        *((2, f"pip install {name}==1.0") for name in ["MarkupSafe", "Werkzeug"]),
    ]


def test_metadata_uses_system_and_image_of_project_language(inference):
    metadata = json.loads(dict(collect_rows(inference.metadata()))[0])
    assert {item["system"] for item in metadata["directDependencies"]["items"]} == {
        "conda"
    }
    assert metadata["dockerfileData"]["imagename"] == "mini"


def test_plan_store_persists_project_language(spark, tables, inference, tmp_path):
    store = PlanStore(spark, str(tmp_path))
    store.add(
        tables.read("projects").where("project_id = 0"),
        tables.read("source_files"),
        inference.knowledge,
    )
    assert store.refresh(inference.knowledge).isEmpty()
    assert (
        store.read()
        .first()
        .install_commands.endswith(
            "conda install Num_Py,conda install numpy,conda install yaml"
        )
    )


def test_job_loads_ecosystems_file_and_reports_unsupported_projects(
    spark, tables, tmp_path
):
    (tmp_path / "added.json").write_text(json.dumps(EXTRA_ECOSYSTEM_CONFIG))
    job_args = [
        "containerize",
        "--tables",
        tables.folder,
        "--output",
        f"{tmp_path}/out",
    ]
    main([*job_args, "--ecosystems", f"{tmp_path}/added.json"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/failed"),
        [(3, "system"), (4, "language"), (5, "language")],
    )
    dockerfiles = [
        row[2].splitlines()
        for row in sorted(
            collect_rows(spark.read.parquet(f"{tmp_path}/out/dockerfiles/table"))
        )
    ]
    expected_from_and_cmd = [
        ("FROM mini:3", 'CMD ["ipy","/app.py"]'),
        *[("FROM python:2.7.13", 'CMD ["python","/app.py"]')] * 2,
    ]
    assert [(lines[0], lines[-1]) for lines in dockerfiles] == expected_from_and_cmd
    with pytest.raises(SystemExit, match="other options"):
        main(job_args)


def test_query_sets_up_apt_before_conda_for_python3_project(spark, tmp_path):
    rows = ROWS | {
        "packages": [*ROWS["packages"], (20, "conda", "Num_Py")],
        "associations": [*ROWS["associations"], (20, 10, 20, 1.0, 1.0)],
        "projects": [(1, "app.py", "py3", None, "metadata", None, utc_day(0))],
        "source_files": [(1, "app.py", "import psycopg2")],
    }
    result_df = infer_with_added_systems(spark, write_tables(tmp_path, rows))
    brute_force.check("infer_with_added_systems", InputTables(str(tmp_path)), result_df)
    assert result_df.first().dockerfile.splitlines() == [
        "FROM python:3.13",
        "COPY app.py /app.py",
        'RUN ["apt-get","update"]',
        'RUN ["conda","update","-y","conda"]',
        'RUN ["conda","install","-y","Num_Py"]',
        'RUN ["apt-get","install","-y","libpq-dev"]',
        'RUN ["pip","install","psycopg2"]',
        'CMD ["python3","/app.py"]',
    ]


def test_empty_config_defaults_to_pip_apt_and_python():
    assert Ecosystems.from_json("{}") == DEFAULT_ECOSYSTEMS
    assert [*DEFAULT_ECOSYSTEMS.systems, *DEFAULT_ECOSYSTEMS.languages] == [
        "apt",
        "pip",
        "python",
    ]


@pytest.mark.parametrize(
    "description",
    [
        [],
        {"system": {"a": {}}},
        {"systems": {"a": {"command": "a"}}},
        {"systems": {"a": {"command": "a", "install_args": "install -y"}}},
        {"languages": EXTRA_ECOSYSTEM_CONFIG["languages"]},
    ],
)
def test_rejects_invalid_config(description):
    with pytest.raises(ValueError):
        Ecosystems.from_json(json.dumps(description))
