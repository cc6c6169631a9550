import pytest

from stackmine.cli import main
from stackmine.sources.rule_files import read_rules_json
from stackmine.sources.tables import Tables
from tests import small_ecosystem
from tests.compare import assert_same_rows
from tests.odd_rows import utc_day
from tests.stops import get_file_mtimes
from tests.tables import write_tables


def test_show_prints_dockerfile_for_project_folder(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    (tmp_path / "src/app").mkdir(parents=True)
    (tmp_path / "src/app/__main__.py").write_text(
        "import psycopg2\nprint 'written for Python 2'"
    )
    tables_dir = write_tables(tmp_path / "tables", small_ecosystem.ROWS)
    options = [
        "--tables",
        tables_dir,
        "--only",
        "deps",
        "--image",
        "python:2.7.18",
        "--cmd",
        "python",
        "-m",
        "app",
    ]
    main(["show", str(tmp_path / "src/app"), "--recover-imports", *options])
    assert capsys.readouterr().out.splitlines() == [
        "FROM python:2.7.18",
        "COPY src/app /app",
        'RUN ["pip","install","psycopg2"]',
        'CMD ["python","-m","app"]',
    ]


def test_each_job_reads_upstream_job_output(spark, tmp_path):
    url = "https://files.example/a/b/main/Dockerfile"
    content = b"RUN sudo apt-get install gcc && pip install lxml"
    rows = {
        "manifest_rows": [
            (1, "Dockerfile", "a/b", "refs/heads/main", "Dockerfile", utc_day(0))
        ],
        "fetch_log": [(1, url, utc_day(0), 200, content)],
    }
    path_args = [
        "--tables",
        write_tables(tmp_path / "tables", rows),
        "--output",
        str(tmp_path),
    ]
    main(["crawl", *path_args, "--base-url", "https://files.example/"])
    main(["extract", *path_args, "--files", f"{tmp_path}/files", "--lenient"])
    for job in ("mine", "build-graph"):
        main([job, *path_args, "--baskets", f"{tmp_path}/samples", "--min-count", "1"])
    rules = read_rules_json(spark, f"{tmp_path}/rules_json").select(
        "antecedent", "consequent"
    )
    assert_same_rows(rules, [(["apt_gcc"], ["pip_lxml"]), (["pip_lxml"], ["apt_gcc"])])
    assert Tables(spark, f"{tmp_path}/graph").read("associations").count() == 2


def test_extract_folders_writes_baskets_for_id_range(spark, tmp_path):
    files = {
        "1/Dockerfile": "RUN apt-get install gcc",
        "4/requirements.txt": "six",
        "5/requirements.txt": "no",
    }
    for name, text in files.items():
        (tmp_path / "corpus" / name).parent.mkdir(parents=True)
        (tmp_path / "corpus" / name).write_text(text)
    main(
        [
            "extract-folders",
            "--tables",
            f"{tmp_path}/corpus",
            "--ids",
            "0:4",
            "--output",
            str(tmp_path),
        ]
    )
    lines = [
        line
        for part in tmp_path.glob("*_samples/part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(lines) == ["1 apt_gcc", "4 pip_six"]


def test_infer_reads_stored_graph_and_stale_outputs_are_rejected(spark, tmp_path):
    rows = small_ecosystem.with_projects(["import yaml, psycopg2"])
    baskets = {
        "install_baskets": [
            (n, ["pip_psycopg2", "apt_gcc"], utc_day(0)) for n in range(5)
        ]
    }
    store_args = [
        "--tables",
        write_tables(tmp_path / "export", rows | baskets),
        "--output",
        f"{tmp_path}/store",
    ]
    request_rows = {
        name: rows[name] for name in ("projects", "source_files", "registry_log")
    }
    infer_args = [
        "infer",
        "--tables",
        write_tables(tmp_path / "requests", request_rows),
        "--graph",
        f"{tmp_path}/store",
    ]

    for job, expected in {
        "build-graph": "gcc psycopg2",
        "load-graph": "gcc libpq-dev psycopg2 six PyYAML",
    }.items():
        main([job, *store_args])
        mtimes_before = get_file_mtimes(tmp_path / "store")
        main([*infer_args, "--output", f"{tmp_path}/after-{job}"])
        plan = spark.read.parquet(f"{tmp_path}/after-{job}/plans").first()
        assert [package.install_name for package in plan.packages] == expected.split()
        assert get_file_mtimes(tmp_path / "store") == mtimes_before

    only_strong_args = [
        *infer_args,
        "--output",
        f"{tmp_path}/after-load-graph",
        "--only-strong",
    ]
    for changed_args in (
        ["build-graph", *store_args, "--min-confidence", "0.99"],
        only_strong_args,
    ):
        with pytest.raises(SystemExit, match="other options"):
            main(changed_args)


def test_streaming_and_batch_registry_snapshots_match(spark, tmp_path):
    path_args = [
        "--tables",
        write_tables(tmp_path / "tables", small_ecosystem.ROWS),
        "--output",
        str(tmp_path),
    ]
    main(["stream", "registry", *path_args])
    main(["query", "registry_snapshot", *path_args])
    batch_df = spark.read.parquet(f"{tmp_path}/registry_snapshot")
    assert batch_df.count() == len(small_ecosystem.ROWS["registry_log"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/snapshot").select(batch_df.columns), batch_df
    )


@pytest.mark.parametrize(
    "arguments",
    [["show", "--image", "python"], ["show", "no/such/path"], ["show"], ["infer"]],
)
def test_invalid_arguments_exit_with_error(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, "--tables", "unused"])
    assert exc_info.value.code
