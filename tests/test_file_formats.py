import csv
import io
import json
import random

import pytest

from stackmine.operators.graph import PackageGraph
from stackmine.sources import (
    basket_files,
    corpus,
    csv_records,
    graph_files,
    manifests,
    metadata_files,
    plain_files,
    rule_files,
)
from stackmine.sources.tables import Tables
from tests import brute_force
from tests.brute_force.data import InputTables
from tests.compare import assert_same_rows, collect_rows
from tests.odd_rows import LINE_SEPARATOR, utc_day
from tests.plans import partition_sizes, count_shuffled_rows
from tests.tables import create_input_df, write_tables


def _write(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def _read_output_lines(folder):
    return [
        line
        for part in folder.glob("part-*")
        for line in part.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def test_reads_external_manifest_columns_by_position(spark, tmp_path):
    path = _write(
        tmp_path, {"manifest.csv": b'repo,ref,path\r\na/b,main,"x,""y"""\r\nshort\r\n'}
    )
    manifest_df = manifests.read_manifest(spark, path, "Dockerfile")
    assert manifest_df.select("entry_id").distinct().count() == 3
    expected = [
        ("repo", "ref", "path"),
        ("a/b", "main", 'x,"y"'),
        ("short", None, None),
    ]
    assert_same_rows(manifest_df.select(*manifests.MANIFEST_COLUMNS), expected)


def _generate_manifest_csv(fragments, line_end):
    """Return random CSV bytes, including some malformed rows, and the records that ``csv.reader`` parses from them."""
    rng, buffer = random.Random(1), io.StringIO()
    for row_index in range(600):
        fields = [
            "".join(rng.choices(fragments, k=rng.choice([0, 2, 5, 5])))
            for _ in range(2)
        ]
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow([row_index, *fields])
        buffer.seek(buffer.tell() - 2)
        buffer.write(line_end)
        if row_index == 300:
            buffer.write(
                f'"{fragments[-1] * 3000}",5" disk,x{line_end}{line_end}a,b,c,"d"{line_end}'
            )
    buffer.write("last,")
    records = filter(None, csv.reader(io.StringIO(buffer.getvalue(), newline="")))
    return buffer.getvalue().encode(), [
        tuple(field or None for field in [*row, "", ""][:3]) for row in records
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_manifest_without_embedded_line_feeds_is_split_without_shuffle(
    spark, settings, tmp_path, line_end
):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    content, expected = _generate_manifest_csv(
        ["a", ",", '"', " ", "\\", "\r", "\0", "\uffff", "é"], line_end
    )
    manifest_df = manifests.read_manifest(
        spark, _write(tmp_path, {"m.csv": content}), "Dockerfile"
    )
    assert [row[1:4] for row in sorted(collect_rows(manifest_df))] == expected
    assert count_shuffled_rows(manifest_df) == 0 and manifest_df.inputFiles() == [
        (tmp_path / "m.csv").as_uri()
    ]
    assert line_end == "\r" or max(partition_sizes(manifest_df)) < 100


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_manifest_preserves_multiline_fields_across_partition_boundaries(
    spark, settings, tmp_path, monkeypatch, line_end
):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    line_dfs = []
    original_joined_lines = csv_records._joined_lines
    monkeypatch.setattr(
        csv_records,
        "_joined_lines",
        lambda lines, names: line_dfs.append(lines)
        or original_joined_lines(lines, names),
    )
    content, expected = _generate_manifest_csv(
        ["a", ",", '"', "\r", "\r\n", "\n\n", "é", "\n"], line_end
    )
    manifest_df = manifests.read_manifest(
        spark, _write(tmp_path, {"m.csv": content, "n.csv": content}), "Dockerfile"
    )
    assert_same_rows(manifest_df.select(*manifests.MANIFEST_COLUMNS), expected * 2)
    assert manifest_df.select("entry_id").distinct().count() == 2 * len(expected)
    assert len(partition_sizes(line_dfs[0])) > 20


def test_read_corpus_allows_id_gaps_and_ignores_unrelated_files(spark, tmp_path):
    # The invalid UTF-8 is synthetic test data.
    files = {
        "3/Dockerfile": b"a\r\n",
        "3/notes.txt": b"no",
        "70/requirements.txt": b"\xff",
        "71/Dockerfile": b"",
        "backup/Dockerfile": b"no",
        "_draft/5/Dockerfile": b"no",
    }
    corpus_df = corpus.read_corpus(spark, _write(tmp_path, files))
    assert_same_rows(
        corpus_df, [(3, "Dockerfile", "a\r\n", 3), (70, "Requirements", None, 1)]
    )
    assert not any(str(tmp_path) in path for path in corpus_df.inputFiles())


def test_write_corpus_organizes_files_by_type_and_id(spark, tmp_path):
    root = tmp_path / "odd name é"
    rows = [
        (-1, "Dockerfile", "a"),
        (2, "Requirements", "é"),
        (3, "Dockerfile", None),
        (4, "../Other", "b"),
    ]
    corpus.write_corpus(
        spark.createDataFrame(rows, ["file_id", "ftype", "file_text"]), str(root)
    )
    written = {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.glob("[!_]*/**/*")
        if path.is_file()
    }
    assert written == {
        "Dockerfile/-1/Dockerfile": b"a",
        "Requirements/2/requirements.txt": "é".encode(),
    }


@pytest.mark.parametrize("folder", ["", "Dockerfile/"])
def test_read_corpus_partitions_known_ids_without_listing_files(
    spark, tmp_path, monkeypatch, folder
):
    monkeypatch.delattr(corpus, "list_files")
    files = {f"{folder}{n}/Dockerfile": b"x" for n in range(0, 400, 2)}
    unrelated_files = {f"{folder}3/Dockerfile/a": b"no", f"{folder}5": b"no"}
    root = _write(tmp_path, files | unrelated_files | {"1/requirements.txt": b"yy"})
    expected = [
        (1, "Requirements", "yy", 2),
        *((n, "Dockerfile", "x", 1) for n in range(0, 300, 2)),
    ]
    corpus_df = corpus.read_corpus(spark, root, range(300))
    assert_same_rows(corpus_df, expected)
    assert max(partition_sizes(corpus_df)) < len(expected) / 2
    ids_df = spark.createDataFrame([(1,), (1,), (0,), (7,), (None,)], "id bigint")
    assert_same_rows(corpus.read_corpus(spark, root, ids_df), expected[:2])


def test_written_corpus_is_read_without_listing_unless_relist_is_set(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "corpus"
    rows = [(-1, "Dockerfile", "a"), (1 << 62, "Requirements", "b")]
    corpus.write_corpus(
        spark.createDataFrame(rows, ["file_id", "ftype", "file_text"]), str(root)
    )
    _write(root, {"Dockerfile/9/Dockerfile": b"c"})
    assert_same_rows(
        corpus.read_corpus(spark, str(root), relist=True).drop("n_bytes"),
        [*rows, (9, "Dockerfile", "c")],
    )
    monkeypatch.delattr(corpus, "list_files")
    assert_same_rows(corpus.read_corpus(spark, str(root)).drop("n_bytes"), rows)


def test_reads_projects_from_file_and_folder_paths(spark, tmp_path):
    # The invalid UTF-8 is synthetic test data.
    files = {
        "my app/__init__.py": b"",
        "my app/bad.py": b"\xff",
        "my app/a.txt": b"",
        "my app/sub/b.py": b"",
    }
    root = _write(tmp_path / "root", files | {"run": b"x", "../outside.py": b""})
    project_paths = enumerate(["my app/", "run", "gone", "../outside.py"])
    paths_df = spark.createDataFrame(project_paths, ["project_id", "project_path"])
    expected = [
        (0, "my app/__init__.py", ""),
        (0, "my app/bad.py", None),
        (1, "run", "x"),
    ]
    assert_same_rows(plain_files.read_source_files(paths_df, root), expected)


def test_baskets_round_trip_as_standard_csv(spark, tmp_path):
    tokens = [
        "a,b",
        '"',
        '""x',
        "back\\",
        " spaced ",
        *(f"t{n}" for n in range(30_000)),
    ]
    path = str(tmp_path / "csv")
    basket_files.write_baskets(
        create_input_df(spark, "install_baskets", [(7, tokens, utc_day(0))]),
        path,
        basket_files.CSV_FORMAT,
    )
    assert list(csv.reader(_read_output_lines(tmp_path / "csv"))) == [["7", *tokens]]
    assert_same_rows(
        basket_files.read_baskets(spark, path, basket_files.CSV_FORMAT).drop(
            "line_text"
        ),
        [(7, tokens)],
    )


def test_unserializable_basket_is_quarantined_or_rejected(spark, tmp_path):
    baskets = create_input_df(
        spark,
        "install_baskets",
        [(1, ["a", "b"], utc_day(0)), (2, ["c d"], utc_day(0))],
    )
    with pytest.raises(
        Exception, match="cannot be written in this format, in basket 2"
    ):
        basket_files.write_baskets(baskets, f"{tmp_path}/lines")
    basket_files.write_baskets(
        baskets, f"{tmp_path}/lines", quarantine=f"{tmp_path}/quarantine"
    )
    assert _read_output_lines(tmp_path / "lines") == ["1 a b"]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), [(2, ["c d"])])


def test_graph_files_round_trip_special_characters_and_floats(spark, tmp_path):
    names = [
        "",
        " a ",
        'a,"b""',
        "a\\",
        "a\nb",
        "a\r\nb",
        "a\r",
        "#a",
        "\0",
        "\N{BYTE ORDER MARK}é",
        "null",
        '""',
    ]
    metric_values = [None, float("nan"), float("inf"), -float("inf"), 1e-300, 0.1 + 0.2]
    rows = {
        "packages": [(n, name, name) for n, name in enumerate(names)],
        "package_versions": [(1, 0, None)],
        "resource_links": [(1, "needs", name) for name in names * 2],
        "associations": [
            (n, 0, n, value, value) for n, value in enumerate(metric_values)
        ],
    }
    tables = Tables(spark, write_tables(tmp_path / "tables", rows))
    graph_files.write_graph_files(
        PackageGraph.load(tables), tables.read("associations"), f"{tmp_path}/csv"
    )
    brute_force.check(
        "graph_export",
        InputTables(tables.folder),
        graph_files.read_graph_files(spark, f"{tmp_path}/csv"),
    )
    assert (
        _read_output_lines(tmp_path / "csv/nodes/label=version")[0]
        == '"node_id","node_name","pkg_system","confidence","lift"'
    )


def test_writes_one_text_line_per_rule(spark, tmp_path):
    rules = spark.createDataFrame(
        [(["a", "b\n"], ["c"], 3, 0.5, 0.75, 1.5)], rule_files.RULE_SCHEMA
    )
    rule_files.write_rules_text(rules, f"{tmp_path}/text")
    assert _read_output_lines(tmp_path / "text") == [
        r'["a","b\n"] --> ["c"] conf:0.7500'
    ]


def test_metadata_round_trips_as_json_lines(spark, tmp_path):
    rows = [(-3, f'{{"a":"{LINE_SEPARATOR}"}}')]
    metadata_files.write_metadata(
        spark.createDataFrame(rows, ["project_id", "metadata_json"]), f"{tmp_path}/json"
    )
    assert list(map(json.loads, _read_output_lines(tmp_path / "json"))) == [
        {"project_id": -3, "metadata": {"a": LINE_SEPARATOR}}
    ]
    assert_same_rows(metadata_files.read_metadata(spark, f"{tmp_path}/json"), rows)
