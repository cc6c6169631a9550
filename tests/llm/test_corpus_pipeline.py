import re
from itertools import compress

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stackmine.llm import queries
from stackmine.llm.text_statistics import compute_text_statistics
from stackmine.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    sample_dir,
    read_sample_rows,
    with_conflicting_columns,
)


def _write_corpus(corpus_dir, docs):
    schema = pq.read_schema(f"{sample_dir()}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(docs, schema), corpus_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir()}/labels.parquet"), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    docs = [
        doc | {"source": "dominant"} if doc["doc_id"] % 2 else doc
        for doc in read_sample_rows("documents")
    ]
    high_quality_ids = {
        label["doc_id"] for label in read_sample_rows("labels") if label["quality"]
    }
    original = max(
        (doc for doc in docs if doc["doc_id"] in high_quality_ids),
        key=lambda doc: len(doc["text"]),
    )
    texts = [
        "BUY!! NOW!! " * 99,
        original["text"].replace(" ", "  ", 5),
        original["text"].encode().lower().decode(),
    ]
    injected_docs = [
        original | {"doc_id": 5000 + stage, "text": text}
        for stage, text in enumerate(texts)
    ]
    corpus_dir = _write_corpus(tmp_path, docs + injected_docs)

    stage_dfs = [queries.read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    sources = [dict(df.select("doc_id", "source").collect()) for df in stage_dfs]
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(sources, sources[1:])
    ]

    assert all(5000 + stage in dropped_ids[stage] for stage in range(3))
    assert len(dropped_ids[0] & high_quality_ids) <= 0.01 * len(high_quality_ids)
    assert (
        sum(sources[0][doc_id] == "dominant" for doc_id in dropped_ids[3])
        > 0.9 * len(dropped_ids[3])
        > 0
    )
    assert (
        not dropped_ids[4]
        and stage_dfs[-1]
        .where("NOT round_trips OR n_tokens * 4 != length(token_ids)")
        .isEmpty()
    )


def _deduplicate_by_key(rows, key_fn):
    """Keep the row with the smallest ID for each key, ordering null IDs last."""
    rows_by_id_desc = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    return {key_fn(row[1] or ""): row for row in rows_by_id_desc}.values()


def _expected_retained_rows(spark, stage_name, rows):
    """Return the rows a stage should retain. Edge-case text fingerprints are either identical or far apart."""
    if stage_name == "quality_filter":
        statistics = compute_text_statistics([(row[1] or "").encode() for row in rows])
        return list(
            compress(
                rows,
                queries.quality_model(spark, sample_dir()).probabilities(statistics)
                >= 0.7,
            )
        )
    if stage_name == "exact_dedup":
        return _deduplicate_by_key(rows, lambda text: re.sub(r"[ \t-\r]+", " ", text))
    if stage_name == "simhash_near_dedup":
        return _deduplicate_by_key(
            rows, lambda text: tuple(text.encode().lower().split())
        )
    return rows


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    """Each row except the duplicate has a unique source, so the mixture stage has nothing to downsample."""
    high_quality_id = next(
        label["doc_id"] for label in read_sample_rows("labels") if label["quality"]
    )
    texts = [
        *EDGE_CASE_DOCS,
        (None, read_sample_rows("documents")[high_quality_id]["text"]),
        (51, "BUY!! NOW!! " * 99),
    ]
    rows = [
        (*row, None, str(texts.index(row)) if row[1] is not None else None, None)
        for row in texts
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            rows, queries.read_table(spark, sample_dir(), "documents").schema
        )
    )
    result_df = materialize(stage(spark, docs_df, sample_dir()))
    expected = list(_expected_retained_rows(spark, name, rows))
    assert expected and (len(expected) < len(rows)) == name.endswith(
        ("filter", "dedup")
    )
    if stage is corpus_pipeline.tokenize:
        replaced_columns = "text", "token_ids", "n_tokens", "round_trips"
        assert_same_rows(
            result_df.where("round_trips").drop(*replaced_columns),
            docs_df.drop(*replaced_columns),
        )
    else:
        assert result_df.columns == docs_df.columns
        assert_same_rows(
            result_df,
            [(*row, *["mine"] * (len(docs_df.columns) - len(row))) for row in expected],
        )


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path / "run")
    expected_df = corpus_pipeline.run(spark, sample_dir())
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.build_corpus(spark, sample_dir(), output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main(["--tables", sample_dir(), "--output", output_dir])
    assert_same_rows(spark.read.parquet(f"{output_dir}/bpe_encoding"), expected_df)
    assert capsys.readouterr().out.split()[-2:] == [
        "bpe_encoding",
        f"{expected_df.count():,}",
    ]
    with pytest.raises(FileExistsError):
        corpus_pipeline.build_corpus(spark, _write_corpus(tmp_path, []), output_dir)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write_corpus(tmp_path, [])).collect() == []
