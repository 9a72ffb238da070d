"""Tests for the corpus pipeline. The documents, benchmark item and credential are all synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from skyclass.sources.workspace import materialize
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    write_data_dir,
    make_text,
    with_conflicting_columns,
)
from tests.support import table

BENCHMARK_ITEM = make_text(999, 30)
SECRET_TOKEN = "9f3c07d1b8e4a26c5d70f19e83b42a6d"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    clean = [make_text(i, 150) for i in range(40)]
    low_quality = [make_text(100 + i, 90).replace(" ", " | ") for i in range(10)]
    special_cases = [
        clean[0],
        apply_random_edits(clean[1], 0, 2),
        f"{make_text(200, 80)} {BENCHMARK_ITEM}",
        f"{make_text(201, 80)} token={SECRET_TOKEN}",
    ]
    texts = [
        *clean,
        *low_quality,
        *special_cases,
        *EDGE_CASE_TEXTS,
        (2, clean[2]),
        (None, make_text(202, 70)),
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("corpus"),
        documents=with_conflicting_columns(
            documents(
                spark, texts, [["a", "b", None][i % 3] for i in range(len(texts))]
            )
        ),
        labels=table(spark, LABELS_SCHEMA, [(i, int(i < 40)) for i in range(20, 47)]),
        benchmark=table(spark, BENCHMARK_SCHEMA, [(0, BENCHMARK_ITEM)]),
    )


def test_each_stage_produces_expected_output(spark, data_dir):
    input_docs = docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = materialize(apply(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    clean_ids = [*range(40), None]
    assert ids_by_stage == [
        Counter([*clean_ids, 2, 50, 51, 52, 53]),
        Counter([*clean_ids, 52, 53]),
        *[Counter([*clean_ids, 53])] * 2,
    ]
    masked_row = docs.filter("doc_id = 53").first()
    assert masked_row.text.endswith("token=[SECRET]") and masked_row.n_chars == len(
        masked_row.text
    )

    blocks = corpus_pipeline.run(spark, data_dir).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= set(
        ids_by_stage[-1]
    )
    assert not any(
        SECRET_TOKEN in block.text or BENCHMARK_ITEM in block.text for block in blocks
    )
    n_words = sum(len(row.text.split()) for row in docs.collect())
    assert sum(block.n_tokens for block in blocks) == pytest.approx(
        1.5 * n_words, abs=2
    )


@pytest.mark.parametrize(
    "name, apply", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, data_dir, name, apply):
    long_text = f"{make_text(300, 60_000)} {BENCHMARK_ITEM} token={SECRET_TOKEN}"
    duplicate_text = make_text(301, 100)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                (100, long_text),
                *[(101, duplicate_text)] * 2,
                (None, duplicate_text),
            ],
        )
    )
    result = apply(spark, docs, data_dir)
    edge_case_ids = list(range(len(EDGE_CASE_TEXTS)))
    rows = result.collect()
    if name == "mixing":
        n_words = sum(len((row.text or "").encode().split()) for row in docs.collect())
        assert sum(row.n_tokens for row in rows) == pytest.approx(
            1.5 * n_words, abs=0.5
        )
        assert {doc_id for row in rows for doc_id in row.doc_ids} == {
            *edge_case_ids[3:],
            100,
            101,
            None,
        }
        return
    expected_ids = {
        "quality_rules": [100, 101, 101, None],
        "near_duplicates": [0, *edge_case_ids[3:], 100, 101, None],
        "decontamination": [*edge_case_ids, 101, 101, None],
        "secrets": [*edge_case_ids, 100, 101, 101, None],
    }
    assert result.columns == docs.columns
    assert Counter(row.doc_id for row in rows) == Counter(expected_ids[name])
    assert all(
        row.text == EDGE_CASE_TEXTS[row.doc_id]
        for row in rows
        if row.doc_id in edge_case_ids
    )
    assert name != "secrets" or not any(
        SECRET_TOKEN in (row.text or "") for row in rows
    )


def test_each_stage_handles_empty_input(spark, data_dir):
    docs = documents(spark, [])
    for _, apply in corpus_pipeline.STAGES:
        docs = materialize(apply(spark, docs, data_dir))
        assert docs.count() == 0
