from itertools import permutations

import pytest
from pyspark.sql.functions import length, lower

from skyclass.llm import queries
from skyclass.llm.filter_audit import (
    DuplicateFilter,
    PackedCounters,
    audit_filters,
    get_default_filters,
)
from skyclass.llm.queries_sql import FILTER_INTERACTIONS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    write_data_dir,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_match, table

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.filter_interactions(spark, sample_dir), sample_dir, FILTER_INTERACTIONS
    )


def test_edge_case_rows_match_reference_sql(spark, tmp_path, table_size):
    unique_words = [f"w{i}" for i in range(200)]
    boundary_cases = [
        unique_words,
        unique_words[:199],
        unique_words[:100] * 2,
        [*unique_words[:100] * 2, "w0"],
        ["A" + "😀" * 49],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "A" + "😀" * 48,
        "a | b",
        make_text(0, 200_000),
    ]
    duplicate_text = make_text(1, 250)
    rows = [
        *texts,
        *[(40, duplicate_text)] * 2,
        *[(41, duplicate_text)] * 2,
        (None, duplicate_text),
        (None, None),
        (-1, "a | b"),
    ]
    docs = documents(
        spark, rows, [[None, "", "web", "Wëb"][i % 4] for i in range(len(rows))]
    )
    docs_with_conflicts = with_conflicting_columns(docs).selectExpr(
        "*", "1 AS part", "2 AS mask", "3 AS flags", "4 AS first"
    )
    labels = [
        (0, 1, 1),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, None),
        (2, None, None),
        (41, 1, 0),
        (None, 1, 1),
        (999, 1, 1),
    ]
    data_dir = write_data_dir(
        tmp_path,
        documents=docs_with_conflicts,
        labels=table(spark, LABELS_SCHEMA, labels),
    )
    audit = queries.filter_interactions(spark, data_dir)
    assert audit.count() == 3 * 600
    assert_matches_sql(audit, data_dir, FILTER_INTERACTIONS)


def test_empty_input_returns_no_rows(spark):
    assert audit_filters(documents(spark, []), get_default_filters()).count() == 0


def test_custom_filters_and_grouping_column(spark):
    docs = documents(spark, ["a", "A", "bb", "BB", None])
    filters = {"s": length("text") < 2, "c": DuplicateFilter(lower("text"))}
    expected = [
        ("sc", 1, 3, 2, 0, 1, 3),
        ("sc", 2, 2, 1, 1, 1, 3),
        ("cs", 1, 3, 2, 0, 1, 3),
        ("cs", 2, 2, 1, 1, 1, 3),
    ]
    assert_rows_match(
        audit_filters(docs, filters, "lang"), [("en", *row) for row in expected]
    )
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(docs, {"short": filters["s"]})


def test_large_counts_do_not_overflow_into_adjacent_fields():
    counters = PackedCounters("ABCDE", ())
    counts = {mask: 2**50 + mask for mask in range(32)}
    failure_counts = {
        "".join(letter for i, letter in enumerate("ABCDE") if mask >> i & 1): n
        for mask, n in counts.items()
    }

    def count_removed(order, letter):
        return sum(
            n
            for failed_filters, n in failure_counts.items()
            if failed_filters and min(failed_filters, key=order.index) == letter
        )

    expected_shapley = {
        letter: sum(count_removed(order, letter) for order in permutations("ABCDE"))
        for letter in "ABCDE"
    }
    rows = list(
        counters.report([("all", [(mask, 0, n) for mask, n in counts.items()])])
    )
    assert len(rows) == 600
    for _, order, step, n_kept, n_removed, *_, shapley in rows:
        assert n_kept == sum(
            n
            for failed_filters, n in failure_counts.items()
            if set(failed_filters).isdisjoint(order[:step])
        )
        assert (n_removed, shapley) == (
            count_removed(order, order[step - 1]),
            expected_shapley[order[step - 1]],
        )
    with pytest.raises(OverflowError):
        list(counters.report([("all", [(1, 0, 2**57)])]))
