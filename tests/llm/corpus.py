"""Small synthetic corpora and shared helpers for the tests."""

import random
from pathlib import Path

import duckdb

from tests.support import assert_rows_match, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "label",
    "key",
    "kept",
    "spans",
    "n_words",
    "rank",
    "block",
    "draw",
    "row_key",
    "a.b",
)

_SYLLABLES = ["ka", "lo", "mi", "ré", "su", "ten", "vor", "ül", "an", "pe", "dri", "os"]
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]


def words(seed, n):
    """Generate ``n`` random words, mixing rare words with a few stop words."""
    rng = random.Random(seed)
    return [
        rng.choice(["the", "of", "and", "in"] if rng.random() < 0.3 else _VOCABULARY)
        for _ in range(n)
    ]


def make_text(seed, n):
    return " ".join(words(seed, n))


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, result = random.Random(seed), text.split()
    for edit_index in range(n_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.choice([0, 1, 1])] = rng.choice(
            [[f"x{seed}y{edit_index}"], [f"x{seed}y{edit_index}"], []]
        )
    return " ".join(result)


EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "two words"]
EDGE_CASE_TEXTS += [
    "a\x00b \u00a0 c\u2003d",
    "😀 " * 40,
    "line\n\nline\n \nline\r\nline",
]


def documents(spark, texts, sources=None):
    """Build a DataFrame with the ``documents`` schema from a list of texts or ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    sources = sources or ["web"] * len(pairs)
    rows = [
        (i, text, "en", source, text and len(text) or 0)
        for (i, text), source in zip(pairs, sources)
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_data_dir(path, **tables):
    for name, df in tables.items():
        df.write.parquet(str(Path(path) / f"{name}.parquet"))
    return str(path)


def assert_matches_sql(actual, data_dir, sql):
    """Assert that ``actual`` matches the result of running ``sql`` in DuckDB on the documents and labels in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in (
            Path(data_dir) / f"{name}.parquet" for name in ("documents", "labels")
        ):
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_match(actual, expected.fetchall())


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
