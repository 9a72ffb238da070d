"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyclass.llm import bloom, decontamination, queries
from skyclass.llm.decontamination import (
    drop_contaminated_documents,
    find_leaks,
    build_leak_report,
    unsearchable_items,
)
from skyclass.llm.latent import (
    CONTEXT_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    RetrievalConfig,
    fit_latent_space,
    words_to_terms,
)
from skyclass.llm.passages import LeakCriteria, WordHasher
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    write_data_dir,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_helpers import reference_lcs_length
from tests.support import table, collect_tuples


def replace_every_nth_word(text, n):
    return " ".join(
        f"other{i}" if i % n == 1 else word for i, word in enumerate(text.split())
    )


def reference_is_contaminated(item, text):
    """Check a whole document against the leak criteria for an item with no separate answer."""
    if (Counter(item) & Counter(text)).total() < min(13, len(item) / 2):
        return False
    lcs_length = reference_lcs_length(item, text)
    has_answer = reference_lcs_length(item[-5:], text) >= 4
    has_ngram_match = any(
        f" {' '.join(item[i : i + 13])} " in f" {' '.join(text)} "
        for i in range(len(item) - 12)
    )
    return has_ngram_match or lcs_length >= max(
        8, len(item) * (0.5 if has_answer else 0.7)
    )


def test_recall_against_brute_force_search(spark):
    items = [make_text(1_000 + i, 15 + i % 45) for i in range(300)]
    transforms = [
        str,
        str.upper,
        lambda text: replace_every_nth_word(text, 4),
        lambda text: " ".join(text.split()[1:14]),
    ]
    transforms.append(lambda text: apply_random_edits(text, 0, len(text.split()) // 4))
    contaminated_texts = [
        f"{make_text(i, i % 37)} {transforms[i % 5](items[2 * i])}. {make_text(500 + i, 20)}"
        for i in range(120)
    ]
    texts = [*contaminated_texts, *(make_text(2_000 + i, 100) for i in range(60))]
    leaks = find_leaks(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(
            re.findall(r"\w+", text.lower()) for text in texts
        )
        for item_id, item in enumerate(map(str.split, items))
        if reference_is_contaminated(item, text)
    }
    actual = set(collect_tuples(leaks.select("doc_id", "item_id")))
    assert actual <= {(i, 2 * i) for i in range(120)} <= expected
    assert len(actual) >= 0.97 * len(expected)


def test_finds_leaks_outside_the_training_sample(spark):
    items = [make_text(1_000 + i, 30) for i in range(40)]
    texts = [
        f"{make_text(i, 20)} {replace_every_nth_word(item, 4)} {make_text(500 + i, 10)}"
        for i, item in enumerate(items)
    ]
    benchmark = table(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    leaks = find_leaks(
        documents(spark, texts), benchmark, retrieval=RetrievalConfig(fit_passages=3)
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(map(str.split, texts))
        for item_id, item in enumerate(map(str.split, items))
        if reference_is_contaminated(item, text)
    }
    assert (
        len(expected & set(collect_tuples(leaks.select("doc_id", "item_id"))))
        >= 0.97 * len(expected)
        > 38
    )


def test_corpus_scan_count_is_independent_of_benchmark_size(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BITS", 2**16)
    items = [(i, make_text(1_000 + i, 30)) for i in range(10_000)]
    texts = [
        f"{make_text(i, 50)} {' '.join(items[i][1].split()[9:22])} {make_text(500 + i, 50)}"
        for i in range(40)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs, scan_counts = documents(spark, texts), []
    for n_items in (40, 10_000):
        leaks = find_leaks(
            docs.mapInArrow(count_rows, docs.schema),
            table(spark, BENCHMARK_SCHEMA, items[:n_items]),
        )
        assert sorted(collect_tuples(leaks.select("doc_id", "item_id"))) == [
            (i, i) for i in range(40)
        ]
        scan_counts.append(rows_read.value / len(texts) - sum(scan_counts))
    assert scan_counts == [4, 4]


def test_finds_short_and_cjk_items(spark, tmp_path):
    question = "Which river flows through old Verlund?"
    answer = make_text(0, 19)
    chinese = "一个农场有十二只羊和七只鸡，请问它们一共有多少条腿？"
    items = [
        (1, question, answer),
        (2, chinese, None),
        (3, "Who painted the blue harbour?", None),
    ]
    items += [(4, "Capital of Verlund?", "Osterby"), (5, None, make_text(1, 10))]
    contaminated = [
        f"{question}\nAnswer: {answer}",
        f"例题如下{chinese}解答见后",
        "WHO painted the ｂｌｕｅ harbour",
    ]
    contaminated += ["capital of Verlund? That would be Osterby", make_text(1, 10)]
    clean = [
        question,
        "一个农场有很多动物，它们每天都在草地上吃草。",
        "Who painted the old blue harbour?",
        "Capital of Verlund?",
    ]
    docs = documents(
        spark,
        [
            f"{make_text(i, 40)} {text} {make_text(i + 20, 40)}"
            for i, text in enumerate(contaminated + clean, 2)
        ],
    )
    data_dir = write_data_dir(
        tmp_path,
        documents=docs,
        benchmark=table(spark, f"{BENCHMARK_SCHEMA}, answer string", items),
    )
    rows = collect_by_doc_id(queries.benchmark_leaks(spark, data_dir))
    assert [rows[i].item_ids for i in range(9)] == [
        [1],
        [2],
        [3],
        [4],
        [5],
        [],
        [],
        [],
        [],
    ]


def test_finds_items_of_common_or_repeated_words_without_skew(spark, monkeypatch):
    row_counts = []
    original_lookup = decontamination.lookup

    def spy_lookup(df, *args):
        row_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(decontamination, "lookup", spy_lookup)
    stop_words = "the of and in of of the in and the the in and of"
    texts = [
        f"{make_text(0, 30)} {stop_words}",
        f"{make_text(1, 30)} {'echo ' * 5_000}",
        *(make_text(i, 2_000) for i in range(2, 30)),
    ]
    leaks = find_leaks(
        documents(spark, texts),
        table(spark, BENCHMARK_SCHEMA, [(0, stop_words), (1, "echo " * 40)]),
    )
    assert sorted(collect_tuples(leaks.select("doc_id", "item_id"))) == [(0, 0), (1, 1)]
    assert max(row_counts) < 10


def test_word_hashes_are_independent_of_position():
    hasher = WordHasher.build()
    texts = ["Über-all, ab ba 12", "", "…", "ab中文ba über"]
    expected = [
        ["über", "all", "ab", "ba", "12"],
        [],
        [],
        ["ab", "中", "文", "ba", "über"],
    ]
    hashes, offsets = hasher.joined(texts)
    assert hashes.tolist() == [
        hasher.words(word).item() for text in expected for word in text
    ]
    assert offsets.tolist() == [0, 5, 5, 5, 10] and len(set(hashes)) == 7


@pytest.mark.parametrize(
    "criteria",
    [LeakCriteria(), LeakCriteria(overlap=0.3, verbatim_words=4), LeakCriteria(2, 2)],
)
def test_word_overlap_prefilter_keeps_all_leaks_and_prunes_most_non_leaks(criteria):
    rng, cases = np.random.default_rng(0), []
    for _ in range(2_000):
        item, prefix, suffix = (
            rng.integers(1, 400, rng.integers(min_length, 40), np.uint32) << 23
            for min_length in (2, 0, 0)
        )
        fragment = (
            item[rng.integers(len(item)) :]
            if rng.random() < 0.5
            else item[rng.random(len(item)) < rng.random()]
        )
        excerpt = np.concatenate([prefix, fragment, suffix])[
            : rng.choice([0, 200], p=[0.1, 0.9])
        ]
        cases.append((item, rng.integers(1, len(item) + 1), excerpt))
    items, excerpts = (
        pa.array([case[field].tobytes() for case in cases])[7:] for field in (0, 2)
    )
    is_candidate = criteria.plausible(
        items, np.array([case[1] for case in cases[7:]]), excerpts
    )
    is_leak = np.array([criteria.check(*case) is not None for case in cases[7:]])
    assert (
        is_leak.sum() > 100
        and is_candidate[is_leak].all()
        and is_candidate[~is_leak].mean() < 0.5
    )


def test_cosine_similarity_of_repeated_contexts_matches_reference():
    rng, n_terms = np.random.default_rng(0), 50
    idf = np.append(0, rng.uniform(1, 9, n_terms - 1)).astype(np.float32)
    term_vectors = rng.integers(-127, 128, (n_terms, 64), np.int8)
    space = LatentSpace(
        idf, idf, np.arange(n_terms), term_vectors, np.ones((1, 64), np.int8)
    )
    contexts = rng.integers(1, n_terms, (6, CONTEXT_WORDS), np.uint32) << 12
    contexts[0, :5] = 0
    query_contexts, candidate_contexts = contexts[rng.integers(6, size=(2, 60))]

    def cosine(*passages):
        a, b = (
            idf[words_to_terms(words)] @ term_vectors[words_to_terms(words)]
            for words in passages
        )
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    windows = [slice(start, start + PASSAGE_WORDS) for start in range(PASSAGE_WORDS)]
    expected = [
        max(cosine(a[window], (b * (a > 0))[window]) for window in windows)
        for a, b in zip(query_contexts, candidate_contexts)
    ]
    assert space.cosines(query_contexts, candidate_contexts) == pytest.approx(
        expected, abs=1e-5
    )
    assert space.cosines(query_contexts, query_contexts).tolist() == [1] * 60


def test_words_from_the_same_topic_have_similar_vectors(spark):
    rng = np.random.default_rng(0)
    hasher = WordHasher.build()
    texts = [
        (i, " ".join(f"t{i % 64}w{word}" for word in rng.permutation(3)[:2]))
        for i in range(1_500)
    ]
    texts = table(spark, "key bigint, text string", texts)
    space = fit_latent_space(texts, texts.limit(0), hasher, RetrievalConfig(rank=64))
    first, second = (
        space.vectors(hasher.words(" ".join(f"t{t}w{word}" for t in range(64)))) / 127
        for word in (0, 1)
    )
    assert (
        np.vecdot(first, second).mean()
        > 0.25
        > 0.05
        > abs(np.vecdot(first, second[::-1]).mean())
    )


def test_loose_paraphrase_is_flagged_only_with_its_answer(spark):
    question = make_text(0, 40)
    answer = "forty two thousand"
    long_item = make_text(1, 900)
    paraphrase = " ".join(
        f"other{i}" if i % 5 in (1, 3) else word
        for i, word in enumerate(question.split())
    )
    texts = [
        f"{paraphrase} It is: Forty-two thousand!",
        paraphrase,
        answer,
        " ".join(sorted(question.split())),
    ]
    texts.append(f"{make_text(2, 50)} {' '.join(words(1, 900)[500:530])}")
    docs = documents(spark, texts)
    benchmark = table(
        spark,
        f"{BENCHMARK_SCHEMA}, answer string",
        [(7, question, answer), (8, long_item, None)],
    )
    rows = collect_by_doc_id(build_leak_report(docs, find_leaks(docs, benchmark)))
    assert [rows[i].item_ids for i in range(5)] == [[7], [], [], [], [8]]
    assert [rows[i].contaminated for i in range(5)] == [True, False, False, False, True]


def test_handles_edge_case_rows(spark, table_size):
    item = make_text(0, 30)
    clean_text = make_text(1, 30)
    clean_rows = [(21, clean_text), (None, clean_text)]
    rows = [
        *EDGE_CASE_TEXTS,
        (20, f"{make_text(2, 150_000)} {item}"),
        (21, item),
        (21, item),
        (None, item),
        *clean_rows,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "two words")],
    )
    leaks = find_leaks(docs, benchmark)
    clean_docs = drop_contaminated_documents(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert Counter(collect_tuples(clean_docs.select("doc_id", "text"))) == Counter(
        [*enumerate(EDGE_CASE_TEXTS), *clean_rows]
    )
    assert Counter(
        row.contaminated for row in build_leak_report(docs, leaks).collect()
    ) == {True: 4, False: len(rows) - 4}
    assert sorted(collect_tuples(unsearchable_items(benchmark))) == [
        (2, 0),
        (3, 0),
        (4, 2),
    ]


def test_empty_inputs_return_no_rows(spark):
    docs = documents(spark, [make_text(0, 30)])
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, make_text(0, 30))])
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert (
        build_leak_report(docs.limit(0), find_leaks(docs.limit(0), benchmark)).count()
        == 0
    )
