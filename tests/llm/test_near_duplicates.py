from collections import Counter
from itertools import combinations

import numpy as np

from skyclass.llm import near_duplicates, queries
from skyclass.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from skyclass.llm.order_minhash import OrderMinHash
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    write_data_dir,
    make_text,
    with_conflicting_columns,
)
from tests.llm.test_helpers import reference_lcs_length
from tests.support import collect_tuples


def reference_clusters(texts):
    """Cluster by brute force, merging pairs whose mutual shingle coverage and word alignment identity are at least 0.8."""
    tokens = [text.lower().split() for text in texts]
    shingles = [[tuple(w[i : i + 5]) for i in range(len(w) - 4)] for w in tokens]
    shingle_sets, cluster_ids = list(map(set, shingles)), list(range(len(texts)))

    def is_covered(doc_id, other_id):
        covered = {
            i + offset
            for i, shingle in enumerate(shingles[doc_id])
            if shingle in shingle_sets[other_id]
            for offset in range(5)
        }
        return 5 * len(covered) >= 4 * len(tokens[doc_id])

    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and is_covered(a, b) and is_covered(b, a):
            if 9 * reference_lcs_length(tokens[a], tokens[b]) >= 4 * (
                len(tokens[a]) + len(tokens[b])
            ):
                min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return dict(enumerate(cluster_ids))


def test_clusters_match_brute_force(spark, table_size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 1_000)
    base = make_text(0, 150)
    boilerplate = make_text(1, 120)
    chain = [make_text(2, 200)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], step, 9))
    texts = [
        *(apply_random_edits(base, seed, seed % 7 * 4) for seed in range(70)),
        *(f"{boilerplate} {make_text(100 + seed, 5 + 2 * seed)}" for seed in range(45)),
        *chain[::-1],
        *(
            apply_random_edits(
                make_text(200 + seed // 2, 100), seed, seed % 2 * (1 + seed % 5)
            )
            for seed in range(40)
        ),
        *[
            base.upper(),
            base.replace(" ", "\n "),
            base,
            "a " * 300,
            "a " * 270,
            "a " * 100,
        ],
    ]
    expected = reference_clusters(texts)
    assert (
        dict(collect_tuples(cluster_near_duplicates(documents(spark, texts))))
        == expected
    )
    assert len(set(expected.values())) in range(40, 120)


def test_similarity_is_sensitive_to_word_order():
    minhash = OrderMinHash()
    first = make_text(0, 200)
    second = make_text(1, 200)
    texts = [
        f"{first} {second}",
        f"{second} {first}",
        apply_random_edits(f"{first} {second}", 0, 2),
    ]
    original, swapped, edited = (
        keys for *_, keys in minhash.sketch_rows(enumerate(texts))
    )
    assert np.mean(original == swapped) < 0.4 < np.mean(original == edited)
    assert not minhash.similar(minhash.words(texts[0]), minhash.words(texts[1]))


def test_sketch_has_high_recall_near_the_threshold():
    minhash = OrderMinHash()
    pairs = [
        (
            make_text(seed, 100),
            apply_random_edits(make_text(seed, 100), seed, 5 + seed % 9),
        )
        for seed in range(500)
    ]
    similar_pairs = [
        pair for pair in pairs if minhash.similar(*map(minhash.words, pair))
    ]
    assert (
        similar_pairs
        == [pair for pair in pairs if reference_clusters(pair)[1] == 0]
        != pairs
    )
    assert (
        np.mean(
            [
                np.equal(*(row[-1] for row in minhash.sketch_rows(enumerate(p)))).any()
                for p in similar_pairs
            ]
        )
        > 0.95
    )


def test_detects_copies_with_five_percent_of_words_edited(spark, tmp_path):
    originals = [make_text(seed, 100 + 20 * seed) for seed in range(60)]
    copies = [
        apply_random_edits(text, seed, 5 + seed) for seed, text in enumerate(originals)
    ]
    result = queries.near_duplicates(
        spark,
        write_data_dir(tmp_path, documents=documents(spark, [*originals, *copies])),
    )
    assert sorted(collect_tuples(result)) == [(i, i % 60, i >= 60) for i in range(120)]


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_link = near_duplicates._link
    template = make_text(0, 80)

    def spy_link(df, *args):
        row_counts.append(df.count())
        return original_link(df, *args)

    monkeypatch.setattr(near_duplicates, "_link", spy_link)
    texts = [
        " ".join([template, *(f"own{i}x{j}" for j in range(i % 100))])
        for i in range(3_000)
    ]
    cluster_ids = dict(collect_tuples(cluster_near_duplicates(documents(spark, texts))))
    assert cluster_ids == {i: 0 if i % 100 <= 20 else i for i in range(len(texts))}
    assert sum(row_counts) < len(texts)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_handles_edge_case_rows(spark):
    long_text = make_text(0, 40_000)
    text = make_text(1, 80)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two  words"),
        (6, "two"),
        (-7, long_text),
    ]
    rows += [
        (8, apply_random_edits(long_text, 1, 100)),
        (9, text),
        (9, text),
        (10, ""),
        (10, text),
        (None, text),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (-7, -7),
        (8, -7),
        (9, 9),
        (10, 9),
        *[(None, None)] * 2,
    ]
    assert Counter(collect_tuples(cluster_near_duplicates(docs))) == Counter(expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 4, 6, -7, 9, None, None]
    )
