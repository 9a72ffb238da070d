import random
import re
import textwrap
from itertools import product
from os.path import commonprefix

import pytest

from skyclass.llm.license_texts import NOTICES, PHRASES
from skyclass.llm.licenses import LicenseMatcher, tokenize_license_text, scan_licenses
from skyclass.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    write_data_dir,
    make_text,
    with_conflicting_columns,
)
from tests.support import table


def plain_phrases(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    matches = [
        (i, label)
        for label, phrase in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrase_search_matches_reference(spark, tmp_path):
    parts = [
        "MIT ",
        "mit_",
        "License",
        "license ",
        "LİCENSE ",
        "Apache\n",
        "General ",
        "public-",
    ]
    parts += ["the ", "GNU ", "é", "\u00a0"]
    texts = ["".join(random.Random(seed).choices(parts, k=60)) for seed in range(300)]
    texts += [*EDGE_CASE_TEXTS, *(text for _, text in NOTICES)]
    texts += [f"{make_text(0, 100_000)} MIT License", "the mit license " * 5_000]
    rows = collect_by_doc_id(
        license_labels(
            spark,
            write_data_dir(
                tmp_path, documents=with_conflicting_columns(documents(spark, texts))
            ),
        )
    )
    assert [tuple(rows[i])[1:6] for i in range(len(texts))] == list(
        map(plain_phrases, texts)
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows.values()
    )
    assert all(0 <= row.score <= 1 for row in rows.values())


def test_finds_every_notice_inside_code_comments():
    for label, text in NOTICES:
        commented = "\n".join(f" * {line}" for line in textwrap.wrap(text.upper(), 40))
        _, notices = LicenseMatcher().find(
            tokenize_license_text(f"one two {commented} three")
        )
        assert (label, 2, 2 + len(tokenize_license_text(text)), 1.0) in notices


def test_chains_matches_only_in_order_and_within_max_gap():
    matcher = LicenseMatcher()
    words = tokenize_license_text(NOTICES[0][1])
    thirds = [words[:25], words[25:50], words[50:]]

    def find_notices(*parts):
        return matcher.find([word for part in parts for word in part])[1]

    reworded = find_notices(thirds[0], [b"new"] * 4, thirds[1][2:], thirds[2])
    assert reworded == [("mit", 0, len(words) + 2, (len(words) - 2) / len(words))]
    assert find_notices(*thirds[::-1]) == []
    assert (
        find_notices(thirds[0], [b"far"] * 40, thirds[1], [b"far"] * 40, thirds[2])
        == []
    )
    assert [notice[1] for notice in find_notices(words, words)] == [0, len(words)]
    assert matcher.find(tokenize_license_text(make_text(0, 5_000))) == ([], [])


def reference_coverage(template, text, min_match, max_gap, max_skip):
    """Return the maximum number of words covered by any chain of maximal matches, using brute force."""
    positions = product(range(len(text)), range(len(template)))
    starts = [
        (i, j)
        for i, j in positions
        if i == 0 or j == 0 or text[i - 1] != template[j - 1]
    ]
    matches = [
        (i, j, n)
        for i, j in starts
        if (n := len(commonprefix([text[i:], template[j:]]))) >= min_match
    ]

    def max_coverage_after(k):
        text_end = matches[k][0] + matches[k][2]
        template_end = matches[k][1] + matches[k][2]
        return max(
            [
                gain + max_coverage_after(next_k)
                for next_k, (i, j, n) in enumerate(matches)
                if next_k > k
                and i - text_end <= max_gap
                and j - template_end <= max_skip
                if (gain := min(n, i + n - text_end, j + n - template_end)) > 0
            ],
            default=0,
        )

    return max(
        (n + max_coverage_after(k) for k, (_, _, n) in enumerate(matches)), default=0
    )


@pytest.mark.parametrize("seed", range(40))
def test_chaining_matches_brute_force(seed):
    rng = random.Random(seed)
    template = rng.choices("abcd", k=25)
    text = rng.choices("abcde", k=30)
    matcher = LicenseMatcher(
        [],
        [("own", " ".join(template))],
        min_match=2,
        max_gap=2,
        max_skip=4,
        min_fragment=1,
    )
    _, notices = matcher.find(tokenize_license_text(" ".join(text)))
    assert (
        max((coverage for *_, coverage in notices), default=0)
        == reference_coverage(template, text, 2, 2, 4) / 25
    )


def test_finds_full_and_partial_matches_of_licenses_from_a_table(spark, tmp_path):
    """The licenses are synthetic. Two of them share a middle section."""
    shared_section = make_text(1, 200)
    first, second = (
        f"{make_text(seed, 900)} {shared_section} {make_text(seed + 1, 900)}"
        for seed in (2, 4)
    )
    rows = [
        ("first", first),
        ("first", first),
        ("second", second),
        ("none", None),
        ("blank", ""),
    ]
    templates = table(spark, "label string, text string", rows)
    texts = [
        f"a b c {' '.join(first.split()[400:460])} d",
        apply_random_edits(second, 0, 40),
        shared_section,
        make_text(9, 3_000),
    ]
    scan_results = collect_by_doc_id(
        scan_licenses(documents(spark, texts), LicenseMatcher.from_table(templates))
    )
    assert list(map(tuple, scan_results[0].notices)) == [("first", 3, 63, 60 / 2_000)]
    labeled_rows = collect_by_doc_id(
        license_labels(
            spark,
            write_data_dir(
                tmp_path, documents=documents(spark, texts), licenses=templates
            ),
        )
    )
    assert [labeled_rows[i].labels for i in range(4)] == [
        "first",
        "second",
        "first,second",
        "",
    ]
    assert 0.95 < labeled_rows[1].score < 1
    with pytest.raises(ValueError, match="more than"):
        LicenseMatcher.from_table(templates, max_bytes=1_000)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("# SPDX-License-Identifier: Apache-2.0", [("apache", 0, 6)]),
        ("a /* SPDX-License-Identifier: GPL-3.0-or-later */ b", [("gpl", 1, 9)]),
        (
            "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT.",
            [("gpl", 0, 12), ("mit", 0, 12)],
        ),
        ("under CC BY-ND 4.0", [("cc-by-nd", 1, 4)]),
        ("CC BY-NC-SA 4.0", [("cc-by-nc-sa", 0, 4)]),
    ],
)
def test_finds_spdx_tags_and_license_abbreviations(text, expected):
    ((*_, notices),) = LicenseMatcher().scan_rows([(0, text)])
    assert [notice[:3] for notice in notices] == expected


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = documents(spark, [(None, "MIT license"), (1, None), (1, None)])
    assert sorted(
        (row.n_words, len(row.phrases)) for row in scan_licenses(docs).collect()
    ) == [(0, 0), (0, 0), (2, 1)]
    assert scan_licenses(docs.limit(0)).count() == 0
