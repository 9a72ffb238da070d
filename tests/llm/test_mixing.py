from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from skyclass.llm.mixing import MixPlan, MixConfig, cycling_weights, permute_index
from skyclass.llm.queries import source_mix
from skyclass.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_data_dir,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_tuples

RECIPE = MixConfig(block_tokens=16, shard_blocks=40, run_tokens=4)
WEIGHTS = cycling_weights([3, 1, 2])


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        uncapped = [name for name in names if name not in targets]
        shares = {
            name: remaining_budget
            * weights[name]
            / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped


def test_sources_meet_token_targets_and_blocks_match_usage(spark, table_size):
    sources = [
        ["a", "B", "B", "B", "é", "é", "z", None, "void"][i % 9] for i in range(270)
    ]
    # Each word encodes its document ID so it can be traced in the output.
    texts = [
        " ".join([f"d{i}"] * (0 if source == "void" else i * 7 % 60))
        for i, source in enumerate(sources)
    ]
    docs = with_conflicting_columns(documents(spark, texts, sources))
    mix = MixPlan.plan(docs, WEIGHTS, RECIPE)
    usage = mix.usage().collect()
    blocks = mix.blocks(docs.repartition(2)).collect()

    sizes, sampled_tokens = Counter(), Counter()
    for row in usage:
        assert (
            row.size == len(texts[row.doc_id].split())
            and 0 <= row.taken <= 2 * row.size
        )
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = reference_targets(sizes)
    assert len(usage) == len(texts)
    assert all(row.target == pytest.approx(targets[row.source]) for row in usage)
    assert all(row.source_size == sizes[row.source] for row in usage)
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts == Counter({f"d{row.doc_id}": row.taken for row in usage})

    shards = defaultdict(list)
    for block in blocks:
        assert len(block.text.split()) == block.n_tokens
        assert {f"d{doc_id}" for doc_id in block.doc_ids} == set(block.text.split())
        shards[block.shard].append(block.source)
    assert sum(block.n_tokens < 16 for block in blocks) <= 3 * len(sizes)
    assert len(shards[0]) == 40 and len(set(shards[0])) >= 4
    assert len({(block.source, block.epoch, block.block) for block in blocks}) == len(
        blocks
    )


def test_run_count_scales_with_source_size_and_text_is_shuffled_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sources = ["huge"] * 2_000 + ["tiny"] * 20
    docs = materialize(
        documents(session, [f"w{i} " * 19 for i in range(len(sources))], sources)
    )
    mix = MixPlan.plan(docs, WEIGHTS, MixConfig(block_tokens=16, run_tokens=1_000))
    run_stats = mix.runs.groupBy("rank").agg(
        count("*"), F.max(col("run_end") - col("run_start")) < 1_500
    )
    assert sorted(collect_tuples(run_stats)) == [(1, 41, True), (2, 1, True)]
    blocks = mix.blocks(docs)
    assert sum(block.n_tokens for block in blocks.collect()) == pytest.approx(
        1.5 * 19 * len(sources), abs=1
    )
    assert (
        get_executed_plan(blocks).split("== Initial Plan ==")[0].count("text:string")
        == 1
    )


def test_sampled_token_counts_match_slot_assignments(spark, tmp_path):
    sources = ["a", "b", "b"] * 40
    docs = documents(
        spark, [f"w{i} " * (i * 37 % 300) for i in range(len(sources))], sources
    )
    mix = MixPlan.plan(docs, WEIGHTS)
    expected = Counter()
    sorted_rows = sorted(mix.sizes.collect(), key=lambda row: row.draw)
    for slot in mix.slots.collect():
        token_doc_ids = [
            row.doc_id
            for row in sorted_rows
            if row.source == slot.source
            for _ in range(row.size)
        ]
        expected.update(token_doc_ids[1_024 * slot.block :][: slot.length])
    usage = source_mix(spark, write_data_dir(tmp_path, documents=docs))
    assert Counter(dict(collect_tuples(usage.select("doc_id", "taken")))) == expected


def test_usage_of_edge_case_rows_is_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 20_000, (None, "no id"), (3, "one")]
    docs = documents(spark, texts, ["s", None] * 5 + ["s"])
    first, second = (
        Counter(collect_tuples(MixPlan.plan(df, WEIGHTS).usage()))
        for df in (docs, docs.repartition(7))
    )
    assert first == second
    assert first.total() == len(texts)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_tokens_produces_no_blocks(spark, texts):
    docs = documents(spark, texts)
    mix = MixPlan.plan(docs, WEIGHTS)
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [(0, 0)] * len(
        texts
    )
    assert mix.blocks(docs).count() == 0


@pytest.mark.parametrize("size", [1, 2, 1_001])
def test_permute_index_produces_uncorrelated_permutations(spark, size):
    permuted = spark.range(size).select(
        *(permute_index(col("id"), lit(size), lit(key)).alias(key) for key in "ab")
    )
    first, second = zip(*collect_tuples(permuted))
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 10
        or np.abs(np.corrcoef([range(size), first, second]) - np.eye(3)).max() < 0.1
    )
