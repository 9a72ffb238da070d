"""Mix sources according to target weights, producing shards of fixed-length token blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each shard samples its
per-source slot counts from a multinomial distribution. A source's k-th slot is mapped to a block through a
permutation of that source's blocks, which changes every epoch, and the blocks are joined by index.
Planning handles only the slots and one row per document; text is not shuffled until the blocks are requested.

No single task sorts a whole source. Its documents are hash-partitioned into as many similarly sized *runs* as needed,
and the runs are concatenated. Text is shuffled once, by run. The first few documents of a run are also replicated
to the preceding run, which needs them to complete its last block.

Tokens are words. All randomness comes from seeded hashes, so reruns and task retries are deterministic. A null
source is treated as a separate source, null or empty text has no tokens, and duplicate rows are separate documents.
Long texts span multiple blocks. Extra columns are ignored regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skyclass.llm.arrays import let, record
from skyclass.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    text_or_empty,
    split_words,
)
from skyclass.operators.joins import join_null_safe, lookup
from skyclass.operators.running import add_running_totals
from skyclass.sources.workspace import materialize

# Approximate minimum documents per run, regardless of their length, so only a small fraction is replicated.
RUN_DOCUMENTS = 32
PERMUTATION_ROUNDS = 48


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The token budget is ``budget`` times the corpus size, with each source capped at ``max_epochs``."""

    budget: float = 1.5
    max_epochs: float = 2.0
    block_tokens: int = 1_024
    shard_blocks: int = 4_096
    run_tokens: int = 2**20
    seed: int = 1


def cycling_weights(weights: Sequence[float]) -> Callable[[Column, Column], Column]:
    """Return a weight function that cycles through ``weights`` in source name order."""
    return lambda _, rank: lit([float(weight) for weight in weights])[
        (rank % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. All four DataFrames are materialized."""

    recipe: MixConfig
    sizes: DataFrame
    runs: DataFrame
    sources: DataFrame
    slots: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: Callable[[Column, Column], Column],
        config: MixConfig = MixConfig(),
    ) -> MixPlan:
        """Plan a mix weighted by ``weight_fn(source, rank)``. Ranks are 0-based in code point order, nulls last.

        A source whose share exceeds its epoch limit is capped, and the excess is redistributed to the others by weight.
        Each source then contributes exactly its target, rounded to whole tokens.
        """
        sizes = materialize(_add_size_and_sample_hash(docs, config).drop("text"))
        capped_size = least(
            col("size") + 1, lit(config.run_tokens // RUN_DOCUMENTS + 1)
        )
        n_runs = _int_div(F.sum(capped_size), config.run_tokens) + 1
        totals = materialize(
            sizes.groupBy("source").agg(
                F.sum("size").alias("source_size"), n_runs.alias("n_runs")
            )
        )
        counters = {"rank": lit(1), "runs_through": col("n_runs")}
        ranked = add_running_totals(
            totals, [], [col("source").asc_nulls_last()], counters
        )
        weight = greatest(
            weight_fn(col("source"), col("rank") - 1).cast("double"), lit(0.0)
        )
        sources = _add_slot_quotas(
            _add_token_targets(
                materialize(ranked.withColumn("weight", weight)), config
            ),
            config,
        )

        by_run = _assign_runs(sizes, sources).groupBy(
            "rank", "run", "source_size", "target"
        )
        runs = materialize(by_run.agg(F.sum("size").alias("run_size")))
        run_ends = add_running_totals(
            runs, ["rank"], ["run"], {"run_end": col("run_size")}
        )
        run_offsets = run_ends.withColumn(
            "run_start", col("run_end") - col("run_size")
        ).drop("run_size")
        return cls(
            config,
            sizes,
            materialize(run_offsets),
            sources,
            materialize(_assign_slots(sources, config)),
        )

    def usage(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, ``source`` and tokens ``taken``."""
        slots = self.slots.select("rank", "block", "length")
        pieces = self._pieces(
            self._placed(_assign_runs(self.sizes, self.sources))
        ).join(slots, ["rank", "block"], "left")
        tokens_taken = greatest(least("tokens", col("length") - col("at")), lit(0))
        doc_cols = ["doc_id", "size", "source_size", "target", "source"]
        doc_usage = pieces.groupBy(*doc_cols, "run", "number").agg(
            F.sum(when(col("length") > 0, tokens_taken)).alias("taken")
        )
        return doc_usage.select(*doc_cols, coalesce("taken", lit(0)).alias("taken"))

    def blocks(self, docs: DataFrame, separator: str = "\n\n") -> DataFrame:
        """Build the mix with one row per slot. ``docs`` must be the documents that the plan was created from.

        The columns are ``shard``, ``position`` (the sort key within a shard), ``source``, ``epoch``,
        ``block``, ``n_tokens``, ``doc_ids`` and ``text``. Only a source's last block and last slot may be partial.
        """
        block_size = self.recipe.block_tokens
        run = col("run")
        # Each run builds the blocks that start within it: ``[first_block, end_block)``.
        first_block, end_block = (
            _int_div(col(boundary) + block_size - 1, block_size)
            for boundary in ("run_start", "run_end")
        )
        block_ids = explode(sequence(first_block, end_block - 1)).alias("block")
        block_owners = self.runs.filter(first_block < end_block).select(
            "rank", block_ids, run.alias("maker")
        )

        doc_offsets = self._placed(_assign_runs(self.sizes, self.sources)).withColumn(
            "block", _int_div(col("start"), block_size)
        )
        boundary_docs = doc_offsets.filter(
            (col("size") > 0) & (col("block") < first_block)
        ).join(block_owners, ["rank", "block"])
        replication_bounds = boundary_docs.groupBy("source").agg(
            F.max("draw").alias("last_draw"), F.max(run - col("maker")).alias("hops")
        )
        texts = _assign_runs(
            _add_size_and_sample_hash(docs, self.recipe),
            materialize(
                join_null_safe(self.sources, replication_bounds, ["source"], "left")
            ),
        )
        hops = sequence(
            lit(0), when(col("draw") <= col("last_draw"), col("hops")).otherwise(0)
        )
        replicated = texts.withColumn("hop", explode(hops)).withColumn(
            "run", run - col("hop")
        )

        pieces = self._pieces(self._placed(replicated, "hop")).filter(
            col("block").between(first_block, end_block - 1)
        )
        sorted_pieces = sort_array(
            collect_list(struct("at", "tokens", "doc_id", "piece"))
        )
        blocks = (
            pieces.filter("tokens > 0")
            .groupBy("run", "block")
            .agg(sorted_pieces.alias("pieces"))
        )

        # Join on the run alone to avoid reshuffling the blocks; each block then looks up its slots by index.
        slots = self.slots.join(
            block_owners.withColumnRenamed("maker", "run"), ["rank", "block"]
        ).repartition("run")
        slots_by_block = slots.groupBy("run", "block").agg(
            collect_list(struct("*")).alias("uses")
        )
        slots_by_run = slots_by_block.groupBy("run").agg(
            map_from_entries(collect_list(struct("block", "uses"))).alias("uses")
        )
        filled_slots = blocks.join(slots_by_run, "run").select(
            "pieces", inline(col("uses")[col("block")])
        )
        length = col("length")

        def truncate_piece(piece: Column) -> Column:
            prefix = array_join(
                F.slice(_tokenize(piece.piece), 1, (length - piece.at).cast("int")), ""
            )
            return when(piece.at + piece.tokens <= length, piece.piece).otherwise(
                prefix
            )

        used_pieces = F.filter("pieces", lambda piece: piece.at < length)
        return filled_slots.select(
            *("shard", "position", "source", "epoch", "block"),
            length.alias("n_tokens"),
            used_pieces.doc_id.alias("doc_ids"),
            array_join(transform(used_pieces, truncate_piece), separator).alias("text"),
        )

    def _placed(self, docs_with_runs: DataFrame, *leading_sort_cols: str) -> DataFrame:
        """Add each document's row ``number`` within its run and its ``start`` token offset within its source."""
        window = Window.partitionBy("run").orderBy(
            *leading_sort_cols, "draw", "doc_id", "size"
        )
        offset_in_run = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")
        docs = docs_with_runs.drop(
            *(name for name in self.sources.columns if name != "source")
        )
        numbered_docs = docs.withColumns(
            {"start": offset_in_run, "number": row_number().over(window)}
        )
        return numbered_docs.join(self.runs, "run").withColumn(
            "start", col("run_start") + col("start")
        )

    def _pieces(self, doc_offsets: DataFrame) -> DataFrame:
        """Split documents at block boundaries into pieces with a ``block``, an offset ``at`` and a ``tokens`` count.

        If the input has a ``text`` column, ``piece`` holds the substring. An empty document gives one zero-token piece.
        """
        block_size = self.recipe.block_tokens
        size = col("size")
        start = col("start")

        def split_document(tokens: Column | None) -> Column:
            def build_piece(block: Column) -> Column:
                piece_start = greatest(start, block * block_size)
                piece_end = least(start + size, (block + 1) * block_size)
                fields = {
                    "block": block,
                    "at": piece_start - block * block_size,
                    "tokens": piece_end - piece_start,
                }
                if tokens is not None:
                    piece_tokens = F.slice(
                        tokens,
                        (piece_start - start + 1).cast("int"),
                        (piece_end - piece_start).cast("int"),
                    )
                    fields["piece"] = array_join(piece_tokens, "")
                return record(**fields)

            last_offset = start + greatest(size - 1, lit(0))
            return transform(
                sequence(
                    _int_div(start, block_size), _int_div(last_offset, block_size)
                ),
                build_piece,
            )

        pieces = (
            let(_tokenize(col("text")), split_document)
            if "text" in doc_offsets.columns
            else split_document(None)
        )
        return doc_offsets.select("*", inline(pieces)).drop("text")


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``range(size)`` without materializing the permutation.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(sequence(lit(1), lit(PERMUTATION_ROUNDS)), index, swap_or_not)


def _int_div(value: Column, divisor: Column | int) -> Column:
    return call_function("div", value, lit(divisor))


def _tokenize(text: Column) -> Column:
    """Split text into words, keeping each word's trailing whitespace."""
    return regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)


def _add_size_and_sample_hash(docs: DataFrame, config: MixConfig) -> DataFrame:
    sample_hash = xxhash64(lit(config.seed), "doc_id", text_or_empty())
    size = F.size(split_words(text_or_empty())).cast("long")
    return docs.select(
        "doc_id",
        "source",
        text_or_empty().alias("text"),
        size.alias("size"),
        sample_hash.alias("draw"),
    )


def _assign_runs(docs: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup(docs, sources, ["source"]).withColumn(
        "run", col("runs_through") - pmod("draw", "n_runs")
    )


def _add_token_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until the budget is met or all sources are capped."""
    limit = config.max_epochs * col("source_size")
    weight = col("weight")
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = limit < weight * tokens_per_weight
        n_capped, total_tokens, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(limit, weight * tokens_per_weight)
            )
        tokens_per_weight = (
            config.budget * total_tokens - (capped_tokens or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def _add_slot_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``tokens`` to sample, ``n_blocks`` per epoch, slot ``quota`` and cumulative quota."""
    block_size = config.block_tokens
    source_size = greatest("source_size", lit(1))
    tokens = least(
        F.round("target"), floor(config.max_epochs * col("source_size"))
    ).cast("long")
    n_blocks = _int_div(source_size + block_size - 1, block_size)
    quota = _int_div(tokens, source_size) * n_blocks + _int_div(
        tokens % source_size + block_size - 1, block_size
    )
    with_quotas = materialize(
        sources.withColumns({"tokens": tokens, "n_blocks": n_blocks, "quota": quota})
    )
    return materialize(
        add_running_totals(with_quotas, [], ["rank"], {"quota_through": col("quota")})
    )


def _count_slots_per_shard(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Sample the slot count ``n`` for each ``shard`` and source ``rank``.

    Each slot samples a uniform value in ``[0, n_slots)``, and each source owns a subrange the size of its quota,
    so per-shard counts are multinomial. An extra final shard allows each source up to its full quota again, to
    cover any shortfall from sampling.
    """
    n_slots, n_sources = sources.agg(
        coalesce(F.sum("quota"), lit(0)), count("*")
    ).first()
    bin_size = n_slots // max(n_sources, 1) + 1
    start = col("quota_through") - col("quota")
    end = col("quota_through")
    bins = explode(sequence(_int_div(start, bin_size), _int_div(end - 1, bin_size)))
    source_ranges = materialize(
        sources.filter("quota > 0").select(
            "rank", "quota", "quota_through", bins.alias("cell")
        )
    )
    sample_value = pmod(xxhash64(lit(config.seed), "id"), lit(max(n_slots, 1)))
    samples = sources.sparkSession.range(n_slots).select(
        _int_div(col("id"), config.shard_blocks).alias("shard"),
        sample_value.alias("ticket"),
        _int_div(sample_value, bin_size).alias("cell"),
    )
    matched_samples = lookup(samples, source_ranges, ["cell"]).filter(
        col("ticket").between(start, end - 1)
    )
    final_shard = sources.select(
        lit(-(-n_slots // config.shard_blocks)).cast("long"), "rank", "quota"
    )
    return (
        matched_samples.groupBy("shard", "rank")
        .agg(count("*").alias("n"))
        .union(final_shard)
    )


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per slot, with its assigned ``block`` and the ``length`` in tokens taken from that block."""
    block_size = config.block_tokens
    source_size = col("source_size")
    k = col("k")
    counts = add_running_totals(
        materialize(_count_slots_per_shard(sources, config)),
        ["rank"],
        ["shard"],
        {"through": col("n")},
    )
    start = col("through") - col("n")
    end = least("through", "quota")
    allocations = lookup(counts, sources, ["rank"]).filter(start < end)
    repartitioned = allocations.repartition(
        sources.sparkSession.sparkContext.defaultParallelism, "shard", "rank"
    )

    epoch = _int_div(k, col("n_blocks"))
    index = k % col("n_blocks")
    n_full_blocks = _int_div(source_size, block_size)
    permutation_key = xxhash64(lit(config.seed), "rank", epoch)
    # Keep a source's trailing partial block last in every epoch, so the tokens consumed so far can be derived from k.
    block = when(
        index < n_full_blocks, permute_index(index, n_full_blocks, permutation_key)
    ).otherwise(index)
    length = least(
        lit(block_size),
        source_size - index * block_size,
        col("tokens") - epoch * source_size - index * block_size,
    )
    return repartitioned.withColumn("k", explode(sequence(start, end - 1))).select(
        "shard",
        xxhash64(lit(config.seed), "shard", "rank", k).alias("position"),
        "source",
        "rank",
        epoch.alias("epoch"),
        block.alias("block"),
        length.alias("length"),
    )
