"""Cluster exact and near-duplicate documents.

Two texts are similar if their shared five-word shingles cover at least 0.8 of the words in each, and their best word
alignment matches at least 0.8 of its columns. A substitution takes two columns, and a moved passage does not count as
a match. A cluster (``class_id``) is a connected component of the similar pairs among the Order MinHash candidates.

Buckets are never capped or exploded into pairs:

1. Exact duplicates are collapsed to their smallest id.
2. A text is pruned if too many of its words are not covered by any shingle shared with another text. This bound is
   exact, and removes texts that only share boilerplate.
3. Buckets with the same leader are merged into a *candidate group*, and every text is aligned with one of its
   leaders. This resolves most groups in linear time.
4. Candidate groups that are still not connected are compared in tiles of bounded size, which emit only the edges
   that merge components.

Case and whitespace are ignored. All texts without words, including nulls, form one cluster. Rows with the same id are
deduplicated to the one with the greatest text. A row with a null id has no cluster. Texts are never truncated, other
columns are ignored or passed through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skyclass.llm.arrays import let
from skyclass.llm.batches import map_rows
from skyclass.llm.components import connected_components
from skyclass.llm.documents import select_id_and_text, filter_by_keys, deduplicate_by_id
from skyclass.llm.order_minhash import (
    LINKS_SCHEMA,
    SHINGLES_SCHEMA,
    SKETCH_SCHEMA,
    OrderMinHash,
)
from skyclass.operators.joins import lookup_unskewed, lookup
from skyclass.sources.workspace import materialize

# Target shingle count per side of a tile. Short texts count as MIN_WEIGHT shingles to also limit the number of pairs.
TILE_SHINGLES = 2**16
MIN_WEIGHT = 128


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, the smallest id in its cluster, for every document."""
    texts = select_id_and_text(deduplicate_by_id(docs))
    null_id_rows = texts.filter("doc_id IS NULL").select(
        "doc_id", col("doc_id").alias("class_id")
    )
    return _classes(texts.filter("doc_id IS NOT NULL"), method).union(null_id_rows)


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the document with the smallest id in each cluster, and every row with a null id, unchanged."""
    docs = deduplicate_by_id(docs)
    clusters = _classes(select_id_and_text(docs).filter("doc_id IS NOT NULL"), method)
    rows = docs.select("doc_id", struct("*").alias("row"))
    return filter_by_keys(
        rows, materialize(clusters.filter("doc_id <> class_id")), ["doc_id"], "anti"
    ).select("row.*")


def _classes(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    sketches = materialize(map_rows(docs, method.sketch_rows, SKETCH_SCHEMA))
    agg_exprs = (
        F.min("doc_id").alias("doc_id"),
        first("size").alias("size"),
        first("keys").alias("keys"),
    )
    distinct_texts = materialize(sketches.groupBy("digest").agg(*agg_exprs))
    entries = _find_shared_buckets(distinct_texts)
    collision_counts = materialize(
        entries.groupBy("doc_id", "size").agg(F.sum("n").alias("mates"))
    )
    candidates = materialize(filter_by_keys(docs, collision_counts, ["doc_id"]))
    groups = _build_candidate_groups(
        lookup_unskewed(
            entries.select("key", "doc_id"),
            _filter_by_shingle_coverage(collision_counts, candidates, method),
            ["doc_id"],
        )
    )

    leader_edges = materialize(_link(_build_leader_tiles(groups), candidates, method))
    # Label each text with the leader it matched, falling back to its own id.
    labelled = lookup_unskewed(groups, leader_edges, ["doc_id"], "left").withColumn(
        "label", coalesce("partner", "doc_id")
    )
    components = connected_components(
        leader_edges.union(_link(_build_group_tiles(labelled), candidates, method))
    )

    with_components = lookup_unskewed(
        distinct_texts.select("digest", col("doc_id").alias("node")),
        components,
        ["node"],
        "left",
    )
    clusters = materialize(
        with_components.select(
            "digest", coalesce("component", "node").alias("class_id")
        )
    )
    return lookup(sketches.select("doc_id", "digest"), clusters, ["digest"]).select(
        "doc_id", "class_id"
    )


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id``, ``size`` and the bucket size ``n`` for buckets with at least two texts."""
    entries = texts.select(explode("keys").alias("key"), "doc_id", "size")
    return materialize(
        lookup(
            entries,
            materialize(
                entries.groupBy("key").agg(count("*").alias("n")).filter("n > 1")
            ),
            ["key"],
        )
    )


def _filter_by_shingle_coverage(
    doc_sizes: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Materialize the rows whose texts could reach the coverage threshold with shingles that occur more than once."""
    shingles = map_rows(texts, method.shingle_rows, SHINGLES_SCHEMA)
    occurrences = shingles.select(
        "doc_id", posexplode("shingles").alias("place", "shingle")
    )
    agg_exprs = (F.min(name).alias(name) for name in ("doc_id", "place"))
    singletons = (
        occurrences.groupBy("shingle")
        .agg(*agg_exprs, count("*").alias("n"))
        .filter("n = 1")
        .repartition("doc_id")
    )
    singleton_positions = singletons.groupBy("doc_id").agg(
        sort_array(collect_list("place")).alias("places")
    )

    # A word is uncovered if every shingle containing it occurs only once or would extend past an end of the text.
    width, size = method.shingle_words, col("size")
    offsets = lit(list(range(1, width))).cast("array<bigint>")
    left_padding = transform(offsets, lambda i: i - width)
    right_padding = transform(offsets, lambda i: size + i - 1)
    unshared_positions = concat(
        left_padding, coalesce("places", array()), right_padding
    )
    uncovered = let(
        unshared_positions,
        lambda positions: F.filter(
            positions, lambda pos, i: get(positions, i + width - 1) == pos + width - 1
        ),
    )
    n_words = size + width - 1
    meets_threshold = (n_words - F.size(uncovered)) / n_words >= method.threshold
    return materialize(
        doc_sizes.join(singleton_positions, "doc_id", "left")
        .filter(meets_threshold)
        .drop("places")
    )


def _text_weight() -> Column:
    return greatest("size", lit(MIN_WEIGHT))


def _num_blocks(n: Column, weight: Column) -> Column:
    """Return the number of blocks needed for ``n`` texts with the given total weight."""
    return least(n, ceil(weight / TILE_SHINGLES))


def _build_candidate_groups(members: DataFrame) -> DataFrame:
    """Materialize one row per ``leader`` and text in its buckets, with the ``count`` of those buckets the text is in.

    A bucket's leader is the text with the most collisions (``mates``) across all its buckets, since it is the most
    likely original of the others. A large cluster fills a bucket in every hash table, so these merge into one group.
    """
    bucket_leaders = members.groupBy("key").agg(
        min_by("doc_id", struct(-col("mates"), "doc_id")).alias("leader")
    )
    return materialize(
        lookup(members, materialize(bucket_leaders), ["key"])
        .groupBy("leader", "doc_id", "size")
        .count()
    )


def _build_leader_tiles(groups: DataFrame) -> DataFrame:
    """Build tiles pairing one leader (left) with a block of the texts that share the most buckets with it (right)."""
    non_leaders = groups.filter("doc_id <> leader")
    best_leader = max_by("leader", struct("count", -col("leader")))
    followers = materialize(
        non_leaders.groupBy("doc_id", "size").agg(best_leader.alias("leader"))
    )
    leaders = materialize(
        followers.groupBy("leader").agg(
            _num_blocks(count("*"), F.sum(_text_weight())).alias("blocks")
        )
    )
    left = leaders.select(
        "leader", explode(sequence(lit(0), col("blocks") - 1)), "leader", lit(True)
    )
    block = pmod(xxhash64("doc_id"), "blocks")
    right = lookup(followers, leaders, ["leader"]).select(
        "leader", block, "doc_id", lit(False)
    )
    assignments = left.union(right).toDF("leader", "block", "doc_id", "left")
    tile_id = xxhash64("leader", "block").alias("tile")
    return assignments.select(
        tile_id,
        "doc_id",
        col("doc_id").alias("label"),
        "left",
        (~col("left")).alias("right"),
    )


def _build_group_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a candidate group, except pairs where both have the group's dominant label.

    Members with other labels fill blocks 0 to ``rest`` - 1, and those with the dominant label fill the later blocks.
    Tile (i, j) has block i on the left and block j on the right, for i < ``rest`` and i <= j.
    """
    label_stats = members.groupBy("leader", "label").agg(
        count("*").alias("n"), F.sum(_text_weight()).alias("weight")
    )
    dominant = F.max(struct("weight", "n", "label"))
    groups = label_stats.groupBy("leader").agg(
        dominant.label.alias("main_label"),
        _num_blocks(dominant.n, dominant.weight).alias("main"),
        _num_blocks(F.sum("n") - dominant.n, F.sum("weight") - dominant.weight).alias(
            "rest"
        ),
    )
    doc_hash = xxhash64("doc_id")
    n_main = col("main")
    n_rest = col("rest")
    block = col("block")
    is_main = col("label") == col("main_label")
    with_blocks = lookup(
        members, materialize(groups.filter("rest > 0")), ["leader"]
    ).withColumns(
        {
            "block": when(is_main, n_rest + pmod(doc_hash, n_main)).otherwise(
                pmod(doc_hash, n_rest)
            ),
            "others": sequence(
                lit(0), when(is_main, n_rest).otherwise(n_rest + n_main) - 1
            ),
        }
    )
    other_block = col("other")
    return with_blocks.withColumn("other", explode("others")).select(
        xxhash64(
            "leader", least(block, other_block), greatest(block, other_block)
        ).alias("tile"),
        "doc_id",
        "label",
        (block <= other_block).alias("left"),
        (block >= other_block).alias("right"),
    )


def _link(seats: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Join texts to their tile assignments and align them per tile. The join is skewed: leaders can be in many tiles."""
    tiles = lookup(seats, texts, ["doc_id"]).groupBy("tile")
    return tiles.applyInArrow(lambda tile: method.link_tile(tile), LINKS_SCHEMA)
