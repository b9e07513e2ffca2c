"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical shingle sets are collapsed, so a million duplicates are joined as one set.
2. Sets whose signatures overlap too little with all others are pruned. The remaining candidates are
   grouped by their most frequent signature shingle (the ``family`` column).
3. Groups are split into blocks of bounded size. A *tile* pairs a block with one from the same group,
   or with a batch of blocks from smaller groups that have enough signature overlap with its group.
   Each pair of sets is compared in at most one tile, so each link (similar pair) is counted once.
4. Each tile is joined in one task using a ``SetIndex``. Instead of pairs, it returns one row per
   linked set: its link count and the representative of its connected component within the tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tabwright.llm.components import find_connected_components
from tabwright.llm.corpus import TEXT_KEY, select_texts, select_texts_with_rows
from tabwright.llm.set_index import SetIndex
from tabwright.llm.shingles import SimilarityConfig, compute_signatures
from tabwright.llm.sparse_join import join_sparse_lookup
from tabwright.llm.words import slice_texts, to_list_array
from tabwright.operators.lookup import Lookup, attach, build_lookup
from tabwright.runtime import materialize, materialize_columns, get_parallelism

# Block size is the number of sets per task, clamped to these bounds. Smaller blocks increase replication.
FEWEST_SETS_PER_BLOCK = 64
MOST_SETS_PER_BLOCK = 4096
MOST_SHINGLES_PER_BLOCK = 1_000_000
BLOCKS_PER_BATCH = 0.5

BLOCK = ["family", "part"]
NODE = "struct<doc_id: long, version: int>"


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is the
    number of other rows similar to it. Shingles are compared by their 64-bit hashes.

    Null or empty text has no links. Rows that share an id are compared by their own texts, so
    duplicate rows link to each other. Rows with a null id are excluded from matching and have no
    component. Other columns are ignored, and empty input produces empty output.
    """
    component_id = col("root.doc_id").alias("component_id")
    return _run_similarity_join(docs, similarity).select(
        "doc_id", col("size").alias("n_shingles"), component_id, "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per ``find_near_duplicates`` component, preserving all columns."""
    linked = _run_similarity_join(docs, similarity).filter(col("n_links") > 0)
    keep_flags = linked.select(
        *TEXT_KEY, (col("root") == _node_key()).alias("stays")
    ).distinct()
    flagged = join_sparse_lookup(
        select_texts_with_rows(docs), build_lookup(keep_flags, TEXT_KEY)
    )
    representatives = flagged.filter("stays").dropDuplicates(TEXT_KEY)
    return (
        flagged.filter(col("stays").isNull())
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _run_similarity_join(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id, version, size, root, n_links`` for every row."""
    texts = select_texts(docs)
    signatures = materialize_columns(compute_signatures(texts, similarity))
    is_eligible = col("doc_id").isNotNull() & (col("size") > 0)
    signatures = signatures.withColumn("digest", when(is_eligible, col("digest")))
    digest_groups = signatures.groupBy("digest").agg(
        F.min(_node_key()).alias("node"), count("*").alias("copies")
    )
    rows = attach(
        signatures, build_lookup(digest_groups.filter(col("copies") > 1), ["digest"])
    )
    rows = rows.withColumn("node", coalesce("node", _node_key())).fillna({"copies": 1})

    members, group_shingles = _find_candidate_groups(
        rows.filter(is_eligible & (col("node") == _node_key()))
    )
    group_stats = _compute_group_stats(members.rows)
    tiles = _build_tiles(group_shingles, group_stats, similarity).join(
        _blocks(texts, members, group_stats, similarity), BLOCK
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, similarity.percent)

    tile_results = materialize(
        tiles.groupBy("tile").applyInArrow(
            join_tile, f"node {NODE}, hub {NODE}, links long"
        )
    )
    roots = build_lookup(
        find_connected_components(tile_results.select("node", "hub")), ["node"]
    )
    link_counts = build_lookup(
        tile_results.groupBy("node").agg(F.sum("links").alias("links")), ["node"]
    )
    return attach(
        rows.select(*TEXT_KEY, "size", "node", "copies"), roots, link_counts
    ).select(
        *TEXT_KEY,
        "size",
        coalesce("root", "node").alias("root"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )


def _find_candidate_groups(sets: DataFrame) -> tuple[Lookup, DataFrame]:
    """Return the candidate sets with their group key ``family``, and the distinct ``shingle, family`` pairs."""
    rare = sets.select(*TEXT_KEY, explode("rare").alias("shingle"))
    # The sketch bounds the frequency of rare shingles, so a window can count them without skew.
    rare_with_counts = rare.withColumn(
        "holders", count("*").over(Window.partitionBy("shingle"))
    )
    # Sketch collisions can make a rare shingle look common, so count these too. Otherwise its set would
    # be split from its near duplicates' group, and all such sets would be compared in extra tiles.
    common = sets.select(*TEXT_KEY, explode("common").alias("shingle"))
    is_shared = col("holders") > 1
    common_counts = build_lookup(
        common.groupBy("shingle").agg(count("*").alias("holders")).filter(is_shared),
        ["shingle"],
    )
    shared = materialize(
        rare_with_counts.filter(is_shared).unionByName(
            attach(common, common_counts, how="inner")
        )
    )

    group_key = F.max(struct("holders", "shingle"))["shingle"].alias("family")
    shared_counts = shared.groupBy(*TEXT_KEY).agg(count("*").alias("shared"), group_key)
    set_stats = sets.select(*TEXT_KEY, "size", "needed", "copies")
    candidates = (
        set_stats.distinct()
        .join(shared_counts, TEXT_KEY)
        .filter(col("shared") >= col("needed"))
    )
    members = build_lookup(candidates.drop("shared"), TEXT_KEY)
    return members, materialize(
        attach(shared, members, how="inner").select("shingle", "family").distinct()
    )


def _compute_group_stats(members: DataFrame) -> Lookup:
    """Compute each group's ``load`` in fractional blocks, its block count, and bounds for pruning group pairs."""
    sets_per_task = members.count() / get_parallelism(members.sparkSession)
    set_count = count("*")
    block_size = min(max(sets_per_task, FEWEST_SETS_PER_BLOCK), MOST_SETS_PER_BLOCK)
    load = greatest(
        set_count / block_size,
        least(set_count, F.sum("size") / MOST_SHINGLES_PER_BLOCK),
    )
    bounds = (
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.min("needed").alias("needed"),
    )
    return build_lookup(
        members.groupBy("family").agg(
            load.alias("load"), ceil(load).alias("parts"), *bounds
        ),
        ["family"],
    )


def _blocks(
    texts: DataFrame, members: Lookup, group_stats: Lookup, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute each member's full shingle set and hash-partition each group into blocks."""

    @arrow_udf("array<long>")
    def compute_shingles(column: pa.Array) -> pa.Array:
        return to_list_array(
            [
                shingles
                for chunk in slice_texts(column)
                for shingles in similarity.sets(chunk)
            ]
        )

    member_texts = join_sparse_lookup(texts, members, how="inner").dropDuplicates(
        TEXT_KEY
    )
    sets = materialize(
        member_texts.select(
            _node_key(), "family", "copies", compute_shingles("text").alias("elements")
        )
    )
    block_index = pmod(xxhash64("node"), col("parts")).alias("part")
    return attach(sets, group_stats).select(
        "family", block_index, "node", "copies", "elements"
    )


def _build_tiles(
    group_shingles: DataFrame, group_stats: Lookup, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per tile and block. ``asks`` marks the blocks on the probe side of the join."""
    stats_struct = struct("load", *group_stats.rows.drop("load").columns).alias("guest")
    with_stats = attach(group_shingles, group_stats).select("shingle", stats_struct)
    probe_group = col("guest")
    build_group = col("host")
    size_filters = [
        100 * left["largest"] >= similarity.percent * right["smallest"]
        for left, right in [(probe_group, build_group), (build_group, probe_group)]
    ]
    joined = with_stats.join(with_stats.withColumnRenamed("guest", "host"), "shingle")
    overlap_counts = (
        joined.filter((probe_group < build_group) & size_filters[0] & size_filters[1])
        .groupBy("guest", "host")
        .count()
    )
    group_pairs = overlap_counts.filter(
        col("count") >= greatest(probe_group["needed"], build_group["needed"])
    ).drop("count")

    def explode_blocks(group: Column) -> Column:
        return explode(sequence(lit(0), group["parts"] - 1))

    # Batch the probe blocks, using negative batch ids, to avoid replicating the whole build group for each.
    running_window = (
        Window.partitionBy("host.family")
        .orderBy("guest", "part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    batch_id = -1 - floor(
        F.sum(probe_group["load"] / probe_group["parts"]).over(running_window)
        / BLOCKS_PER_BATCH
    )
    probes = group_pairs.withColumn("part", explode_blocks(probe_group)).withColumn(
        "batch", batch_id
    )
    intra_group_probes = group_stats.rows.select(stats_struct).withColumn(
        "part", explode_blocks(probe_group)
    )
    probes = probes.unionByName(
        intra_group_probes.withColumns({"host": probe_group, "batch": col("part")})
    )

    # Rows for a large build group fan out here, so rebalance first to avoid skew.
    block_pairs = (
        probes.hint("rebalance")
        .withColumn("host_part", explode_blocks(build_group))
        .filter("batch <= host_part")
    )
    probe_block = struct(probe_group["family"].alias("family"), "part")
    build_block = struct(
        build_group["family"].alias("family"), col("host_part").alias("part")
    )
    tiles = block_pairs.select(
        struct(build_block.alias("host"), "batch").alias("tile"),
        probe_block.alias("asking"),
        explode(array(probe_block, build_block)).alias("block"),
    )
    return tiles.select(
        "tile", "block.*", (col("block") == col("asking")).alias("asks")
    ).distinct()


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Join a tile's probe blocks with its build block, or self-join a single-block tile."""
    elements = tile["elements"].combine_chunks()
    index = SetIndex(
        elements.flatten().to_numpy(),
        elements.value_lengths().to_numpy().astype(np.int64),
    )
    is_probe = tile["asks"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    is_self_join = is_probe.all()
    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for member, matches in index.answers(is_probe, percent):
        neighbors = matches[matches > member if is_self_join else ~is_probe[matches]]
        link_counts[member] += copy_counts[neighbors].sum()
        link_counts[neighbors] += copy_counts[member]
        should_merge = np.zeros(len(tile), bool)
        should_merge[roots[neighbors]] = True
        roots[should_merge[roots]] = roots[member]
    nodes = tile["node"].cast(pa.struct({"doc_id": pa.int64(), "version": pa.int32()}))
    return pa.table(
        {"node": nodes, "hub": nodes.take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def _node_key() -> Column:
    return struct(*TEXT_KEY).alias("node")
