"""Exact Jaccard similarity self-join over word shingles, using signature trees.

1. Count shingles across the corpus. Shingles that occur in exactly the same documents are merged
   into one weighted token, which reduces a near duplicate to a few tokens and keeps overlaps exact.
2. Deduplicate sets by tokens and size, since such sets are equally similar to every other set.
   This collapses exact duplicates as well as templated pages that differ in one field.
3. Apply prefix filtering: two similar sets must share one of their rarest tokens, so those tokens
   serve as blocking keys. Overlapping candidate groups are merged.
4. Delta-encode each set against its group's reference set, which leaves few tokens for a templated
   page. Split each group into task-sized tiles, starting with the sets closest to the reference.
5. Self-join each group's signature tree by dual-tree traversal: with DataFrames above the tile
   level, and inside tasks below it. Node pairs are pruned or accepted in bulk where bounds allow.
   The output is a spanning forest and a link count per set; the pairs are never materialized.
6. Compute the connected components of the forests to get the near-duplicate groups.

Sets that are deduplicated or accepted in bulk take linear time, however many there are. Sets just
too far from the reference for the bounds to guarantee a match leave their tile pairs unresolved.
They take quadratic time, distributed over one task per tile pair.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, shiftright, struct

from casemart.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    hash_sequences,
    mix64,
    run_bounds,
    run_ids,
    sum_runs,
)
from casemart.llm.parcels import RecordLayout, HashPartitioner
from casemart.llm.shards import ROW_BITS, Shards
from casemart.llm.signature_tree import FAN_OUT, Bitmaps, SignatureTree, similar_nodes
from casemart.llm.tasks import column, store, materialize_result
from casemart.llm.tile_tree import traverse_tiles
from casemart.llm.words import LOWER_CASED, Words
from casemart.operators.components import connected_components
from casemart.operators.lookup import lookup

# Target load per tile: its token count plus a fixed overhead per set. Keeps bitmaps under 100 MB.
TILE_LOAD = 1 << 18
_SET_LOAD = 64

# Number of bands used to order sets by the ratio of their overlap bound (`assured`) to their size.
_BANDS = 256

# `circle` identifies a posting list: the documents in a shard that contain a given shingle.
_REPORTS = RecordLayout(hash=np.uint64, circle=np.int32, holders=np.int32)
_TOKENS = RecordLayout(
    circle=np.int32, token=np.uint64, holders=np.int64, weight=np.int32
)
_SETS = (
    "node bigint, id bigint, size bigint, digest binary, links_twins boolean, prefix bigint, "
    "tokens array<bigint>, weights array<bigint>"
)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_waves: int = 3,
) -> DataFrame:
    """Return the ID, `n_shingles`, `component_id` and `n_links` of each row.

    Each document is represented by its set of `shingle_words`-word shingles, after splitting on
    ASCII whitespace and lowercasing A-Z. A shorter text is a single shingle. Two rows are linked if
    their Jaccard similarity is greater than or equal to `threshold`. `component_id` is the smallest
    ID in the row's connected component, and `n_links` counts the other rows directly linked to it.

    IDs must be integers. Rows with no words, null text or a null ID have no links, and a null ID
    gives a null component. Repeated rows count as duplicates. Other columns are ignored, texts are
    never truncated, and empty input gives empty output. The only approximation is that shingles are
    compared by 64-bit hash. The largest shuffle is split into at most `max_waves` waves.
    """
    texts_df = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    shards = Shards.of(texts_df, "id", "text")
    groups = _find_duplicate_groups(
        shards, "id", "text", shingle_words, threshold, max_waves
    )
    return groups.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        col("leader.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_waves: int = 3,
) -> DataFrame:
    """Keep one row per group found by `near_duplicate_groups`, preserving all columns.

    The row with the smallest ID is kept. If several rows share that ID, only one of them is kept.
    """
    shards = Shards.of(docs, id_column, text_column)

    def find_duplicates() -> DataFrame:
        groups = _find_duplicate_groups(
            shards, id_column, text_column, shingle_words, threshold, max_waves
        )
        duplicates = groups.filter("node <> leader.node")
        return duplicates.select(
            shiftright("node", ROW_BITS).alias("destination"), "node"
        )

    def filter_shard(
        shard: int, rows: pa.RecordBatch, duplicates: pa.Table
    ) -> pa.Table:
        keep_mask = np.ones(len(rows), bool)
        keep_mask[duplicates["node"].to_numpy() - (shard << ROW_BITS)] = False
        return pa.table(rows.filter(keep_mask))

    duplicates_df = materialize_result(docs.sparkSession, find_duplicates, "dropped")
    return shards.deliver(duplicates_df, filter_shard, docs.schema)


def _find_duplicate_groups(
    shards: Shards,
    id_column: str,
    text_column: str,
    length: int,
    share: float,
    max_waves: int,
) -> DataFrame:
    """Return each row's `node`, `id`, `size`, `n_links` and group representative (`leader`)."""
    threshold = Fraction(share).limit_denominator(1_000_000)
    if length < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    sets = _build_token_sets(
        shards, id_column, text_column, length, threshold, max_waves
    )

    candidates = sets.filter("digest IS NOT NULL")
    digest_groups = candidates.groupBy("digest", "links_twins").agg(
        F.min(struct("id", "node")).alias("first"), count("*").alias("copies")
    )
    digest_groups = store(digest_groups.select("*", "first.node"), "classes")
    distinct = store(
        candidates.join(digest_groups.select("node", "copies"), "node"), "distinct"
    )
    forests = store(_similarity_join(distinct, threshold), "forests")

    components = connected_components(forests.selectExpr("node AS a", "root AS b"))
    degrees = forests.groupBy("node").agg(F.sum("links").alias("links"))
    linked = digest_groups.join(components, "node", "left").join(
        degrees, "node", "left"
    )
    linked = linked.selectExpr(
        "digest",
        "first",
        "coalesce(component, node) AS component",
        "coalesce(links, 0) + IF(links_twins, copies - 1, 0) AS n_links",
    )
    linked = store(linked, "linked")
    leaders = store(
        linked.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )

    # Both sides of these joins are materialized so that Spark can split skewed partitions.
    by_digest = store(
        linked.join(leaders, "component").select("digest", "leader", "n_links"), "led"
    )
    row_cols = ["node", "id", "size"]
    singletons = sets.filter("digest IS NULL").selectExpr(
        *row_cols, "struct(id, node)", "0L"
    )
    leader_expr = "IF(n_links > 0, leader, struct(id, node)) AS leader"
    return (
        candidates.join(by_digest, "digest")
        .selectExpr(*row_cols, leader_expr, "n_links")
        .union(singletons)
    )


class _ShingleIndex:
    """Inverted index from each distinct shingle in a shard to its posting list of rows."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        words = Words(texts, LOWER_CASED)
        starts, hashes = words.windows(length)
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < length))
        short_hashes = [
            xxhash.xxh3_64_intdigest(words.phrase(*words.bounds[r : r + 2]))
            for r in short_rows
        ]
        hashes = np.concatenate([hashes, np.array(short_hashes, np.uint64)])
        order = np.argsort(hashes)
        hash_bounds = run_bounds(hashes[order])
        self.hashes = hashes[order[hash_bounds[:-1]]]

        rows = np.concatenate([words.text_of[starts], short_rows])[order]
        postings = np.sort(run_ids(hash_bounds) << ROW_BITS | rows)
        postings = postings[run_bounds(postings)[:-1]]
        self._rows = postings & (1 << ROW_BITS) - 1
        self._bounds = run_bounds(postings >> ROW_BITS)
        self.sizes = np.bincount(self._rows, minlength=len(texts))
        self.holders = np.diff(self._bounds)

        posting_hashes = sum_runs(mix64(self._rows), self._bounds)
        self.by_circle = np.argsort(posting_hashes)
        group_bounds = run_bounds(posting_hashes[self.by_circle])
        self.circles = run_ids(group_bounds)
        self._examples = self.by_circle[group_bounds[:-1]]

    def members(self, posting_list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flatten posting lists into parallel arrays: position in `posting_list_ids`, and row."""
        shingles = self._examples[posting_list_ids]
        counts = self.holders[shingles]
        rows = self._rows[
            np.repeat(self._bounds[shingles], counts) + concat_ranges(counts)
        ]
        return run_ids(sizes_to_offsets(counts)), rows


def _build_token_sets(
    shards: Shards,
    id_column: str,
    text_column: str,
    length: int,
    threshold: Fraction,
    waves: int,
) -> DataFrame:
    """Encode each row's shared shingles as weighted tokens. A shard emits each shingle once."""
    partitioner = HashPartitioner.for_text(
        shards.table.sparkSession, shards.text_bytes, waves
    )

    def emit_shingles(wave: int, shard: int, rows: pa.RecordBatch) -> pa.Table:
        index = _ShingleIndex(rows[text_column], length)
        in_wave = partitioner.wave(index.hashes[index.by_circle]) == wave
        hashes = index.hashes[index.by_circle[in_wave]]
        doc_freqs = index.holders[index.by_circle[in_wave]]
        return _REPORTS.pack(
            partitioner.bucket(hashes),
            shard,
            hash=hashes,
            circle=index.circles[in_wave],
            holders=doc_freqs,
        )

    def build_wave_tokens(wave: int) -> DataFrame:
        shingles = shards.map(partial(emit_shingles, wave), _REPORTS.ddl)
        return shingles.groupBy("destination").applyInArrow(
            _assign_token_ids, _TOKENS.ddl
        )

    def assemble_shard(shard: int, rows: pa.RecordBatch, parcels: pa.Table) -> pa.Table:
        index = _ShingleIndex(rows[text_column], length)
        return _assemble_sets(shard, rows[id_column], index, parcels, threshold)

    return store(
        shards.deliver(
            partitioner.run_waves(build_wave_tokens, "tokens"), assemble_shard, _SETS
        ),
        "sets",
    )


def _assign_token_ids(parcels: pa.Table) -> pa.Table:
    """Assign token IDs to shingles found in two or more rows, and route them back to their shards.

    A token ID is a hash of the shingle's posting list IDs across all shards.
    """
    records = _REPORTS.unpack(parcels)
    shards = _REPORTS.senders(parcels)
    order = np.argsort(records.hash)
    shard_counts = np.diff(run_bounds(records.hash[order]))
    order = order[
        np.repeat(shard_counts > 1, shard_counts) | (records.holders[order] > 1)
    ]
    shards = shards[order]
    posting_list_ids = records.circle[order]
    bounds = run_bounds(records.hash[order])
    shingle_idx = run_ids(bounds)
    doc_freqs = sum_runs(records.holders[order].astype(np.int64), bounds)[shingle_idx]
    tokens = sum_runs(hash_sequences(mix64(shards), mix64(posting_list_ids)), bounds)[
        shingle_idx
    ]

    order = np.lexsort((tokens, shards))
    bounds = run_bounds(shards[order], tokens[order])
    unique_idx = order[bounds[:-1]]
    return _TOKENS.pack(
        shards[unique_idx],
        circle=posting_list_ids[unique_idx],
        token=tokens[unique_idx],
        holders=doc_freqs[unique_idx],
        weight=np.diff(bounds),
    )


def _assemble_sets(
    shard: int,
    ids: pa.Array,
    index: _ShingleIndex,
    parcels: pa.Table,
    threshold: Fraction,
) -> pa.Table:
    """Build each row's token list, rarest first. Rows that cannot match get a null digest."""
    records = _TOKENS.unpack(parcels)
    order = np.lexsort((records.token.view(np.int64), records.holders))
    bounds = run_bounds(records.token[order])
    weights = sum_runs(records.weight[order].astype(np.int64), bounds)
    unique_idx = order[bounds[:-1]]
    token_idx, row_idx = index.members(records.circle[unique_idx])

    min_overlap = -(-index.sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(row_idx, weights[token_idx], len(ids)).astype(np.int64)
    slack = n_shared - min_overlap
    can_link = (
        (slack >= 0) & (index.sizes > 0) & ids.is_valid().to_numpy(zero_copy_only=False)
    )
    order = np.argsort(row_idx, kind="stable")
    order = order[can_link[row_idx[order]]]
    token_idx, row_idx, weights = (
        unique_idx[token_idx[order]],
        row_idx[order],
        weights[token_idx[order]],
    )
    bounds = sizes_to_offsets(np.bincount(row_idx, minlength=len(ids)))

    # A match can miss at most `slack` shared shingles, so it must contain a prefix token.
    cum_weights = sizes_to_offsets(weights)
    in_prefix = cum_weights[:-1] - cum_weights[bounds[row_idx]] <= slack[row_idx]

    # The intersection of two rows with the same digest is exactly their shared shingles.
    same_digest_union = 2 * index.sizes - n_shared
    nodes = (shard << ROW_BITS) + np.arange(len(ids))
    token_ids = records.token[token_idx].view(np.int64)
    digests = [
        (
            xxhash.xxh3_128_digest(token_ids[bounds[r] : bounds[r + 1]], size)
            if can_link[r]
            else None
        )
        for r, size in enumerate(index.sizes.tolist())
    ]
    to_list_array = partial(pa.ListArray.from_arrays, pa.array(bounds, pa.int32()))
    return pa.table(
        {
            "node": nodes,
            "id": ids.cast(pa.int64()),
            "size": index.sizes,
            "digest": pa.array(digests, pa.binary()),
            "links_twins": n_shared * threshold.denominator
            >= same_digest_union * threshold.numerator,
            "prefix": np.bincount(row_idx[in_prefix], minlength=len(ids)),
            "tokens": to_list_array(token_ids),
            "weights": to_list_array(weights),
        }
    )


def _similarity_join(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return spanning forests of the similarity graph: `node`, `root` and partial `links` count."""
    grouped_sets = store(sets.join(_assign_candidate_groups(sets), "node"), "placed")
    tiled = _assign_tiles(store(_delta_encode_sets(grouped_sets), "differences"))
    unresolved, accepted = traverse_tiles(tiled, threshold)

    def join_tile_pair(members: pa.Table) -> pa.Table:
        return _join_tiles(members, threshold)

    schema = "node bigint, root bigint, links bigint"
    return (
        unresolved.groupBy("group_id", "low", "high")
        .applyInArrow(join_tile_pair, schema)
        .union(accepted)
    )


def _delta_encode_sets(grouped_sets: DataFrame) -> DataFrame:
    """Encode each set as a delta from its reference set, giving missing tokens negative weights.

    A merged group's reference set is the tokens found in more than half of its `members`, so it is
    less than twice their mean length. Its total weight is `whole`. Unmerged groups have none.
    """
    merged = grouped_sets.filter("key IS NULL")
    tokens = merged.selectExpr(
        "family", "members", "inline(arrays_zip(tokens, weights))"
    )
    majority_tokens = (
        tokens.groupBy(*tokens.columns).count().filter("2 * count > members")
    )
    reference_sets = majority_tokens.groupBy("family").agg(
        expr("map_from_entries(collect_list(struct(tokens, weights))) AS text"),
        F.sum("weights").alias("whole"),
    )
    subtract_expr = "(token, own, usual) -> coalesce(own, 0) - coalesce(usual, 0)"
    delta_expr = (
        f"map_zip_with(map_from_arrays(tokens, weights), text, {subtract_expr})"
    )
    deltas = lookup(
        grouped_sets, store(reference_sets, "texts"), ["family"]
    ).withColumn(
        "differences", expr(f"map_filter({delta_expr}, (token, weight) -> weight <> 0)")
    )
    missing_expr = "aggregate(map_values(differences), 0L, (total, weight) -> total - least(weight, 0))"
    return deltas.selectExpr(
        *("node", "size", "copies", "struct(family, key) AS group_id"),
        "aggregate(weights, 0L, (total, weight) -> total + weight) AS shares",
        "coalesce(whole, 0) AS whole",
        f"coalesce(whole - 2 * {missing_expr}, 0) AS assured",
        "coalesce(map_keys(differences), tokens) AS tokens",
        "coalesce(map_values(differences), weights) AS weights",
    )


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Add a `tile` column from cumulative band loads, which avoids sorting a group's sets."""
    band_expr = f"floor({_BANDS} * greatest(assured, 0) / size)"
    banded = sets.withColumn("band", expr(band_expr))
    bands = banded.groupBy("group_id", "band").agg(
        expr(f"sum(size(tokens) + {_SET_LOAD}) load")
    )
    offset_expr = "sum(load) OVER (PARTITION BY group_id ORDER BY band DESC) - load"
    bands = store(bands.withColumn("before", expr(offset_expr)), "bands")
    tile = expr(f"(before + pmod(xxhash64(node), load)) div {TILE_LOAD}")
    tiled = lookup(banded, bands, ["group_id", "band"]).withColumn("tile", tile)
    return tiled.drop("band", "before", "load")


def _assign_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return each node's candidate groups and their tile counts. Similar sets always share a group.

    Sets are grouped by prefix token (`key`). Near duplicates share many keys, so overlapping groups
    are merged into one (`family`) that contains each set once. Groups are left unmerged whenever
    that shuffles fewer tokens, as it does for a long chain of small groups.
    """
    tiles_expr = f"ceil(load / {TILE_LOAD})"
    loads = sets.withColumn("load", F.size("tokens") + _SET_LOAD)
    postings = loads.selectExpr(
        "node", "load", "explode(slice(tokens, 1, int(prefix))) AS key"
    )
    groups = postings.groupBy("key").agg(
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        F.sum("load").alias("load"),
    )
    groups = groups.filter("first < last").selectExpr(
        "key", "first", f"{tiles_expr} AS tiles"
    )
    groups = store(groups, "groups")
    postings = store(postings.join(groups, "key"), "entries")

    components = connected_components(postings.selectExpr("node AS a", "first AS b"))
    members = postings.groupBy("node", "load").agg(
        collect_list(struct("key", "tiles")).alias("groups"),
        F.sum("tiles").alias("trips"),
    )
    members = store(members.join(components.toDF("node", "family"), "node"), "members")
    totals = members.groupBy("family").agg(
        count("*").alias("members"),
        F.sum("load").alias("load"),
        expr("sum(double(load) * trips) AS moved_apart"),
    )
    merged = totals.filter(f"double(load) * {tiles_expr} <= moved_apart").selectExpr(
        "family",
        "members",
        f"array(struct(bigint(NULL) AS key, {tiles_expr} AS tiles)) AS merged",
    )
    return members.join(store(merged, "families"), "family", "left").selectExpr(
        "node", "family", "members", "inline(coalesce(merged, groups))"
    )


def _join_tiles(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Join two tiles of a group, or self-join a single tile.

    Across unmerged groups, a pair is counted only in the group of its rarest shared token.
    """
    rows = members.combine_chunks().to_batches()[0]
    group, low, high, reference_weight = (
        rows[n][0].as_py() for n in ("group_id", "low", "high", "whole")
    )
    numeric_cols = ("tile", "node", "size", "copies", "assured")
    tile_ids, nodes, sizes, copies, overlap_bounds = (
        rows[name].to_numpy() for name in numeric_cols
    )
    bitmaps, signatures, excluded = _build_signatures(
        rows, reference_weight, group["key"]
    )
    weights = bitmaps.weigh(signatures)

    def build_tree(tile_id: int) -> tuple[np.ndarray, SignatureTree]:
        idx = np.flatnonzero(tile_ids == tile_id)
        idx = np.array(
            sorted(idx, key=lambda r: (overlap_bounds[r], signatures[r].tobytes())),
            np.int64,
        )
        return idx, SignatureTree(
            signatures[idx], sizes[idx], weights[idx], overlap_bounds[idx]
        )

    left_idx, left_tree = build_tree(low)
    right_idx, right_tree = (left_idx, left_tree) if low == high else build_tree(high)
    forest = _Forest(copies)
    for height, a, b in similar_nodes(
        left_tree, right_tree, bitmaps, threshold, excluded
    ):
        if len(a):
            forest.link(FAN_OUT**height, left_idx, a, right_idx, b)
    linked = np.flatnonzero(forest.links)
    roots = nodes[forest.roots[linked]]
    return pa.table(
        {"node": nodes[linked], "root": roots, "links": forest.links[linked]}
    )


def _build_signatures(
    rows: pa.RecordBatch, whole: int, key: int | None
) -> tuple[Bitmaps, np.ndarray, np.ndarray]:
    """Build bitmaps for the delta-encoded sets in `rows` and for the tokens that precede `key`."""
    token_ids, weights = (
        rows[name].flatten().to_numpy() for name in ("tokens", "weights")
    )
    row_idx = rows["tokens"].value_parent_indices().to_numpy()
    _, first_idx, token_idx, counts = np.unique_all(token_ids)
    key_positions = 0 if key is None else np.flatnonzero(token_ids == key)[row_idx]
    rarer_tokens = token_idx[np.arange(len(token_ids)) < key_positions]

    # One extra token represents the part of the reference set that all of these sets contain.
    weights = weights[first_idx]
    reference_tokens = np.flatnonzero(weights < 0)
    shared_weights = np.where((counts > 1) | (weights < 0), np.abs(weights), 0)
    bitmaps = Bitmaps(
        np.append(shared_weights, whole + weights[reference_tokens].sum())
    )
    reference_bitmap, excluded = (
        bitmaps.encode(1, np.zeros_like(tokens), tokens)[0]
        for tokens in (np.append(reference_tokens, len(weights)), rarer_tokens)
    )
    signatures = bitmaps.encode(len(rows), row_idx, token_idx)
    signatures ^= reference_bitmap
    return bitmaps, signatures, excluded


class _Forest:
    """Union-find over a task's sets, tracking each set's root and its number of linked rows."""

    def __init__(self, copies: np.ndarray) -> None:
        self.roots = np.arange(len(copies))
        self.links = np.zeros(len(copies), np.int64)
        self._copies = copies

    def link(
        self,
        width: int,
        ours: np.ndarray,
        a: np.ndarray,
        theirs: np.ndarray,
        b: np.ndarray,
    ) -> None:
        """Link every set in run `a[i]` of `ours` to every set in run `b[i]` of `theirs`."""
        left_heads = ours[a * width]
        right_heads = theirs[b * width]
        self.roots = _union_trees(self.roots, left_heads, right_heads)
        is_cross_run = left_heads != right_heads
        self._add(width, ours, a, self._rows(width, theirs)[b])
        self._add(
            width, theirs, b[is_cross_run], self._rows(width, ours)[a[is_cross_run]]
        )
        if not is_cross_run.all():
            in_clique = ours[np.isin(np.arange(len(ours)) // width, a[~is_cross_run])]
            self.links[in_clique] -= self._copies[in_clique]

    def _rows(self, width: int, sets: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self._copies[sets], np.arange(0, len(sets), width))

    def _add(
        self, width: int, sets: np.ndarray, runs: np.ndarray, link_counts: np.ndarray
    ) -> None:
        run_idx = np.arange(len(sets)) // width
        increments = np.zeros(len(sets), np.int64)
        np.add.at(increments, runs, link_counts)
        self.links[sets] += increments[run_idx]
        linked = np.flatnonzero(increments[run_idx])
        self.roots = _union_trees(
            self.roots, sets[linked], sets[run_idx[linked] * width]
        )


def _union_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the trees containing each pair `a[i]`, `b[i]` and return the root of every element."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
