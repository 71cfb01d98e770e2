"""Near-duplicate detection with a MinHash LSH forest, verifying each match on full shingle sets.

1. Documents with identical shingle sets are collapsed into one equivalence class, so that exact
   duplicates add no further work.
2. Each tree of the forest sorts the classes by their MinHash signature, read from a different
   offset. Adjacent entries have the longest common prefixes. Dense regions (LSH buckets) are split
   into deeper leaves than sparse ones, and each class is paired with its predecessor and with the
   first entry of its leaf. A few verified candidates per class connect a cluster of any size in
   linear time.
3. Regions that still contain multiple components are then searched exhaustively, in tiles of
   bounded size, for cross-component pairs only. This recovers any matches that step 2 skipped.
   Regions inflated by a common passage are first pruned of members that have too many unshared
   shingles to match another component.

Texts are shuffled only for pairs that pass the parity bitmap prefilter.

Every input row appears in the output, including duplicates. Rows with a null id, a null text or no
words never match. Rows with the same id but different texts may share their matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    struct,
    xxhash64,
)

from smeltery.llm.arrays import lengths_to_offsets, segment_ids
from smeltery.llm.shingles import REGION_DEPTH, SKETCH_SCHEMA, ParityBitmaps, Similarity
from smeltery.llm.workers import map_batches, map_texts, sanitize_text
from smeltery.operators.graph import connected_components
from smeltery.operators.joins import Lookup, join_lookups, semi_join
from smeltery.operators.ordering import top_n_per_group
from smeltery.operators.reshape import repeat_rows
from smeltery.session import materialize, materialize_only

LEAF_SIZE = 8
CANDIDATES_PER_CLASS = 4
BLOCK_SIZE = 256

# Number of additional MinHash values, one byte from each, used to sort entries within a region.
_PATH_DEPTH = 7
# A region is large if it has more than this many blocks outside its largest component.
_LARGE_REGION_BLOCKS = 4


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    proposals: int = CANDIDATES_PER_CLASS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each connected component is identified by its smallest id, and that document is kept.
    ``proposals`` and ``block_size`` balance work across steps and tasks without changing the result.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    build_clusters = partial(
        _cluster_near_duplicates, texts, similarity, proposals, block_size
    )
    return materialize_only(docs.sparkSession, build_clusters)


def _cluster_near_duplicates(
    texts: DataFrame, similarity: Similarity, proposals: int, block_size: int
) -> DataFrame:
    sketch = map_texts(similarity.sketch, "text", SKETCH_SCHEMA)
    sketches = materialize(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    members = _assign_equivalence_classes(sketches)
    classes = _select_representatives(sketches, members)
    entries = materialize(_find_neighbours(classes, similarity))
    classes = materialize(semi_join(classes, entries, ("id", "id")).distinct())

    candidates = _prefilter_pairs(
        _sample_candidate_pairs(entries, proposals), classes, similarity
    )
    initial_roots = connected_components(_verify_pairs(candidates, texts, similarity))

    unresolved = _find_unresolved_entries(
        _with_component(entries, "id", initial_roots), block_size
    )
    tiles = _tiles(_prune_large_regions(unresolved, texts, similarity, block_size))
    merged_roots = connected_components(
        _verify_pairs(
            _find_cross_component_pairs(tiles, classes, similarity), texts, similarity
        )
    )

    resolved = _with_component(
        _with_component(members, "class", initial_roots), "component", merged_roots
    )
    return resolved.selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "id <=> component AS kept",
    )


def _assign_equivalence_classes(sketches: DataFrame) -> DataFrame:
    """Assign each row a ``class``: the smallest id among rows with the same shingle set."""
    rows = sketches.selectExpr(
        "id", "size", "if(size > 0 AND id IS NOT NULL, hex(digest), NULL) AS digest"
    )
    id_ranges = rows.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicates = Lookup.compute(
        id_ranges.filter("first < last"), col("digest"), ["first"], unique=True
    )
    return join_lookups(rows, (col("digest"), duplicates)).selectExpr(
        "id", "size", "coalesce(first, id) AS class"
    )


def _select_representatives(sketches: DataFrame, members: DataFrame) -> DataFrame:
    """Return the sketches of class representatives that have at least one shingle."""
    duplicates = (
        members.groupBy("id")
        .agg(expr("every(class < id) AS is_copy"))
        .filter("is_copy")
    )
    flagged = join_lookups(
        sketches, ("id", Lookup.compute(duplicates, "id", ["is_copy"], unique=True))
    )
    representatives = flagged.filter("is_copy IS NULL AND size > 0 AND id IS NOT NULL")
    return representatives.select("id", "size", "signature", "parity")


def _with_component(rows: DataFrame, node: str, roots: Lookup) -> DataFrame:
    joined = join_lookups(rows, (node, roots))
    return joined.withColumn("component", coalesce("root", node)).drop("root")


def _find_neighbours(classes: DataFrame, similarity: Similarity) -> DataFrame:
    """Sort all trees at once and return the entries that may share a region, with ``partners``."""
    minhash_exprs = [
        f"signature[(tree * {REGION_DEPTH} + {depth}) % {similarity.trees * REGION_DEPTH}]"
        for depth in range(REGION_DEPTH + _PATH_DEPTH)
    ]
    path_exprs = [
        f"shiftleft({minhash} & 255L, {8 * byte_index})"
        for byte_index, minhash in enumerate(reversed(minhash_exprs[REGION_DEPTH:]))
    ]
    entries = classes.selectExpr(
        "id", "signature", f"explode(sequence(0, {similarity.trees - 1})) AS tree"
    )
    entries = entries.selectExpr(
        f"xxhash64(tree, {', '.join(minhash_exprs[:REGION_DEPTH])}) AS region",
        f"{' | '.join(path_exprs)} AS path",
        "id",
        "tree",
    )
    schema = "region long, tree int, id long, partners array<long>"
    return map_batches(
        entries.orderBy("region", "path", "id"), _pair_neighbours, schema
    )


def _pair_neighbours(entries: pa.RecordBatch) -> Iterator[dict]:
    regions, paths, ids = (
        entries[name].to_numpy() for name in ("region", "path", "id")
    )
    is_region_start = np.concatenate([[True], regions[1:] != regions[:-1]])
    leaf_starts = find_leaf_starts(is_region_start, paths, LEAF_SIZE)
    partners = np.column_stack(
        [np.where(is_region_start, ids, np.roll(ids, 1)), ids[leaf_starts]]
    )
    is_shared = ~(is_region_start & np.roll(is_region_start, -1))
    # The first and last regions may continue in adjacent batches.
    is_shared[[0, -1]] = True
    shared = entries.filter(is_shared)
    lists = pa.ListArray.from_arrays(
        2 * np.arange(len(shared) + 1), partners[is_shared].ravel()
    )
    yield {name: shared[name] for name in ("region", "tree", "id")} | {
        "partners": lists
    }


def find_leaf_starts(
    is_region_start: np.ndarray, paths: np.ndarray, leaf_size: int
) -> np.ndarray:
    """Return the start index of each entry's leaf. Entries must be sorted.

    A leaf is the shortest prefix shared by at most ``leaf_size`` entries. If more entries than that
    share a full path, they are split into chunks of that size.
    """
    is_leaf_start = is_region_start.copy()
    positions = np.arange(len(paths))
    diffs = paths ^ np.roll(paths, 1)
    splits = [
        diffs >> (8 * (_PATH_DEPTH - depth)) != 0 for depth in range(1, _PATH_DEPTH + 1)
    ]
    for is_split in [*splits, positions % leaf_size == 0]:
        leaf_ids = np.cumsum(is_leaf_start)
        is_leaf_start |= is_split & (np.bincount(leaf_ids)[leaf_ids] > leaf_size)
    return np.maximum.accumulate(positions * is_leaf_start)


def _sample_candidate_pairs(entries: DataFrame, proposals: int) -> DataFrame:
    """Sample a few neighbours per class. Random selection keeps large clusters connected."""
    pairs = entries.selectExpr("id", "explode(partners) AS partner").filter(
        "id != partner"
    )
    random_order = [xxhash64("id", "partner")]
    sampled = top_n_per_group(pairs.distinct(), ["id"], random_order, proposals, "turn")
    canonical = sampled.selectExpr(
        "least(id, partner) AS one", "greatest(id, partner) AS other"
    )
    return canonical.distinct()


def _join_pair_attributes(pairs: DataFrame, attrs: DataFrame) -> DataFrame:
    """Join ``attrs`` on the ids ``one`` and ``other``, prefixing its columns with those names."""
    for side in ("one", "other"):
        renamed = attrs.toDF(
            *(side if name == "id" else f"{side}_{name}" for name in attrs.columns)
        )
        pairs = pairs.join(renamed.hint("merge"), side)
    return pairs


def _prefilter_pairs(
    pairs: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs that pass the parity bitmap prefilter, as edges between classes."""

    def filter_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        parities = ParityBitmaps(
            pa.concat_arrays([batch["one_parity"], batch["other_parity"]])
        )
        left = np.arange(batch.num_rows)
        sizes = batch["one_size"].to_numpy() + batch["other_size"].to_numpy()
        may_match = similarity.allows(
            parities.least_difference(left, left + len(left)), sizes
        )
        yield {side: batch[side].filter(may_match) for side in ("one", "other")}

    pair_sketches = _join_pair_attributes(pairs, classes.select("id", "size", "parity"))
    candidates = map_batches(pair_sketches, filter_batch, "one long, other long")
    return candidates.selectExpr("one", "other", "other AS node", "one AS root")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node`` to ``root`` edges for pairs whose full shingle sets are similar enough."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        # The last join sorts the pairs by one side, so that side's shingle set is usually cached.
        get_shingles = lru_cache(maxsize=2)(similarity.shingle_set)
        set_pairs = (
            (get_shingles(right.as_py()), get_shingles(left.as_py()))
            for left, right in zip(batch["one_text"], batch["other_text"])
        )
        is_match = [
            similarity.allows(len(a ^ b), len(a) + len(b)) for a, b in set_pairs
        ]
        yield {side: batch[side].filter(is_match) for side in ("node", "root")}

    pairs = materialize(pairs)
    if pairs.isEmpty():
        return pairs
    candidate_ids = pairs.selectExpr("explode(array(one, other)) AS id")
    candidate_texts = semi_join(texts, candidate_ids, ("id", "id"))
    candidate_texts = materialize(
        candidate_texts.select(
            "id", sanitize_text("text").cast("binary").alias("text")
        ).distinct()
    )
    return map_batches(
        _join_pair_attributes(pairs, candidate_texts),
        verify_batch,
        "node long, root long",
    )


def _find_unresolved_entries(entries: DataFrame, block_size: int) -> DataFrame:
    """Return the entries of regions that contain multiple components.

    Adds the region's ``largest`` component and the number of blocks needed inside and outside it.
    """
    entries = materialize(
        entries.select("region", "tree", "id", "component").distinct()
    )
    component_sizes = entries.groupBy("region", "component").count()
    regions = component_sizes.groupBy("region").agg(
        expr("max_by(component, count) AS largest"),
        expr(f"ceil((sum(count) - max(count)) / {block_size:d}) AS outer_blocks"),
        expr(f"ceil(max(count) / {block_size:d}) AS inner_blocks"),
    )
    columns = ["largest", "outer_blocks", "inner_blocks"]
    unresolved = Lookup.compute(
        regions.filter("outer_blocks > 0"), "region", columns, unique=True
    )
    return join_lookups(entries, ("region", unresolved)).filter("largest IS NOT NULL")


def _prune_large_regions(
    undecided: DataFrame, texts: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Drop members of large regions that cannot match any other component in those regions.

    Similarity is highest for a partner with exactly the member's shingles found in other components.
    """
    is_large = col("outer_blocks") > _LARGE_REGION_BLOCKS
    large_region_entries = undecided.filter(is_large).select("id", "component")
    if large_region_entries.isEmpty():
        return undecided
    members = Lookup.compute(
        large_region_entries.distinct(), "id", ["component"], unique=True
    )
    texts = (
        join_lookups(texts, ("id", members)).filter("component IS NOT NULL").distinct()
    )
    shingle_sets = texts.withColumn(
        "shingles", map_texts(similarity.hashed_shingles, "text", "array<long>")
    )
    shingles = materialize(
        shingle_sets.selectExpr(
            "id",
            "component",
            "size(shingles) AS size",
            "explode_outer(shingles) AS shingle",
        )
    )

    flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS is_shared")
    )
    shared = Lookup.compute(
        flags.filter("is_shared"), "shingle", ["is_shared"], unique=True
    )
    counts = (
        join_lookups(shingles, ("shingle", shared))
        .groupBy("id", "size")
        .agg(count("is_shared").alias("shared"))
    )
    may_match = similarity.allows(expr("size - shared"), expr("size + shared"))
    flagged = join_lookups(
        undecided, ("id", Lookup.of_keys(counts.filter(may_match), "id", "may_link"))
    )
    return _find_unresolved_entries(
        flagged.filter(~is_large | col("may_link")), block_size
    )


def _tiles(undecided: DataFrame) -> DataFrame:
    """Hash-partition each region's entries into blocks, and pair them as ``low`` and ``high``.

    The largest component is assigned the last blocks, which are never paired with each other.
    """
    inner_block = "outer_blocks + pmod(xxhash64(id), inner_blocks)"
    columns = ["region", "tree", "id", "component"]
    with_blocks = undecided.selectExpr(
        *columns,
        f"if(component = largest, {inner_block}, pmod(xxhash64(id), outer_blocks)) AS block",
        "outer_blocks + if(component = largest, 0, inner_blocks) AS partners",
    )
    return repeat_rows(with_blocks, "partners", "partner").selectExpr(
        *columns,
        "block",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )


def _find_cross_component_pairs(
    tile_entries: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each tile's cross-component candidate pairs, as edges between their components."""
    member = struct("id", "component", "block", "size", "signature", "parity")
    tiles = (
        tile_entries.join(classes.hint("merge"), "id")
        .groupBy("region", "tree", "low", "high")
        .agg(collect_list(member).alias("members"))
        .selectExpr("tree", "low = high AS is_diagonal", "members")
    )
    schema = "one long, other long, node long, root long"
    return map_batches(tiles, partial(_search_tiles, similarity), schema)


def _search_tiles(similarity: Similarity, tiles: pa.RecordBatch) -> Iterator[dict]:
    """Compare each tile's members at increasing index distances, vectorized across all tiles."""
    members = tiles["members"].flatten()
    ids, roots, blocks, sizes = (
        members.field(name).to_numpy() for name in ("id", "component", "block", "size")
    )
    signatures = (
        members.field("signature")
        .flatten()
        .to_numpy()
        .reshape(len(ids), -1, REGION_DEPTH)
    )
    parities = ParityBitmaps(members.field("parity"))
    offsets = lengths_to_offsets(tiles["members"].value_lengths().to_numpy())
    tile_ids = segment_ids(offsets)
    tile_ends = offsets[1:][tile_ids]
    trees = tiles["tree"].to_numpy()[tile_ids]
    is_diagonal = tiles["is_diagonal"].to_numpy(zero_copy_only=False)[tile_ids]

    active = np.arange(len(ids))
    for step in range(1, np.diff(offsets).max()):
        left = active = active[active + step < tile_ends[active]]
        should_compare = is_diagonal[left] | (blocks[left] != blocks[left + step])
        left = left[should_compare & (roots[left] != roots[left + step])]
        min_difference = parities.least_difference(left, left + step)
        left = left[similarity.allows(min_difference, sizes[left] + sizes[left + step])]
        # A pair can collide in many trees, so deduplicate by emitting it only from the first.
        first_tree = (
            (signatures[left] == signatures[left + step]).all(axis=2).argmax(axis=1)
        )
        left = left[first_tree == trees[left]]
        if len(left):
            root, node = np.sort([roots[left], roots[left + step]], axis=0)
            yield {
                "one": ids[left],
                "other": ids[left + step],
                "node": node,
                "root": root,
            }
