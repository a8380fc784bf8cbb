"""Exact self-join of documents on the Jaccard similarity of their word shingles, using prefix trees.

1. Deduplicate identical shingle sets, so exact duplicates add no further work.
2. Sort shingles globally, rarest first. Shingles unique to one set are only counted, and a set with
   too many of them to reach the threshold is pruned. This eliminates most sets.
3. Partition the ordering into blocks: shingles with similar frequency that first occur in the same set.
   Similar sets share a shingle within their short prefixes, so each set is assigned to its prefix blocks.
4. Join each block using a trie, which finds the pairs whose first shared shingle is in that block.
   Large blocks are split into tiles of bounded size. Tiles return link counts and a spanning forest
   instead of materializing the pairs.
5. Counting links requires every tile of a block. Finding only the components uses a few tiles per slice
   to connect a large cluster of near-duplicates, then compares only the sets outside it with the rest.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from churnledger.functions.keyed_random import mix64
from churnledger.llm.batches import rechunk_batches
from churnledger.llm.components import connected_components
from churnledger.llm.documents import (
    SHINGLE_WORDS,
    select_id_and_text,
    exclude_doc_ids,
    wrap_rows,
)
from churnledger.llm.prefix_tree import PrefixTree
from churnledger.llm.ragged import Ragged, look_up, concat_ranges, is_run_start
from churnledger.llm.words import shingle_sets, tokenize_whitespace
from churnledger.operators.joins import lookup_join
from churnledger.runtime import checkpoint, get_shuffle_partitions

THRESHOLD = 0.8
SLICE_SETS = 2048

_SHINGLES_PER_SLICE_SET = 512
_BUCKET_SHINGLES = 2_000_000
_CHUNK_BYTES = 4 << 20
# A shingle that occurs in this many sets of one chunk may be a hot key, too frequent to count in one bucket.
_COMMON_MIN_CHUNK_FREQUENCY = 6
_MAX_COMMON_SHINGLES = 1 << 18
# Common shingles sort last: all other shingles have frequency bands below this one.
_FIRST_COMMON_BAND = 64


class _CommonShingles(NamedTuple):
    """The most frequent shingles, sorted by hash, and their block keys. These affect performance, not results."""

    shingles: np.ndarray
    blocks: np.ndarray


def jaccard_join(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    slice_sets: int = SLICE_SETS,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``n_rows``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents are linked when the
    Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and ``n_links`` counts directly linked documents, including
    exact duplicates. Each task processes two slices of about ``slice_sets`` sets; this setting does not
    affect the result.

    Text shorter than a shingle produces one shingle. Null or blank text has no shingles and no links.
    The ``n_rows`` rows that share a ``doc_id`` are treated as one document, using the largest shingle set.
    Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty input gives an empty result.
    """
    exact_threshold = _as_fraction(threshold)
    members, candidates = _build_members_and_candidates(
        documents, exact_threshold, shingle_words
    )
    tiles = _explode_to_tiles(
        candidates, _assign_slices(candidates, slice_sets), _all_slices()
    )
    links = checkpoint(_join_tiles(tiles, exact_threshold))

    link_stats = (
        links.groupBy("set_id")
        .agg(F.sum("partners").alias("partners"))
        .join(_find_component_roots(links), "set_id", "left")
    )
    return lookup_join(members, checkpoint(link_stats), ["set_id"], "left").select(
        "doc_id",
        "n_shingles",
        _component_id(),
        (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        "n_rows",
    )


def jaccard_components(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    slice_sets: int = SLICE_SETS,
) -> DataFrame:
    """Return the same rows as ``jaccard_join``, without the ``n_links`` column.

    Sets already known to be connected are not compared, so the cost of a large cluster of
    near-duplicates is linear rather than quadratic in its size.
    """
    exact_threshold = _as_fraction(threshold)
    members, candidates = _build_members_and_candidates(
        documents, exact_threshold, shingle_words
    )
    assignments = _assign_slices(candidates, slice_sets)
    roots = _find_component_roots(
        _join_tiles(
            _explode_to_tiles(candidates, assignments, _adjacent_slices()),
            exact_threshold,
        )
    )

    # Blocks with one or two slices need no second pass, as all their slices are adjacent.
    pending = assignments.select("set_id", inline("places")).filter("slices > 2")
    if pending.count():
        tiles = _explode_to_tiles(
            candidates,
            _assign_slices_by_component(pending, roots, slice_sets),
            _all_slices(),
        )
        roots = _find_component_roots(
            _join_tiles(tiles, exact_threshold).drop("partners").unionByName(roots)
        )
    return lookup_join(members, roots, ["set_id"], "left").select(
        "doc_id", "n_shingles", _component_id(), "n_rows"
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each connected component, preserving all columns.

    Rows that share a ``doc_id`` are deduplicated to one with the longest text. Rows with a null
    ``doc_id`` or no tokens have no links, so they are kept.
    """
    components = jaccard_components(documents, threshold, shingle_words)
    is_canonical = col("doc_id") == col("component_id")
    duplicates = checkpoint(
        components.filter(~is_canonical | (col("n_rows") > 1)).select(
            "doc_id", "component_id"
        )
    )
    unique_docs = exclude_doc_ids(documents, duplicates)
    repeated_ids = duplicates.filter(is_canonical).select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    versions = lookup_join(wrap_rows(documents, "doc_id"), repeated_ids, ["doc_id"])
    longest_version = max_by(
        "row", struct(length("row.text"), "row.text", to_json("row"))
    )
    return unique_docs.union(
        versions.groupBy("doc_id").agg(longest_version.alias("row")).select("row.*")
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_members_and_candidates(
    documents: DataFrame, threshold: Fraction, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the candidate sets for the similarity join."""
    texts = (
        select_id_and_text(documents)
        .filter(col("doc_id").isNotNull())
        .withColumn("text_hash", xxhash64("text"))
    )
    summaries = checkpoint(_summarise_shingle_sets(texts, shingle_words))
    rows = checkpoint(_assign_set_ids(summaries))
    members = rows.filter("is_counted")
    is_representative = col("is_counted") & (col("doc_id") == col("set_id"))
    sets = rows.filter(is_representative).select("set_id", "n_shingles", "copies")
    set_size = when(is_representative, col("n_shingles"))
    total_shingles, n_superseded = rows.agg(
        coalesce(F.sum(set_size), lit(0)), count_if("is_superseded")
    ).first()

    representatives = exclude_doc_ids(texts, members.filter(~is_representative))
    if n_superseded:
        version_keys = ["doc_id", "text_hash"]
        superseded = rows.filter("is_superseded").select(version_keys)
        representatives = lookup_join(
            representatives, superseded, version_keys, "left_anti"
        )
    n_buckets = max(
        get_shuffle_partitions(documents.sparkSession),
        total_shingles // _BUCKET_SHINGLES,
    )
    shared_shingles = _find_shared_shingles(
        representatives, shingle_words, _collect_common_shingles(summaries), n_buckets
    )
    return members, checkpoint(
        _select_candidates(shared_shingles, sets, threshold, n_buckets)
    )


def _summarise_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's set size and digest, and list its chunk's common shingles that first occur in that row."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _CHUNK_BYTES):
            sets = shingle_sets(tokenize_whitespace(chunk["text"]), shingle_words)
            digests = [
                xxhash.xxh3_128_digest(sets[row]) if size else None
                for row, size in enumerate(sets.sizes)
            ]
            sorted_hashes = np.sort(sets.values)
            lag = _COMMON_MIN_CHUNK_FREQUENCY - 1
            positions, common_idx = look_up(
                np.unique(
                    sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
                ),
                sets.values,
            )
            first_positions = np.sort(
                positions[np.unique(common_idx, return_index=True)[1]]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "n_shingles": sets.sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "common": sets.select(first_positions).to_arrow(),
                }
            )

    return texts.mapInArrow(
        summarise_batches,
        "doc_id long, text_hash long, n_shingles long, digest binary, common array<long>",
    )


def _assign_set_ids(summaries: DataFrame) -> DataFrame:
    """Add ``set_id`` (the smallest ``doc_id`` with the same shingle set) and ``copies`` (the set's document count)."""
    version_window = Window.partitionBy("doc_id").orderBy(
        desc("n_shingles"), "digest", "text_hash"
    )
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_columns = {
        "is_counted": row_number().over(version_window) == 1,
        "is_superseded": col("text_hash") != first("text_hash").over(version_window),
        "n_rows": count("*").over(unbounded_window),
    }
    rows = checkpoint(summaries.drop("common").withColumns(version_columns))
    duplicate_sets = (
        rows.filter("is_counted AND n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        lookup_join(rows, duplicate_sets, ["digest"], "left")
        .withColumns(
            {
                "set_id": coalesce("set_id", "doc_id"),
                "copies": coalesce("copies", lit(1)),
            }
        )
        .drop("digest")
    )


def _collect_common_shingles(summaries: DataFrame) -> _CommonShingles:
    occurrences = summaries.select("doc_id", explode("common").alias("shingle"))
    shingle_counts = occurrences.groupBy("shingle").agg(
        count("*").alias("chunks"), F.min("doc_id").alias("holder")
    )
    top_shingles = shingle_counts.orderBy(desc("chunks"), "holder", "shingle").limit(
        _MAX_COMMON_SHINGLES
    )
    shingles, chunk_counts, first_doc_ids = (
        column.to_numpy()
        for column in top_shingles.toArrow().sort_by("shingle").columns
    )
    return _CommonShingles(
        shingles, _block_keys(chunk_counts, first_doc_ids, _FIRST_COMMON_BAND)
    )


def _block_keys(
    frequencies: np.ndarray, first_doc_ids: np.ndarray, first_band: int = 0
) -> np.ndarray:
    """Build block keys with the log-frequency band in the high bits and the first document ID in the low bits."""
    bands = np.frexp(frequencies)[1].astype(np.int64) + first_band
    return (bands << 56) | (first_doc_ids & ((1 << 56) - 1))


def _find_shared_shingles(
    texts: DataFrame, shingle_words: int, common: _CommonShingles, n_buckets: int
) -> DataFrame:
    """Return postings and block keys for shingles that may occur in multiple sets, bucketed by document ID.

    Postings are first shuffled by shingle. Common shingles already have block keys, so their postings
    are spread across all buckets by document ID to avoid skew.
    """

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _CHUNK_BYTES):
            sets = shingle_sets(tokenize_whitespace(chunk["text"]), shingle_words)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sets.sizes)
            keys, (salted_positions, _) = sets.values.copy(), look_up(
                common.shingles, sets.values
            )
            keys[salted_positions] = doc_ids[salted_positions]
            yield _pack_by_bucket(
                keys, n_buckets, holders=doc_ids, shingles=sets.values
            )

    def filter_shared_shingles(bucket: pa.Table) -> pa.Table:
        shingles, doc_ids = _flatten_columns(bucket, "shingles", "holders")
        sorted_hashes = np.sort(shingles)
        positions, _ = look_up(
            np.union1d(sorted_hashes[~is_run_start(sorted_hashes)], common.shingles),
            shingles,
        )
        positions = positions[np.lexsort((doc_ids[positions], shingles[positions]))]
        positions = positions[is_run_start(shingles[positions], doc_ids[positions])]
        shingles = shingles[positions]
        doc_ids = doc_ids[positions]

        posting_lists = Ragged.of_runs(doc_ids, shingles)
        blocks = np.repeat(
            _block_keys(posting_lists.sizes, doc_ids[posting_lists.starts]),
            posting_lists.sizes,
        )
        salted_positions, common_idx = look_up(common.shingles, shingles)
        blocks[salted_positions] = common.blocks[common_idx]
        return pa.table(
            _pack_by_bucket(
                doc_ids, n_buckets, holders=doc_ids, shingles=shingles, blocks=blocks
            )
        )

    schema = "bucket int, holders array<long>, shingles array<long>"
    bucketed_postings = texts.select("doc_id", "text").mapInArrow(
        bucket_postings, schema
    )
    return _group_by_bucket(bucketed_postings, n_buckets).applyInArrow(
        filter_shared_shingles, f"{schema}, blocks array<long>"
    )


def _select_candidates(
    shared_shingles: DataFrame, sets: DataFrame, threshold: Fraction, n_buckets: int
) -> DataFrame:
    """Return the sets with enough shared shingles to reach the threshold, along with their prefix blocks."""

    def bucket_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in batch.column_names}
            yield _pack_by_bucket(columns["set_id"], n_buckets, **columns)

    def build_candidates(postings: pa.Table, set_stats: pa.Table) -> pa.Table:
        doc_ids, shingles, blocks = _flatten_columns(
            postings, "holders", "shingles", "blocks"
        )
        set_ids, sizes, copies = _flatten_columns(
            set_stats, "set_id", "n_shingles", "copies"
        )
        order = np.lexsort((blocks, doc_ids))
        postings_by_doc = Ragged.of_runs(order, doc_ids[order])
        rows, runs = look_up(doc_ids[order[postings_by_doc.starts]], set_ids)
        min_overlaps = -(-sizes[rows] * threshold.numerator // threshold.denominator)
        prefix_lengths = postings_by_doc.sizes[runs] - min_overlaps + 1
        rows, runs, prefix_lengths = (
            values[prefix_lengths > 0] for values in (rows, runs, prefix_lengths)
        )

        candidates = postings_by_doc.take(runs)
        prefixes = Ragged.of_sizes(
            blocks[candidates.values[concat_ranges(candidates.starts, prefix_lengths)]],
            prefix_lengths,
        )
        return pa.table(
            {
                "set_id": set_ids[rows],
                "n_shingles": sizes[rows],
                "copies": copies[rows],
                "blocks": candidates.holding(blocks[candidates.values]).to_arrow(),
                "shingles": candidates.holding(shingles[candidates.values]).to_arrow(),
                "prefix_blocks": prefixes.distinct().to_arrow(),
            }
        )

    bucketed_sets = sets.mapInArrow(
        bucket_sets,
        "bucket int, set_id array<long>, n_shingles array<long>, copies array<long>",
    )
    return (
        _group_by_bucket(shared_shingles, n_buckets)
        .cogroup(_group_by_bucket(bucketed_sets, n_buckets))
        .applyInArrow(
            build_candidates,
            "set_id long, n_shingles long, copies long, blocks array<long>, shingles array<long>, "
            "prefix_blocks array<long>",
        )
    )


def _pack_by_bucket(
    keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack columns into one row of arrays per hash bucket of ``keys``, which shuffles far faster than a row per value."""
    buckets = (mix64(keys.view(np.uint64)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    runs = Ragged.of_runs(order, buckets[order])
    arrays = {
        name: runs.holding(values[order]).to_arrow() for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[runs.starts]].astype(np.int32), **arrays}
    )


def _group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    return df.repartitionById(n_buckets, "bucket").groupBy("bucket")


def _flatten_columns(bucket: pa.Table, *names: str) -> list[np.ndarray]:
    return [Ragged.from_arrow(bucket[name]).values for name in names]


def _assign_slices(candidates: DataFrame, slice_sets: int) -> DataFrame:
    """Assign each set to a slice in every prefix block it shares with another set.

    Each entry in ``places`` includes the set's slice index (``own``) and the block's slice count (``slices``).
    """
    weight = greatest(lit(1), F.size("shingles") / _SHINGLES_PER_SLICE_SET)
    entries = candidates.select(
        "set_id", weight.alias("weight"), explode("prefix_blocks").alias("block")
    )
    block_stats = entries.groupBy("block").agg(
        count("*").alias("sets"), F.sum("weight").alias("weight")
    )
    n_slices = _num_slices(col("sets"), col("weight"), slice_sets)
    shared_entries = lookup_join(
        entries,
        block_stats.filter("sets > 1").select("block", n_slices.alias("slices")),
        ["block"],
    )
    return _collect_assignments_by_set(
        shared_entries.withColumn("own", _hash_to_slice("slices"))
    )


def _assign_slices_by_component(
    entries: DataFrame, roots: DataFrame, slice_sets: int
) -> DataFrame:
    """Assign slices so that all pairs in a block are compared, except those within its largest component.

    That component's sets go in the block's last slices and are compared only with the preceding ``slices``.
    """
    entries_with_roots = lookup_join(entries, roots, ["set_id"], "left")
    entries = checkpoint(
        entries_with_roots.select("set_id", "block", "weight", _component_id())
    )
    component_sizes = entries.groupBy("block", "component_id").agg(
        count("*").alias("sets"), F.sum("weight").alias("weight")
    )
    largest = F.max(struct("weight", "sets", "component_id"))
    block_stats = component_sizes.groupBy("block").agg(
        largest["component_id"].alias("largest_id"),
        _num_slices(largest["sets"], largest["weight"], slice_sets).alias("inside"),
        _num_slices(
            F.sum("sets") - largest["sets"],
            F.sum("weight") - largest["weight"],
            slice_sets,
        ).alias("outside"),
    )
    is_in_largest = col("component_id") == col("largest_id")
    slice_columns = {
        "own": when(is_in_largest, col("outside") + _hash_to_slice("inside")).otherwise(
            _hash_to_slice("outside")
        ),
        "slices": col("outside") + when(is_in_largest, 0).otherwise(col("inside")),
    }
    return _collect_assignments_by_set(
        lookup_join(entries, block_stats.filter("outside > 0"), ["block"]).withColumns(
            slice_columns
        )
    )


def _collect_assignments_by_set(entries: DataFrame) -> DataFrame:
    assignment = struct("block", "own", "slices", "weight")
    return checkpoint(
        entries.groupBy("set_id").agg(collect_list(assignment).alias("places"))
    )


def _num_slices(n_sets: Column, weight: Column, slice_sets: int) -> Column:
    return least(n_sets, ceil(weight / slice_sets)).cast("int")


def _hash_to_slice(slice_count_col: str) -> Column:
    return pmod(F.hash("set_id"), slice_count_col)


def _all_slices() -> Column:
    return sequence(lit(0), col("slices") - 1)


def _adjacent_slices() -> Column:
    """Return a set's own slice, plus its parent and children in a binary tree of the block's slices."""
    own_slice = col("own")
    adjacent = array_distinct(
        array(own_slice, shiftright(own_slice, 1), 2 * own_slice, 2 * own_slice + 1)
    )
    return F.filter(adjacent, lambda other_slice: other_slice < col("slices"))


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each ``set_id`` to ``root_id``, the smallest ID in its component. The roots themselves are omitted."""
    return connected_components(links.select("set_id", "root_id")).toDF(
        "set_id", "root_id"
    )


def _component_id() -> Column:
    return coalesce("root_id", "set_id").alias("component_id")


def _explode_to_tiles(
    candidates: DataFrame, assignments: DataFrame, slices_to_compare: Column
) -> DataFrame:
    """Replicate each set to all of its tiles. A tile pairs two slices of a block, or a slice with itself."""
    columns = ["set_id", "n_shingles", "copies", "blocks", "shingles"]
    assigned_sets = lookup_join(
        candidates.select(columns), assignments, ["set_id"]
    ).select(*columns, inline("places"))
    own_slice = col("own")
    other_slice = col("other")
    return assigned_sets.withColumn("other", explode(slices_to_compare)).select(
        *columns,
        "block",
        least(own_slice, other_slice).alias("stored_slice"),
        greatest(own_slice, other_slice).alias("probing_slice"),
        (own_slice <= other_slice).alias("is_stored"),
        (own_slice >= other_slice).alias("is_probing"),
    )


def _join_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked set's matching document count and smallest connected set ID within each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        set_ids, sizes, copies, is_stored, is_probing = (
            tile[name].to_numpy()
            for name in ("set_id", "n_shingles", "copies", "is_stored", "is_probing")
        )
        paths, block_ranks = _paths(tile)
        roots = set_ids.copy()
        link_counts = np.zeros_like(copies)
        tree = PrefixTree(paths, sizes, np.flatnonzero(is_stored))
        for row, matches in tree.similar(
            np.flatnonzero(is_probing), threshold, block_ranks
        ):
            # When a slice is joined with itself, skip self-matches and count each pair only once.
            matches = matches[matches > row] if is_probing[row] else matches
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            if (roots[matches] != roots[row]).any():
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table(
            {"set_id": set_ids, "root_id": roots, "partners": link_counts}
        ).filter(link_counts > 0)

    by_tile = tiles.groupBy("block", "stored_slice", "probing_slice")
    return by_tile.applyInArrow(join_tile, "set_id long, root_id long, partners long")


def _paths(tile: pa.Table) -> tuple[Ragged, range]:
    """Return the tile's sets as ascending ranks under the global shingle ordering, and its block's rank range."""
    shingles = Ragged.from_arrow(tile["shingles"])
    blocks = Ragged.from_arrow(tile["blocks"]).values
    order = np.lexsort((shingles.values, blocks))
    is_first_occurrence = is_run_start(shingles.values[order])
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_first_occurrence) - 1
    block_by_rank = blocks[order[is_first_occurrence]]
    block = tile["block"][0].as_py()
    block_ranks = range(
        np.searchsorted(block_by_rank, block),
        np.searchsorted(block_by_rank, block, "right"),
    )
    return shingles.holding(ranks).distinct(), block_ranks
