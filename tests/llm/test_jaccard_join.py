"""Tests for the prefix-tree Jaccard join, validated against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from churnledger.llm.components import connected_components
from churnledger.llm.jaccard_join import (
    _join_tiles,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from churnledger.llm.prefix_tree import PrefixTree
from churnledger.llm.queries import near_duplicate_groups
from churnledger.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from churnledger.llm.ragged import Ragged
from churnledger.runtime import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    documents,
    hypothesis_settings,
    generate_text,
    shingles,
    words,
)
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, settings


def brute_force_jaccard_clusters(texts, threshold):
    sets = [shingles(text) for text in texts]
    adjacency = [
        [
            j
            for j, right in enumerate(sets)
            if j != i and left and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(sets)
    ]
    labels, previous = list(range(len(sets))), None
    while labels != previous:
        previous, labels = labels, [
            min(labels[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (i, len(sets[i]), labels[i], len(adjacency[i]), 1) for i in range(len(sets))
    ]


def generate_near_duplicates(n_texts, seed):
    """Generate texts by applying small random edits to a few base texts, many with shared boilerplate."""
    rng = random.Random(seed)
    boilerplate = words(40, "boilerplate")
    texts = [
        words(size, size) + boilerplate * (size % 2)
        for size in (1, 3, 4, 9, 60, 61, 200)
    ]
    while len(texts) < n_texts:
        edited = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randint(0, 3)] = words(
                rng.randint(0, 2), rng.random()
            )
        texts.append(edited)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@hypothesis_settings(200)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_similar_pairs_are_emitted_exactly_once_across_rank_ranges(sets, threshold):
    ranks = [sorted(30 * rank for rank in shared) for shared, _ in sets]
    paths = Ragged.of_sizes(
        np.concatenate(ranks), np.array([len(path) for path in ranks])
    )
    sizes = paths.sizes + [n_unique for _, n_unique in sets]
    rows = np.arange(len(sets))
    tree = PrefixTree(paths, sizes, rows)
    pairs = [
        (row, match)
        for rank_range in (range(31), range(31, 100), range(100, 300))
        for row, matches in tree.similar(rows, threshold, rank_range)
        for match in matches
    ]
    overlaps = {(i, j): len({*ranks[i]} & {*ranks[j]}) for i in rows for j in rows}
    assert sorted(pairs) == [
        (i, j)
        for (i, j), n in overlaps.items()
        if n >= threshold * int(sizes[i] + sizes[j] - n)
    ]


def test_jaccard_join_matches_brute_force(spark):
    texts = generate_near_duplicates(400, seed=1)
    assert_rows_equal(
        jaccard_join(documents(spark, texts)),
        brute_force_jaccard_clusters(texts, Fraction(4, 5)),
    )


def test_jaccard_join_matches_brute_force_with_small_tiles_and_broadcast_disabled(
    spark,
):
    texts = generate_near_duplicates(120, seed=2)
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = jaccard_join(
            documents(spark, texts).repartition(5), threshold=0.7, slice_sets=8
        )
        assert_rows_equal(
            joined_df, brute_force_jaccard_clusters(texts, Fraction(7, 10))
        )


def test_jaccard_components_match_brute_force(spark):
    texts = generate_near_duplicates(200, seed=3)
    expected = [
        (doc_id, size, component, 1)
        for doc_id, size, component, _, _ in brute_force_jaccard_clusters(
            texts, Fraction(4, 5)
        )
    ]
    assert_rows_equal(
        jaccard_components(documents(spark, texts), slice_sets=1), expected
    )


def test_jaccard_components_limit_replication_across_tiles(spark, monkeypatch):
    tile_row_counts = []

    def join_tiles_spy(tiles, threshold):
        tile_row_counts.append(tiles.count())
        return _join_tiles(tiles, threshold)

    monkeypatch.setattr("churnledger.llm.jaccard_join._join_tiles", join_tiles_spy)
    texts = [f"{generate_text(60, 'original')} {i}" for i in range(1000)]
    components_df = jaccard_components(documents(spark, texts), slice_sets=20)
    assert_rows_equal(components_df.groupBy("component_id").count(), [(0, len(texts))])
    assert sum(tile_row_counts) <= 4 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    first = words(104, "first")
    second = words(104, "second")
    texts = [" ".join(text) for text in (first, first[:84], second, second[:83])] + [
        " \n".join(first).upper()
    ]
    assert_rows_equal(
        jaccard_join(documents(spark, texts)).drop("n_rows"),
        [(0, 100, 0, 2), (1, 80, 0, 2), (2, 100, 2, 0), (3, 79, 3, 0), (4, 100, 0, 2)],
    )


def test_jaccard_join_handles_edge_case_rows(spark, odd_documents):
    extra_df = documents(
        spark, [(9, LONG_TEXT + " more"), (10, "x"), (10, generate_text(9, "larger"))]
    )
    n_long_shingles = len(shingles(LONG_TEXT))
    assert_rows_equal(
        jaccard_join(odd_documents.unionByName(extra_df, allowMissingColumns=True)),
        [
            *((doc_id, 0, doc_id, 0, 1) for doc_id in (1, 2, 3)),
            (4, 1, 4, 0, 1),
            (5, 1, 5, 0, 1),
            (6, n_long_shingles, 6, 1, 1),
            (9, n_long_shingles + 1, 6, 1, 1),
            (7, 36, -8, 1, 2),
            (-8, 36, -8, 1, 1),
            (10, 5, 10, 0, 2),
        ],
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(
    odd_documents,
):
    deduplicated_df = drop_near_duplicates(
        odd_documents.union(odd_documents.filter("doc_id = 4"))
    )
    assert deduplicated_df.columns == odd_documents.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "_salt"),
        [(doc_id, "kept") for doc_id in (1, 2, 3, 4, 5, 6, -8, None)],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(no_documents):
    assert jaccard_join(no_documents).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(no_documents, threshold=0)


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges_df = create_small_dataframe(
        spark,
        [*zip(nodes, nodes[1:], strict=False), (70, 71), (80, 80)],
        "a long, b long",
    )
    assert_rows_equal(
        connected_components(edges_df),
        [*((node, 0) for node in range(1, 40)), (71, 70)],
    )


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    assert_rows_equal(
        near_duplicate_groups(spark, sample_dir),
        connection.sql(NEAR_DUPLICATE_GROUPS_SQL).fetchall(),
    )
