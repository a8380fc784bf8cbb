"""Tests for sliding-window SimHash, the Hamming index and benchmark leak detection, checked against brute force."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from churnledger.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from churnledger.llm.queries import benchmark_contamination, read_table
from churnledger.llm.simhash import HammingIndex, fingerprint, iter_window_fingerprints
from churnledger.llm.words import tokenize_alphanumeric
from tests.llm.support import (
    LONG_TEXT,
    documents,
    generate_text,
    shingles,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("longest", [1, 2, 3, 63, 64, 130])
def test_sliding_fingerprints_match_per_window_computation(longest):
    hashes = (
        np.random.default_rng(0)
        .integers(0, 2**64, 150, np.uint64)
        .repeat([140] + [1] * 149)
    )
    for size, actual in iter_window_fingerprints(hashes, longest):
        assert actual[::7].tolist() == [
            fingerprint(hashes[start : start + size])
            for start in range(0, len(actual), 7)
        ]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64).repeat(2)
    bit_flips = rng.random((5000, 64)) < rng.random((5000, 1)) / 4
    queries = rng.choice(fingerprints, 5000) ^ np.packbits(bit_flips).view(np.uint64)
    index = HammingIndex(fingerprints, radius)
    candidate_indices = index.screen(queries)
    query_indices, match_indices, _ = index.search(queries[candidate_indices])
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert len(expected) and np.array_equal(
        np.column_stack([candidate_indices[query_indices], match_indices]), expected
    )


def test_leaks_match_brute_force_regardless_of_shard_count(spark):
    template = words(12, "template")
    items = [template * (i % 2) + words(20 + 7 * i, i) for i in range(6)]
    texts = []
    for i in range(60):
        edited = list(items[i % 6])
        for edit in range(i // 15):
            edited[(i + 11 * edit) % len(edited)] = "changed"
        texts.append(words(i % 7, -i) + edited + words(i % 3, 0.5 + i))
    item_frequency = Counter(
        shingle for item in items for shingle in shingles(" ".join(item))
    )

    def simhash(tokens):
        return int(
            fingerprint(tokenize_alphanumeric(pa.array([" ".join(tokens)])).values)
        )

    def min_hamming_distance(text, start, item):
        n_parts = max((len(item) - 4) // 25 + 1, 2)
        size = len(item) // n_parts
        margin = (len(item) - 4) // 3
        spans = [
            (0, len(item)),
            *((part * size, (part + 1) * size) for part in range(n_parts)),
        ]
        spans += [(margin, len(item) - margin)] * (n_parts == 2)
        return min(
            (
                simhash(text[start + span_start : start + span_end])
                ^ simhash(item[span_start:span_end])
            ).bit_count()
            for span_start, span_end in spans
            if start + span_start >= 0 and start + span_end <= len(text)
        )

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            weights = {
                shingle: 1 / (1 + math.log(item_frequency[shingle]))
                for shingle in shingles(" ".join(item))
            }
            matches = []
            for start in range(5 - len(item), len(text) - 4):
                window = text[max(start, 0) : start + len(item)]
                window_shingles = shingles(" ".join(window))
                total_weight = math.fsum(
                    [
                        *weights.values(),
                        *(weights.get(shingle, 1) for shingle in window_shingles),
                    ]
                )
                similarity = (
                    2
                    * math.fsum(weights.get(shingle, 0) for shingle in window_shingles)
                    / total_weight
                )
                if (
                    similarity >= 0.8
                    and (distance := min_hamming_distance(text, start, item)) <= 7
                ):
                    matches.append(
                        (
                            doc_id,
                            item_id,
                            max(start, 0),
                            len(window),
                            distance,
                            similarity,
                        )
                    )
            expected += sorted(matches, key=lambda match: -match[-1])[:1]

    assert {match[-1] < 1 for match in expected} == {True, False}
    corpus_df = documents(spark, map(" ".join, texts))
    benchmark_df = benchmark(spark, map(" ".join, items))
    assert_rows_equal(find_leaks(corpus_df, benchmark_df), expected)
    assert_rows_equal(
        find_leaks(corpus_df, benchmark_df, LeakSearchConfig(shard_passages=3)),
        expected,
    )


def test_detects_all_copies_with_one_substitution_per_25_shingles(spark):
    rng = np.random.default_rng(0)
    items = [words(size, size) for size in (29, 40, 54, 80, 127)]
    texts = []
    for i in range(500):
        edited = list(items[i % len(items)])
        for position in rng.choice(len(edited), (len(edited) - 4) // 25, replace=False):
            edited[position] = f"changed{i}"
        texts.append(" ".join(words(i % 3, -i) + edited))
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, map(" ".join, items))
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"), [(i, i % len(items)) for i in range(500)]
    )


def test_detects_all_short_items_with_first_or_last_word_replaced(spark):
    items = [words(size, size) for size in range(14, 29)]
    texts = []
    for i in range(900):
        edited = list(items[i % len(items)])
        for position in [(0,), (-1,), (0, -1)][i // 300]:
            edited[position] = f"changed{i}"
        texts.append(" ".join(edited))
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, map(" ".join, items))
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"), [(i, i % len(items)) for i in range(900)]
    )


def test_detects_truncated_items_that_meet_similarity_threshold(spark):
    items = [words(size, size) for size in (5, 7, 9, 15, 28, 29, 53, 54, 80)]
    texts = []
    expected = []
    for item_id, item in enumerate(items):
        for start, end in combinations(range(len(item) + 1), 2):
            n_shingles = max(end - start - 4, 0)
            if (similarity := 2 * n_shingles / (n_shingles + len(item) - 4)) >= 0.8:
                expected.append((len(texts), item_id, 0, end - start, 0, similarity))
            texts.append(" ".join(item[start:end]))
    assert_rows_equal(
        find_leaks(documents(spark, texts), benchmark(spark, map(" ".join, items))),
        expected,
    )


@pytest.mark.parametrize("n_items", [1, 3])
def test_detects_excerpt_of_long_item_at_any_offset(spark, n_items):
    item = words(400, "long item")
    texts = [
        " ".join(words(30, start) + item[start : start + 127] + words(30, 0.5 + start))
        for start in range(274)
    ]
    leaks = find_leaks(
        documents(spark, texts), benchmark(spark, [" ".join(item)] * n_items)
    ).collect()
    assert len(leaks) == len(texts) * n_items
    # The nearest passage is offset by at most 12 words, and an item's own passages do not lower its shingle weights.
    weight = 1 / (1 + math.log(n_items))
    assert min(leak.similarity for leak in leaks) == pytest.approx(
        2 * 111 * weight / ((123 + 111) * weight + 12)
    )


def test_flags_reformatted_items_and_excerpts_but_not_reversed_or_split_items(spark):
    item = words(30, "item")
    long_item = words(1000, "long item")
    texts = [
        "Intro: “" + ",\n".join(item).upper() + "”.",
        " ".join(reversed(item)),
        " ".join(item[:15]),
        " ".join(item[15:]),
        " ".join(long_item[-130:]),
    ]
    leaks_df = find_leaks(
        documents(spark, texts).coalesce(1),
        benchmark(spark, [" ".join(item), " ".join(long_item)]),
    )
    assert_rows_equal(leaks_df, [(0, 0, 1, 30, 0, 1.0), (4, 1, 3, 127, 0, 1.0)])


def test_handles_edge_case_rows_and_benchmark_items(spark, odd_documents):
    duplicate_text = generate_text(40, "repeated")
    last_words = " ".join(LONG_TEXT.split()[-20:])
    rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (5, duplicate_text),
        (5, duplicate_text),
        (4, duplicate_text),
        (6, last_words),
    ]
    benchmark_df = with_conflicting_columns(
        documents(spark, [*rows, (None, generate_text(30, "nameless"))])
    )
    benchmark_df = benchmark_df.withColumn("item_id", benchmark_df.doc_id)
    assert_rows_equal(
        contamination_report(odd_documents, benchmark_df),
        [
            *((doc_id, False, 0, 0.0, None) for doc_id in (1, 2, 3, 4, 5)),
            *((doc_id, True, 2, 1.0, 4) for doc_id in (7, 7, -8)),
            (6, True, 1, 1.0, 6),
            (None, True, 1, 1.0, None),
        ],
    )
    assert_rows_equal(
        drop_contaminated(odd_documents, benchmark_df),
        odd_documents.filter("doc_id BETWEEN 1 AND 5"),
    )


def test_handles_empty_tables(spark, no_documents):
    assert (
        contamination_report(
            no_documents, benchmark(spark, [generate_text(9, 0)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [generate_text(9, 0), None]), benchmark(spark, [])
        ).count()
        == 2
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    rows = read_table(spark, sample_dir, "documents").collect()
    exact_match_ids = {
        row.doc_id for row in rows if any(item in row.text for item in items)
    }
    item_shingles = set().union(*map(shingles, items))
    overlapping_ids = {row.doc_id for row in rows if shingles(row.text) & item_shingles}
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids <= overlapping_ids
