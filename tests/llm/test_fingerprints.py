"""Tests for scaled MinHash (FracMinHash) sketches, checked against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from churnledger.llm.fingerprints import Sketcher, sketch_from_hex, estimate_jaccard
from churnledger.runtime import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
    shingles,
    words,
)
from tests.support import assert_rows_equal

SKETCHER = Sketcher()


def sketch_pair(spark, sketcher, text_a, text_b):
    pair_df = create_small_dataframe(spark, [(text_a, text_b)], "a string, b string")
    return pair_df.select(*(sketcher.sketch(col(name)).alias(name) for name in "ab"))


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    docs_df = documents(spark, [generate_text(2000, 0) + " " + generate_text(2000, 0)])
    all_hashes, sampled_hashes = (
        sketcher.fingerprint(docs_df).first().sketch
        for sketcher in (Sketcher(scale=1), SKETCHER)
    )
    assert len(all_hashes) == len(shingles(docs_df.first().text))
    assert sampled_hashes == [value for value in all_hashes if value < 2**63 / 8]


def test_estimates_are_exact_at_scale_one(spark):
    exact_sketcher = Sketcher(scale=1)
    tokens = words(54, 0)
    df = sketch_pair(
        spark, exact_sketcher, " ".join(tokens[:24]), "\n".join(tokens[10:]).upper()
    )
    assert_rows_equal(
        df.select(estimate_jaccard(df.a, df.b), exact_sketcher.containment(df.a, df.b)),
        [(10 / 50, 10 / 20)],
    )


def test_containment_is_accurate_for_very_different_text_lengths(spark):
    half_overlapping_text = " ".join(LONG_TEXT.split()[-1000:] + words(1000, "own"))
    df = sketch_pair(spark, SKETCHER, half_overlapping_text, LONG_TEXT)
    containment, jaccard = df.select(
        SKETCHER.containment(df.a, df.b), estimate_jaccard(df.a, df.b)
    ).first()
    assert containment == pytest.approx(0.5, abs=0.1) and jaccard < 0.01


@pytest.mark.parametrize("n_words", [6, 9, 500])
def test_merged_sketches_equal_full_text_sketch(spark, n_words):
    tokens = words(n_words, n_words)
    split_index = (n_words - 4) // 2
    df = sketch_pair(
        spark,
        SKETCHER,
        " ".join(tokens[: split_index + 4]),
        " ".join(tokens[split_index:]),
    )
    merged_sketch, full_sketch = df.select(
        SKETCHER.merge(df.a, df.b), SKETCHER.sketch(lit(" ".join(tokens)))
    ).first()
    assert merged_sketch == full_sketch != []


def test_containment_in_merged_corpus(spark):
    corpus_df = SKETCHER.fingerprint(
        documents(
            spark, [generate_text(900, 1), generate_text(900, 1), generate_text(900, 2)]
        )
    )
    query_df = SKETCHER.fingerprint(
        documents(
            spark,
            [
                f"{generate_text(900, 1)} {generate_text(900, 2)}",
                generate_text(900, 3),
                None,
            ],
        )
    )
    containment_by_id = dict(
        SKETCHER.containment_in_corpus(query_df, corpus_df).collect()
    )
    assert containment_by_id == {0: pytest.approx(1, abs=0.02), 1: 0, 2: None}


def test_handles_edge_case_rows(odd_documents, no_documents):
    df = SKETCHER.fingerprint(odd_documents)
    rows = df.select(
        "*", sketch_from_hex(df.fingerprint), estimate_jaccard(df.sketch, df.sketch)
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row[-2:] == (row.sketch, 1.0) for row in rows
    )
    assert [by_id[doc_id].fingerprint for doc_id in (1, 2, 3)] == [""] * 3
    assert "" != by_id[4].fingerprint != by_id[5].fingerprint
    assert by_id[7].fingerprint == by_id[-8].fingerprint
    assert by_id[6].estimated_shingles == pytest.approx(250_000, rel=0.03)
    assert SKETCHER.fingerprint(no_documents).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(odd_documents):
    plan = get_executed_plan(SKETCHER.fingerprint(odd_documents))
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
        if operator in plan
    ]
