"""Tests for token counts and incremental ledger totals across inserts, deletes and updates."""

import pytest
from pyspark.sql.functions import lit

from churnledger.llm.token_ledger import (
    GROUP_COLUMNS,
    MEASURE_COLUMNS,
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from churnledger.llm.vocabulary import Vocabulary
from churnledger.runtime import checkpoint, create_small_dataframe
from churnledger.sources import files
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import assert_rows_equal


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def counted(spark, vocabulary):
    def make_token_counts(*rows, tokenizer=vocabulary):
        docs_df = create_small_dataframe(
            spark, rows, "doc_id long, source string, lang string, text string"
        )
        return checkpoint(count_tokens(docs_df, [tokenizer]))

    return make_token_counts


def test_incremental_totals_match_full_recount(ledger, counted):
    unchanged_df = counted((1, "web", "en", "one two three"), (2, None, None, "ohne"))
    deleted_df = counted((3, "news", "en", "old"))
    original_df = counted((4, "web", "en", "draft"))
    updated_df = counted((4, "web", "de", "ein längerer Text"))
    page = (5, "web", "en", "counted anew")
    old_vocab_df = counted(page)
    new_vocab_df = counted(page, tokenizer=Vocabulary.load("piece_bpe_32k.model"))
    initial_df = unchanged_df.union(deleted_df).union(original_df).union(old_vocab_df)
    assert ledger.commit(1, build_insert_deltas(initial_df))
    assert ledger.commit(
        2,
        build_delete_deltas(deleted_df).union(
            build_update_deltas(
                original_df.union(old_vocab_df), updated_df.union(new_vocab_df)
            )
        ),
    )
    assert_rows_equal(
        ledger.totals(),
        unchanged_df.union(updated_df)
        .union(new_vocab_df)
        .groupBy(*GROUP_COLUMNS)
        .sum(*MEASURE_COLUMNS),
    )
    assert_rows_equal(
        ledger.totals(after_batch=1),
        initial_df.groupBy(*GROUP_COLUMNS).sum(*MEASURE_COLUMNS),
    )


def test_batch_is_applied_exactly_once_after_failure_and_replay(
    spark, ledger, counted, vocabulary, monkeypatch
):
    batch_df = build_insert_deltas(counted((1, "web", "en", "one two three")))
    ledger.commit("a", batch_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        ledger.commit("b", batch_df)
    assert_rows_equal(ledger.totals(), [("web", "en", vocabulary.version, 1, 3, 13)])

    reopened = TokenLedger(spark, ledger.folder)
    assert [reopened.commit(batch_id, batch_df) for batch_id in "bab"] == [
        True,
        False,
        False,
    ]
    assert reopened.batch_ids() == ["a", "b"]
    assert_rows_equal(reopened.totals(), [("web", "en", vocabulary.version, 2, 6, 26)])


@pytest.mark.parametrize("overlapping", ["bc", "bb", "bcb"])
def test_concurrent_writers_do_not_lose_or_duplicate_batches(
    ledger, counted, monkeypatch, overlapping
):
    batches = {
        batch_id: build_insert_deltas(counted((1, batch_id, "en", "one two")))
        for batch_id in {"a", "z", *overlapping}
    }
    concurrent_batch_ids = list(overlapping[1:])
    write_text = files.write_text

    def write_after_concurrent_commits(*args):
        monkeypatch.setattr(files, "write_text", write_text)
        for batch_id in concurrent_batch_ids:
            ledger.commit(batch_id, batches[batch_id])
        write_text(*args)

    ledger.commit("a", batches["a"])
    monkeypatch.setattr(files, "write_text", write_after_concurrent_commits)
    ledger.commit(overlapping[0], batches[overlapping[0]])
    assert_rows_equal(
        ledger.totals().select("source", "n_tokens"),
        [(batch_id, 2) for batch_id in batches if batch_id != "z"],
    )

    ledger.commit("z", batches["z"])
    assert sorted(ledger.batch_ids()) == sorted(batches)
    assert_rows_equal(
        ledger.totals().select("source", "n_tokens"),
        [(batch_id, 2) for batch_id in batches],
    )


def test_invalid_batches_are_rejected_atomically(ledger, counted):
    unmatched_deletes_df = build_delete_deltas(counted((1, "web", "en", "text")))
    with pytest.raises(ValueError, match="never added"):
        ledger.commit("a", unmatched_deletes_df)
    with pytest.raises(ValueError, match="batch id"):
        ledger.commit("../a", unmatched_deletes_df)
    assert ledger.batch_ids() == []


def test_empty_batch_commits_without_changing_totals(ledger, counted):
    assert ledger.commit("empty", build_insert_deltas(counted()))
    assert ledger.totals().collect() == []


def test_count_tokens_handles_edge_case_rows(odd_documents, vocabulary, ids_of):
    counts_df = count_tokens(
        odd_documents.withColumns({"source": lit(None), "lang": lit(None)}),
        [vocabulary],
    )
    expected = [
        (doc_id, None, 1, len(ids_of(text)), len((text or "").encode()))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(counts_df.select("doc_id", "source", *MEASURE_COLUMNS), expected)
