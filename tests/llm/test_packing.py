"""Tests that both sequence packers preserve every document's token IDs and produce rows of the expected shape."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from churnledger.llm.curve_packing import (
    assemble_sequences,
    hilbert_keys,
    pack_by_hilbert_curve,
)
from churnledger.llm.queries import curve_packed_pieces, read_table, token_matrix_rows
from churnledger.llm.token_matrices import (
    MatrixLayout,
    best_fit_decreasing,
    pack_token_matrices,
    write_token_matrices,
)
from churnledger.runtime import checkpoint
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    hypothesis_settings,
    generate_text,
)
from tests.support import LARGE_TABLE_CONF, settings

END = 50256


@hypothesis_settings(200)
@given(
    st.integers(1, 40).flatmap(
        lambda width: st.tuples(st.just(width), st.lists(st.integers(1, width)))
    )
)
def test_segment_tree_packing_matches_linear_search(case):
    capacity, sizes = case
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + size)
    rows = best_fit_decreasing(sizes, capacity)
    assert sorted(itertools.chain(*rows)) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in row) for row in rows) == sorted(bin_loads)


@pytest.mark.parametrize(
    "layout",
    [MatrixLayout(END), MatrixLayout(END, row_tokens=50, id_bytes=4, shard_tokens=10)],
)
def test_token_matrices_round_trip_edge_case_rows(
    odd_documents, vocabulary, ids_of, tmp_path, layout
):
    write_token_matrices(odd_documents, vocabulary, layout, str(tmp_path / "out"))
    table = pq.read_table(tmp_path / "out")
    actual = Counter()
    matrices = (
        layout.matrix(table["input_ids"]).tolist(),
        layout.matrix(table["position_ids"]).tolist(),
    )
    for row, ids, positions in zip(table.to_pylist(), *matrices, strict=True):
        segments, padding = (
            list(itertools.pairwise(row["cu_seqlens"])),
            layout.row_tokens - row["n_tokens"],
        )
        assert (
            positions
            == [pos for start, end in segments for pos in range(end - start)]
            + [0] * padding
        )
        assert ids[row["n_tokens"] :] == [END] * padding
        for doc_id, doc_start, (start, end) in zip(
            row["doc_ids"], row["doc_starts"], segments, strict=True
        ):
            actual[doc_id, doc_start, tuple(ids[start:end])] += 1
    tokenized_docs = [(doc_id, (*ids_of(text), END)) for doc_id, text in EDGE_CASE_ROWS]
    width = layout.row_tokens
    expected_chunks = (
        (doc_id, offset, ids[offset : offset + width])
        for doc_id, ids in tokenized_docs
        for offset in range(0, len(ids), width)
    )
    assert actual == Counter(expected_chunks)
    assert len(table["sequence_id"].unique()) == len(table)


def test_token_matrices_reject_insufficient_id_width_and_existing_output_path(
    no_documents, vocabulary, tmp_path
):
    with pytest.raises(ValueError, match="fit 1 bytes"):
        pack_token_matrices(no_documents, vocabulary, MatrixLayout(END, id_bytes=1))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_matrices(no_documents, vocabulary, MatrixLayout(END), str(tmp_path))


def test_sample_corpus_padding_is_under_one_percent(spark, sample_dir):
    rows = token_matrix_rows(spark, sample_dir).collect()
    assert np.mean([row.n_tokens for row in rows]) > 0.99 * 2048
    assert (
        len({doc_id for row in rows for doc_id in row.doc_ids})
        == read_table(spark, sample_dir, "documents").count()
    )


def test_packers_handle_empty_input(no_documents, vocabulary, tmp_path):
    assert (
        write_token_matrices(
            no_documents, vocabulary, MatrixLayout(END), str(tmp_path / "out")
        ).collect()
        == []
    )
    assert (
        assemble_sequences(
            pack_by_hilbert_curve(no_documents, vocabulary, END)
        ).collect()
        == []
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert np.array_equal(np.sort(keys), np.arange(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_packing_round_trips_edge_case_rows(
    spark, odd_documents, vocabulary, ids_of
):
    with settings(spark, LARGE_TABLE_CONF):
        packed_df = pack_by_hilbert_curve(
            odd_documents, vocabulary, END, sequence_tokens=100, stretch_bytes=200_000
        )
        checkpointed_df = checkpoint(packed_df)
    pieces = checkpointed_df.orderBy("sequence_id", "offset").collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(checkpointed_df).collect()
    }
    actual = Counter(
        (piece.doc_id, piece.start + pos, token)
        for piece in pieces
        for pos, token in enumerate(
            sequences[piece.sequence_id][piece.offset :][: piece.length].tolist()
        )
    )
    assert actual == Counter(
        (doc_id, *pair)
        for doc_id, text in EDGE_CASE_ROWS
        for pair in enumerate([*ids_of(text), END])
    )
    sizes = [len(ids) for ids in sequences.values()]
    assert (
        sum(sizes) == actual.total()
        and max(sizes) == 100
        and sum(size < 100 for size in sizes) <= 8
    )
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )


def test_hilbert_packing_clusters_documents_by_topic(spark, vocabulary):
    texts = [
        f"{generate_text(60, i % 8)} {generate_text(20, -1 - i)}" for i in range(400)
    ]
    pieces = (
        pack_by_hilbert_curve(documents(spark, texts), vocabulary, END)
        .filter("start = 0")
        .collect()
    )
    topics = [
        piece.doc_id % 8
        for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    ]
    assert np.mean(np.diff(topics) == 0) > 0.75


def test_duplicate_documents_do_not_skew_partitions(spark, vocabulary):
    with settings(spark, LARGE_TABLE_CONF):
        pieces = pack_by_hilbert_curve(
            documents(spark, ["the same"] * 800), vocabulary, END, stretch_bytes=7200
        ).collect()
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 200


def test_hilbert_packing_is_independent_of_partitioning(spark, vocabulary):
    rows = [(i, generate_text(i % 90, i % 700)) for i in range(-500, 500)] + [
        (None, "no id"),
        (3, None),
    ]
    corpus_df = documents(spark, rows)

    def pack_and_collect(df):
        pieces = pack_by_hilbert_curve(
            df, vocabulary, END, stretch_bytes=40_000
        ).collect()
        return sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))

    baseline = pack_and_collect(corpus_df)
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "3"}):
        assert pack_and_collect(corpus_df.repartition(7)) == baseline
    assert sum(piece.start == 0 for piece in baseline) == len(rows)
    assert [piece.curve_key for piece in baseline] == sorted(
        piece.curve_key for piece in baseline
    )
    token_counts = np.bincount(
        [piece.sequence_id >> 32 for piece in baseline],
        [piece.length for piece in baseline],
    )
    assert len(token_counts) > 4 and token_counts.max() < 1.5 * token_counts.mean()


def test_sample_corpus_checksums_match_token_ids(spark, sample_dir, ids_of):
    ids_by_doc = {
        row.doc_id: [*ids_of(row.text), 0]
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    pieces = curve_packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
