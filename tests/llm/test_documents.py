"""Tests for excluding documents by id."""

import pytest

from churnledger.llm.documents import exclude_doc_ids
from tests.llm.support import documents, get_executed_plan
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, settings


@pytest.mark.parametrize("plan", [{}, LARGE_TABLE_CONF])
def test_removes_exactly_the_excluded_ids(spark, plan):
    ids = [*range(-130, 130), 5, 6, None, -(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1]
    excluded_ids = [-65, -64, -1, 0, 5, 5, 31, 32, 63, 64, 1000, -(2**63), 2**63 - 1]

    def create_docs(doc_ids):
        df = documents(spark, [(doc_id, "text") for doc_id in doc_ids])
        return df.selectExpr("*", "1 AS run", "2 AS bit", "3 AS mask")

    with settings(spark, plan):
        filtered_df = exclude_doc_ids(
            create_docs(ids), create_docs([*excluded_ids, None])
        )
        assert_rows_equal(
            filtered_df,
            create_docs(doc_id for doc_id in ids if doc_id not in excluded_ids),
        )


def test_uses_broadcast_join_for_millions_of_excluded_ids(spark):
    corpus_df = spark.range(15_000_000).selectExpr("id AS doc_id", "'text' AS text")
    filtered_df = exclude_doc_ids(corpus_df, corpus_df.filter("doc_id % 3 = 0"))
    assert "BroadcastHashJoin" in get_executed_plan(
        filtered_df
    ) and "_salt" not in get_executed_plan(filtered_df)
    assert filtered_df.count() == 10_000_000
