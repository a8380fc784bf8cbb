"""End-to-end tests for the corpus pipeline. The toxic text and email address are synthetic."""

import pytest
from pyspark.sql.functions import length, lit, raise_error

import corpus_pipeline
from churnledger.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

EMAIL_ADDRESS = "jo.doe@mail.example.com"
BENCHMARK_ITEM = generate_text(25, "item")
CLEAN_DOCS = [(100 + i, generate_text(60, i)) for i in range(200)]
TOXIC_DOCS = [(400 + i, f"{generate_text(60, -1 - i)} numbskull") for i in range(40)]
EDGE_CASE_DOCS = [
    (500, f"{generate_text(60, 'unlabelled')} Numbskull!"),
    (501, f"{CLEAN_DOCS[0][1]} more"),
    (502, f"{generate_text(200, 'leak')} {BENCHMARK_ITEM}"),
    (503, f"Maria Lopez {generate_text(60, 'private')} {EMAIL_ADDRESS}"),
]


def write_inputs(spark, folder, rows, labels, benchmark_items):
    docs_df = documents(spark, rows).withColumns(
        {"lang": lit("en"), "n_chars": length("text").cast("long")}
    )
    with_conflicting_columns(docs_df).write.parquet(f"{folder}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_small_dataframe(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return the input DataFrame followed by each stage's saved output."""
    labels = [(doc_id, int(doc_id >= 400)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    folder = write_inputs(
        spark,
        tmp_path_factory.mktemp("corpus"),
        EDGE_CASE_ROWS + CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS,
        labels,
        [BENCHMARK_ITEM],
    )
    corpus_pipeline.run(spark, folder, f"{folder}/out")
    paths = [
        "documents.parquet",
        *(f"out/{name}" for name, _ in corpus_pipeline.STAGES),
    ]
    return [spark.read.parquet(f"{folder}/{path}") for path in paths]


def test_each_stage_removes_only_expected_documents(results):
    doc_ids = [{row.doc_id for row in df.select("doc_id").collect()} for df in results]
    removed_ids = [
        before - after for before, after in zip(doc_ids, doc_ids[1:], strict=False)
    ]
    assert removed_ids == [{500, *dict(TOXIC_DOCS)}, {7, 501}, {502}, set(), set()]


def test_intermediate_stages_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_packed_token_ids_match_anonymised_text(results, ids_of):
    anonymised = results[-2].filter("doc_id = 503").first()
    assert (
        EMAIL_ADDRESS not in anonymised.text
        and "Lopez" not in anonymised.text
        and anonymised.n_chars == len(anonymised.text)
    )
    packed_ids = b"".join(
        piece.ids
        for piece in results[-1].filter("doc_id = 503").orderBy("start").collect()
    )
    assert memoryview(packed_ids).cast("I").tolist() == [*ids_of(anonymised.text), 0]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_inputs(spark, tmp_path, CLEAN_DOCS[:3], [], [])
    output_dir = str(tmp_path / "out")
    calls = []

    def drop_first(spark, docs, sf_dir):
        calls.append("drop")
        return docs.filter("doc_id > 100")

    def fail_once(spark, docs, sf_dir):
        calls.append("ids")
        return docs.select(
            raise_error("stopped").cast("long").alias("doc_id")
            if len(calls) == 2
            else "doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop", drop_first), ("ids", fail_once)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, input_dir, output_dir)
    for _ in range(2):
        assert_rows_equal(
            corpus_pipeline.run(spark, input_dir, output_dir, resume=True),
            [(101,), (102,)],
        )
    assert calls == ["drop", "ids", "ids"]

    create_small_dataframe(spark, [(100, 1)], "doc_id long, toxic int").write.mode(
        "append"
    ).parquet(f"{input_dir}/labels.parquet")
    with pytest.raises(ValueError, match="inputs have changed"):
        corpus_pipeline.run(spark, input_dir, output_dir, resume=True)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_toxicity_filter_removes_nothing_when_labels_are_empty(spark, tmp_path):
    folder = write_inputs(spark, tmp_path, CLEAN_DOCS, [], [])
    assert corpus_pipeline.remove_toxic(
        spark, documents(spark, CLEAN_DOCS), folder
    ).count() == len(CLEAN_DOCS)
