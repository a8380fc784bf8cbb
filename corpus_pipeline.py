"""Pipeline that turns raw documents into packed training sequences using the ``churnledger.llm`` operators.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All stages
except the last preserve the columns of ``docs``.
"""

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from churnledger.llm.curve_packing import pack_by_hilbert_curve
from churnledger.llm.decontamination import drop_contaminated
from churnledger.llm.jaccard_join import drop_near_duplicates
from churnledger.llm.pii.surrogates import replace_personal_data
from churnledger.llm.queries import (
    SEPARATOR_ID,
    TOKENIZER_FILE,
    read_table,
    surrogate_key,
)
from churnledger.llm.toxicity import fit_toxicity
from churnledger.llm.vocabulary import Vocabulary
from churnledger.runtime import new_scratch_path
from churnledger.sources import files

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Without labels, nothing is dropped."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def deidentify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. Null texts stay null."""
    deidentified_df = replace_personal_data(docs, surrogate_key(spark))
    return deidentified_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed training-sequence segments with their token ids. A null text yields only a separator token."""
    return pack_by_hilbert_curve(docs, Vocabulary.load(TOKENIZER_FILE), SEPARATOR_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", deidentify),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, folder: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's persisted output.

    Each stage's output is written as Parquet under the stage's name and read back for the next stage.
    ``folder`` defaults to a new directory in the cluster's shared scratch space.

    A folder that contains an earlier run raises an error unless ``resume`` is set and the inputs are
    unchanged. On resume, completed stages are skipped. Partial output from an incomplete stage is neither
    read nor deleted; the stage is rerun into ``<name>-retry-<number>``.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    _register_corpus_inputs(spark, sf_dir, folder, resume)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = _find_complete_or_unused_folder(spark, f"{folder}/{name}")
        if not files.complete_folders(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
            files.mark_complete(spark, path)
        docs = spark.read.parquet(path)
    return docs


def _register_corpus_inputs(
    spark: SparkSession, sf_dir: str, folder: str, resume: bool
) -> None:
    """Record or validate the input fingerprint in ``folder`` so that outputs from different corpora are never mixed."""
    fingerprint = "\n".join(
        line
        for table in INPUT_TABLES
        for line in files.fingerprint(spark, f"{sf_dir}/{table}.parquet")
    )
    stored_fingerprint = files.read_text(spark, f"{folder}/_INPUTS")
    if not stored_fingerprint:
        files.write_text(spark, f"{folder}/_INPUTS", fingerprint)
    elif not resume:
        raise FileExistsError(
            f"{folder} holds an earlier run; resume it or choose a new folder"
        )
    elif stored_fingerprint != fingerprint:
        raise ValueError(
            f"the inputs have changed since the run in {folder} began; choose a new folder"
        )


def _find_complete_or_unused_folder(spark: SparkSession, first: str) -> str:
    candidate_paths = chain(
        [first], (f"{first}-retry-{attempt}" for attempt in count(1))
    )
    return next(
        path
        for path in candidate_paths
        if not files.exists(spark, path) or files.complete_folders(spark, path)
    )
