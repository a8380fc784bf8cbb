"""Predefined corpus jobs over a directory of input tables. Each job takes ``(spark, data_dir)``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from churnledger.llm.curve_packing import pack_by_hilbert_curve
from churnledger.llm.decontamination import contamination_report
from churnledger.llm.jaccard_join import jaccard_join
from churnledger.llm.pii.surrogates import replace_personal_data
from churnledger.llm.quality import fit_quality
from churnledger.llm.token_matrices import MatrixLayout, write_token_matrices
from churnledger.llm.toxicity import fit_toxicity
from churnledger.llm.url_filter import ALLOW, BLOCK, classify_urls
from churnledger.llm.vocabulary import Vocabulary
from churnledger.runtime import new_scratch_path, create_small_dataframe
from churnledger.sources.dataset import Dataset

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256
SEPARATOR_ID = 0
SURROGATE_KEY_SETTING = "spark.churnledger.surrogates.secret"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return Dataset(spark, data_dir).as_delivered(table_name)


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for PII surrogates. If it is unset, anyone can verify a guessed real value."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        _log.warning(
            "%s is not set, so surrogates are drawn with an empty key",
            SURROGATE_KEY_SETTING,
        )
    return key


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item is most similar."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        texts, surrogate_key(spark), count_column="n_replacements"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    is_held_out = _fold_id(3) == 1
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = fit_quality(documents, labels.filter(~is_held_out)).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it matches."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("n_rows")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    is_held_out = _fold_id(5) == 0
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = fit_toxicity(documents, labels.filter(~is_held_out)).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's position in the link graph."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def token_matrix_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as packed token id matrices and return the written rows with matrix checksums."""
    written_rows = write_token_matrices(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(TOKENIZER_FILE),
        MatrixLayout(END_OF_TEXT_ID),
        folder or new_scratch_path(spark, "token-matrices"),
    )
    checksums = {f"{name}_crc32": crc32(name) for name in ("input_ids", "position_ids")}
    return written_rows.withColumns(checksums).drop("input_ids", "position_ids")


def curve_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = pack_by_hilbert_curve(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(TOKENIZER_FILE),
        SEPARATOR_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
