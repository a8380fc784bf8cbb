"""Pseudonymise a corpus by replacing names, addresses, numbers and secrets with surrogates of the same type.

Unlike placeholders, surrogates keep the text natural and preserve coreference. All mentions of an
entity get the same surrogate, regardless of document or formatting. Distinct entities get distinct
surrogates and, except for given names, no surrogate equals a real value in the corpus.

Checkpoints contain the original PII, so secure the shared directory as you would the corpus itself.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    unhex,
    when,
    zip_with,
)

from churnledger.llm.documents import wrap_rows
from churnledger.llm.pii.detection import (
    extract_full_names,
    normalise_mention,
    classify_mention,
    mention_pattern,
    extract_name_words,
)
from churnledger.llm.pii.formats import (
    generate_surrogate,
    given_name_surrogates,
    format_like_mention,
)
from churnledger.llm.pii.names import DEFAULT_LEXICON, Lexicon
from churnledger.operators.joins import lookup_join
from churnledger.runtime import checkpoint


def replace_personal_data(
    documents: DataFrame,
    key: str,
    count_column: str | None = None,
    lexicon: Lexicon = DEFAULT_LEXICON,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, optionally adding the replacement count as ``count_column``.

    Covers email, IP and English street addresses; phone, card, bank account and social security numbers;
    access keys; labelled passwords and tokens; and names that start with a word in ``lexicon``.
    The result is deterministic for a given corpus, ``key`` and ``lexicon``.

    All rows are preserved, and null, empty and PII-free texts are unchanged. The join key is a hash of the
    text, so ids may be null or duplicated. Other columns pass through regardless of name, except that an
    existing ``count_column`` is overwritten. Empty input produces empty output.
    """
    mentions = checkpoint(find_mentions(documents, lexicon))
    surrogates = assign_surrogates(mentions.select("kind", "identity"), key, lexicon)
    formatted_surrogate = format_like_mention(
        *map(col, ("mention", "kind", "identity", "surrogate"))
    ).alias("spelled")
    replacements = lookup_join(mentions, surrogates, ["kind", "identity"]).select(
        "*", formatted_surrogate
    )
    replacements_by_text = replacements.groupBy("text_key").agg(
        sort_array(collect_list(struct("position", "spelled")))["spelled"].alias(
            "replacements"
        ),
        collect_set(when(col("kind").endswith("_name"), col("mention"))).alias("names"),
    )

    joined = lookup_join(
        wrap_rows(documents, _text_key()),
        checkpoint(replacements_by_text),
        ["text_key"],
        "left",
    )
    non_pii_segments = split("row.text", mention_pattern(col("names")))
    pseudonymised_text = array_join(
        zip_with(
            non_pii_segments,
            "replacements",
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )
    text = when(col("replacements").isNull(), col("row.text")).otherwise(
        pseudonymised_text
    )
    columns = [
        (text if name.lower() == "text" else col("row")[name]).alias(name)
        for name in documents.columns
        if name.lower() != (count_column or "").lower()
    ]
    counts = (
        [coalesce(array_size("replacements"), lit(0)).alias(count_column)]
        if count_column
        else []
    )
    return joined.select(*columns, *counts)


def find_mentions(
    documents: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Find the PII mentions in each distinct text.

    Returns ``text_key``, ``position`` (zero-based), ``mention``, ``kind`` and ``identity``.
    """
    text = col("text").cast("string")
    with_full_names = documents.select(
        _text_key(), text, extract_full_names(text, lexicon).alias("people")
    )
    with_name_words = with_full_names.withColumn(
        "names", extract_name_words(col("text"), col("people"), lexicon)
    )
    matches = regexp_extract_all("text", mention_pattern(col("names")), 0)
    mentions = with_name_words.select(
        "text_key", "names", posexplode(matches).alias("position", "mention")
    )
    classified_mentions = (
        mentions.withColumn(
            "kind", classify_mention(col("mention"), col("names"), lexicon)
        )
        .drop("names")
        .distinct()
    )
    return classified_mentions.withColumn(
        "identity", normalise_mention(col("mention"), col("kind"))
    )


def assign_surrogates(
    entities: DataFrame, key: str, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Assign a ``surrogate`` to each (``kind``, ``identity``) pair and to every known given name.

    Candidates are generated for all entities at once. A candidate is rejected if it collides with a real
    value, an assigned surrogate, or the candidate of an identity that sorts earlier. Only rejected entities
    are retried. If a format has too few possible values, surrogates are lengthened to keep them unique.
    """
    pending = checkpoint(
        entities.select("kind", "identity")
        .filter(col("kind") != "given_name")
        .distinct()
    )
    given_name_map = str_to_map(
        lit(",".join(map(":".join, given_name_surrogates(key, lexicon).items())))
    )
    given_name_columns = lit("given_name").alias("kind"), explode(given_name_map).alias(
        "identity", "surrogate"
    )
    assigned = [
        entities.sparkSession.range(1, numPartitions=1).select(*given_name_columns)
    ]
    reserved_values = pending.withColumnRenamed("identity", "surrogate")
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        asc_nulls_first("identity")
    )
    attempt = 0
    while pending.count():
        candidates = pending.withColumn(
            "surrogate", generate_surrogate(col("kind"), col("identity"), key, attempt)
        )
        ranked = candidates.unionByName(
            reserved_values, allowMissingColumns=True
        ).withColumn("won", row_number().over(collision_window) == 1)
        checked_candidates = checkpoint(ranked.filter(col("identity").isNotNull()))
        assigned.append(checked_candidates.filter("won").drop("won"))
        reserved_values = reserved_values.union(
            assigned[-1].select("kind", "surrogate")
        )
        pending = checked_candidates.filter("NOT won").select("kind", "identity")
        attempt += 1
    return reduce(DataFrame.union, assigned)


def _text_key() -> Column:
    return unhex(sha2(col("text").cast("string"), 256)).alias("text_key")
