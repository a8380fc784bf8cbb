"""FracMinHash text sketches, implemented with built-in Spark functions.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so all texts are sampled
consistently. Sketch size grows with text length, the sketch of a union is the union of the sketches, and
containment (such as that of a paragraph in a book or a whole corpus) can be estimated without bias.

If a short text has no hash below the threshold, its minimum hash is kept instead to distinguish it from
other short texts. This fallback hash is not part of the sample, and ``containment`` ignores it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from churnledger.llm.documents import SHINGLE_WORDS, bind, select_id_and_text
from churnledger.operators.joins import lookup_join
from churnledger.runtime import checkpoint

_MAX_HASH = (1 << 63) - 1
_HEX_DIGITS = 16


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches that sample one in ``scale`` distinct shingles.

    Sketches are only comparable if built with the same settings. Text is lowercased and split on ASCII
    whitespace. A text shorter than one shingle is treated as a single shingle, and a null or blank text
    produces an empty sketch.
    """

    scale: int = 8
    shingle_words: int = SHINGLE_WORDS

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text as an array of hashes in ascending order."""

        def hash_shingles(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
            )
            hashes = transform(
                starts,
                lambda start: shiftrightunsigned(
                    xxhash64(F.slice(words, start, self.shingle_words)), 1
                ),
            )
            return when(size(words) > 0, hashes).otherwise(array().cast("array<long>"))

        return self._kept(
            bind(regexp_extract_all(lower(text), lit(r"\S+"), 0), hash_shingles)
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return self._kept(concat(left, right))

    def estimated_shingles(self, sketch: Column) -> Column:
        return size(self._sample(sketch)).cast("long") * self.scale

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` shingles found in ``reference``; null if none of them are sampled."""
        return bind(
            self._sample(query),
            lambda sample: try_divide(
                size(array_intersect(sample, reference)), size(sample)
            ),
        )

    def fingerprint(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``sketch``, ``fingerprint`` and ``estimated_shingles`` for each row, without a shuffle.

        Duplicate rows and null ids are kept, other columns are ignored, and empty input gives an empty result.
        """
        sketches = select_id_and_text(documents).select(
            "doc_id", self.sketch(col("text")).alias("sketch")
        )
        sketch = col("sketch")
        return sketches.withColumns(
            {
                "fingerprint": sketch_to_hex(sketch),
                "estimated_shingles": self.estimated_shingles(sketch),
            }
        )

    def merge_groups(
        self, sketches: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Merge ``sketch`` within each group, returning one row per ``shingle_hash`` to support groups of any size."""
        return sketches.select(
            *group_cols, explode(self._sample(col("sketch"))).alias("shingle_hash")
        ).distinct()

    def containment_in_corpus(
        self, sketches: DataFrame, corpus: DataFrame
    ) -> DataFrame:
        """Estimate ``containment`` per ``doc_id`` in the merged ``corpus`` sketches; null if nothing is sampled."""
        doc_hashes = sketches.select(
            "doc_id", explode_outer(self._sample(col("sketch"))).alias("shingle_hash")
        )
        corpus_hashes = self.merge_groups(corpus).withColumn("is_known", lit(True))
        joined = lookup_join(
            checkpoint(doc_hashes), checkpoint(corpus_hashes), ["shingle_hash"], "left"
        )
        containment = try_divide(count("is_known"), count("shingle_hash"))
        return joined.groupBy("doc_id").agg(containment.alias("containment"))

    def _sample(self, hashes: Column) -> Column:
        return F.filter(hashes, lambda value: value <= _MAX_HASH // self.scale)

    def _kept(self, hashes: Column) -> Column:
        def filter_by_threshold(values: Column) -> Column:
            threshold = greatest(array_min(values), lit(_MAX_HASH // self.scale))
            return bind(
                threshold,
                lambda upper_bound: F.filter(
                    values, lambda value: value <= upper_bound
                ),
            )

        return sort_array(array_distinct(bind(hashes, filter_by_threshold)))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        bind(intersection_size, lambda n: try_divide(n, size(left) + size(right) - n)),
        lit(1.0),
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(
            transform(sketch, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
        )
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))
