"""Text fingerprints that sample a fixed fraction of shingle hashes (FracMinHash), in pure Spark SQL.

All texts use the same hash threshold, so a fingerprint grows with its text. This supports containment
queries for a short text in a very long one, and merging fingerprints gives the fingerprint of the
union. A fingerprint is a struct of sorted, distinct ``hashes`` and a ``digest`` of all the words,
which detects exact duplicates even when a text is too short to have any sampled hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.words import extract_words
from lanewise.operators.combine import join_skewed_lookup

SAMPLE_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def fingerprint(
    text: Column, fraction: float = SAMPLE_FRACTION, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's fingerprint. Texts under ``shingle_size`` words have one shingle; null texts have none."""
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1")
    max_hash = int(fraction * 2**63) - 1

    def fingerprint_words(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_size + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, shingle_size)), 1
            ),
        )
        sampled = F.filter(
            hashes, lambda value: (value <= max_hash) & (F.size(words) > 0)
        )
        return F.struct(
            F.xxhash64(words).alias("digest"),
            F.sort_array(F.array_distinct(sampled)).alias("hashes"),
        )

    # Bind the words to a lambda argument so the text is tokenized once rather than once per shingle.
    return F.transform(F.array(extract_words(text.cast("string"))), fingerprint_words)[
        0
    ]


def fingerprint_documents(
    docs: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``.

    Null, empty and blank texts get the same fingerprint, with no hashes. Rows are processed independently,
    regardless of id. An existing ``fingerprint`` column is replaced and all other columns pass through.
    Empty input returns no rows.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(F.col("text"), fraction, shingle_size)
    )


def merge(left: Column, right: Column) -> Column:
    """Merge two fingerprints by taking the union of their hashes. The digest is null unless both digests match."""
    hashes = F.sort_array(F.array_union(left["hashes"], right["hashes"]))
    return F.struct(
        F.when(left["digest"] == right["digest"], left["digest"]).alias("digest"),
        hashes.alias("hashes"),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity, returning 1 for equal texts and 0 for different texts with no hashes."""
    return _overlap_ratio(
        left, right, F.size(F.array_union(left["hashes"], right["hashes"]))
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``: 1 for equal texts, else 0 if it has no hashes."""
    return _overlap_ratio(query, reference, F.size(query["hashes"]))


def format_fingerprint(sketch: Column) -> Column:
    """Format a fingerprint in hexadecimal as ``digest:hash,hash,...``."""
    hashes = F.array_join(
        F.transform(sketch["hashes"], lambda value: F.hex(value)), ","
    )
    return F.concat(F.coalesce(F.hex(sketch["digest"]), F.lit("")), F.lit(":"), hashes)


def estimate_corpus_containment(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate the ``containment`` in ``corpus`` of each ``doc_id`` in ``docs``, or 0 if it has no hashes.

    Both inputs need a ``fingerprint`` column. The merged corpus fingerprint is a DataFrame of hashes, so it
    has no size limit. Rows with the same id, including null, are also merged.
    """
    corpus_hashes = (
        corpus.select(F.explode("fingerprint.hashes").alias("hash"))
        .distinct()
        .withColumn("found", F.lit(1.0))
    )
    doc_hashes = docs.select(
        "doc_id", F.explode_outer("fingerprint.hashes").alias("hash")
    ).distinct()
    ratio = F.try_divide(F.sum("found"), F.count("hash"))
    return (
        join_skewed_lookup(doc_hashes, corpus_hashes, "hash")
        .groupBy("doc_id")
        .agg(F.coalesce(ratio, F.lit(0.0)).alias("containment"))
    )


def _overlap_ratio(left: Column, right: Column, denominator: Column) -> Column:
    ratio = F.try_divide(
        F.size(F.array_intersect(left["hashes"], right["hashes"])), denominator
    )
    return F.when(left["digest"] == right["digest"], 1.0).otherwise(
        F.coalesce(ratio, F.lit(0.0))
    )
