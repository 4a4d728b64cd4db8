"""Run the operators with production settings on a source directory's tables. Large outputs are returned as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.embedding_dedup import find_similar_vectors
from lanewise.llm.language_id import identify_languages, train_language_model
from lanewise.llm.lm_scoring import score_documents
from lanewise.llm.minhash_dedup import SimilarityConfig, find_near_duplicates
from lanewise.llm.mixing import draw_copies, plan_mix
from lanewise.llm.packing import split_into_pieces, place_pieces
from lanewise.llm.substring_dedup import remove_repeated_passages
from lanewise.llm.suffix_dedup import remove_repeated_bytes
from lanewise.llm.words import normalize_whitespace
from lanewise.sources import files
from lanewise.sources.raw import raw_path

SOURCE_WEIGHTS = (5, 2, 1)

# DuckDB equivalents of two of the queries, used to cross-check results against a second engine.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT *, string_agg(word, ' ') OVER ahead AS shingle FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    )
    WHERE place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached
GROUP BY doc_id
"""


def read_table(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(files.require_path(spark, raw_path(source_dir, table)))


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(read_table(spark, source_dir))
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's matches within its label (cosine similarity >= 0.93) and its cluster."""
    return find_similar_vectors(read_table(spark, source_dir, "embeddings"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the documents."""
    return score_documents(read_table(spark, source_dir), _fold(10) == 0)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's language and language spans, using a model trained on two thirds of the documents."""
    docs = read_table(spark, source_dir).select(
        "doc_id", _fold(3).eqNullSafe(1).alias("held_out"), "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), train_language_model(docs.where("NOT held_out"))
    ).drop("text")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words in duplicate 20-word windows and hash the remaining text."""
    deduped_df = remove_repeated_passages(
        read_table(spark, source_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 100-byte windows and hash the remaining bytes."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, source_dir).selectExpr("doc_id", "coalesce(text, '') AS text")
    )
    removed_bytes_expr = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduped_df.selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words sampled from each document, including repeats, for a mix the same size as the corpus."""
    docs = read_table(spark, source_dir).select("doc_id", "source", "text")
    sampled_df = draw_copies(docs, plan_mix(docs, SOURCE_WEIGHTS))
    return sampled_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingles have Jaccard similarity >= 0.85."""
    return find_near_duplicates(
        read_table(spark, source_dir), SimilarityConfig(threshold=0.85)
    )
