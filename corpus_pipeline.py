"""Build packed training sequences from raw documents: filter, deduplicate documents and passages, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the source directory. All stages except
the last preserve their input columns. Every stage supports an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.language_id import filter_by_language_score, train_language_model
from lanewise.llm.minhash_dedup import drop_near_duplicates
from lanewise.llm.mixing import mix_sources
from lanewise.llm.packing import pack_documents
from lanewise.llm.queries import SOURCE_WEIGHTS, read_table
from lanewise.llm.substring_dedup import remove_repeated_passages
from lanewise.llm.tasks import materialize_and_cleanup
from lanewise.sources.scratch import release, tracking


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no known language.

    Documents whose text is null or has no letters are dropped. A null ``lang`` only excludes the row from
    training. If there are no labels at all, the result is empty.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with a null ID are retained."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents whose words were all removed.

    Rows with nothing removed pass through unchanged, even if their text is null or empty.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Null counts as a source, and copies keep the original ID."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each copy, with token IDs and sequence position. Null text is treated as empty."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet and releasing the previous one."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        with tracking() as intermediates:
            result_df = stage(spark, docs, sf_dir)
        previous_df = docs
        docs = materialize_and_cleanup(result_df, name)
        release(previous_df, *intermediates)
    return docs
