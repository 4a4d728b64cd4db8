"""Small synthetic test corpora and brute-force reference implementations."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "size",
    "copies",
    "score",
    "kept",
    "version",
    "original",
    "length",
    "results",
    "a.b",
    "rest",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12 34",
    "a b c \x1f d\x0be\x0cf",
    "é" * 70,
    "\U0001f600 \x00 x",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (id, text, language, source) tuples; the last two fields are optional."""
    records = [
        dict(zip(SCHEMA.names, row), n_chars=None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def get_component_labels(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_repeat_masks(
    texts: dict[int, Sequence[Hashable]], window_size: int
) -> dict[int, list[bool]]:
    """Return a mask for each document marking the tokens covered by a previously seen n-gram."""
    seen_ngrams, masks = set(), {}
    for doc_id, tokens in sorted(texts.items()):
        masks[doc_id] = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            if tokens[start : start + window_size] in seen_ngrams:
                masks[doc_id][start : start + window_size] = [True] * window_size
            seen_ngrams.add(tokens[start : start + window_size])
    return masks


def generate_corpus_with_repeats(seed: int) -> dict[int, str | None]:
    """Generate texts with shared passages of varying length, internal repetition and edge cases, keyed by random ids."""
    rng = random.Random(seed)
    passages = [
        generate_random_text(rng, num_words) for num_words in (6, 12, 19, 20, 21, 60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 300,
        "ab" * 400,
        generate_random_text(rng, 9000),
        passages[-1].replace(" ", " \n"),
    ]
    for _ in range(60):
        parts = [
            (
                rng.choice(passages)
                if rng.random() < 0.4
                else generate_random_text(rng, rng.randint(1, 30))
            )
            for _ in range(5)
        ]
        texts.append(" ".join(parts))
    texts += texts[10:16]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
