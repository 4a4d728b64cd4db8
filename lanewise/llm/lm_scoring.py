"""Score documents with a self-attention language model trained on the corpus, and with a unigram baseline."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import RaggedArray
from lanewise.llm.attention import Architecture
from lanewise.llm.lm_training import SubwordModel, id_type, train_model
from lanewise.llm.subwords import (
    WORD_BATCH_BYTES,
    Encoder,
    lasting_encoder,
    broadcast_tokenizer,
)
from lanewise.llm.tasks import (
    Batches,
    map_batches,
    split_batches,
    materialize_and_cleanup,
)
from lanewise.llm.word_counts import (
    PARTIAL_SCORES_SCHEMA,
    count_tokens,
    finalize_scores,
    score_common_tokens,
    split_tokens,
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str | None = None,
    architecture: Architecture = Architecture(),
    seed: int = 0,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the full ``text`` of every row.

    Each output row has ``doc_id``, ``held_out`` and ``score``, the log10 probability of its subword ids
    under the attention model. Each text is split into ASCII-lowercased words plus an end-of-text token;
    ``n_tokens`` counts these tokens. ``base_score`` is their log10 probability under a smoothed unigram
    model fitted on ``train_tokens`` tokens, and ``n_known`` is how many of them occur in the training data.

    A null or blank text has only the end-of-text token. Rows where ``held_out`` is null (for example,
    because of a null id) are used for training. Duplicate rows are each trained on and scored. With no
    training rows, both models are uniform. Other columns are ignored; empty input returns no rows.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select(
        F.col("doc_id").cast("long"), is_held_out, F.col("text").cast("string")
    )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    token_counts = count_tokens(texts.where("NOT held_out"))
    schema = f"doc_id long, held_out boolean, ids binary, {PARTIAL_SCORES_SCHEMA}"
    encoded = map_batches(
        texts, partial(_encode_batches, tokenizer, token_counts.common), schema
    )
    encoded = materialize_and_cleanup(
        encoded.withColumn("serial", F.monotonically_increasing_id()), "encoded"
    )
    model = train_model(
        encoded.where("NOT held_out"),
        Encoder(tokenizer.value).size + 1,
        architecture,
        seed,
    )

    schema = "serial long, doc_id long, held_out boolean, score double"
    model_scores = map_batches(
        encoded.select("serial", "doc_id", "held_out", "ids"),
        partial(_score_batches, model),
        schema,
    )
    combined_scores = model_scores.join(
        finalize_scores(encoded, token_counts), "serial"
    )
    return combined_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def _encode_batches(
    tokenizer: Broadcast, common: Broadcast, batches: Batches
) -> Batches:
    """Encode texts as subword ids and compute their partial baseline scores.

    Each word is encoded with a leading space. The end-of-text token gets the first id unused by the tokenizer.
    """
    encoder = lasting_encoder(tokenizer.value)
    for batch in split_batches(batches, "text", WORD_BATCH_BYTES):
        tokens = split_tokens(batch["text"])
        encoded_words = encoder.encode(
            pc.binary_replace_slice(tokens.distinct[:-1], 0, 0, b" ")
        )
        flat_ids = np.append(encoded_words.values, encoder.size).astype(
            id_type(encoder.size + 1)
        )
        ids = RaggedArray.of_sizes(flat_ids, np.append(encoded_words.sizes, 1)).take(
            tokens.codes.values
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "ids": RaggedArray(
                    ids.values, ids.bounds[tokens.codes.bounds]
                ).to_binary(),
                **score_common_tokens(tokens, common.value),
            }
        )


def _score_batches(model: SubwordModel, batches: Batches) -> Batches:
    for batch in split_batches(batches, "ids"):
        ids = RaggedArray.from_binary(batch["ids"], id_type(len(model.symbols)))
        yield batch.drop_columns("ids").append_column(
            "score", pa.array(model.log10_probabilities(ids))
        )
