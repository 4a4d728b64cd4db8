"""Word tokenization on ASCII whitespace: spaces, tabs, line breaks and form feeds."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.arrays import RaggedArray, hash_strings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column) -> Column:
    """Return the words in ``text`` as an array. Null becomes an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Trim ``text`` and collapse whitespace to single spaces. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, where ``codes`` indexes into ``distinct``."""

    codes: RaggedArray
    distinct: pa.Array

    def hashes(self) -> RaggedArray:
        return RaggedArray(
            hash_strings(self.distinct)[self.codes.values], self.codes.bounds
        )


def split_words(texts: pa.Array) -> Words:
    """Split each text into words, dictionary-encoded as bytes. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    sizes = word_lists.value_lengths().fill_null(0).to_numpy()
    return Words(
        RaggedArray.of_sizes(encoded.indices.to_numpy(), sizes), encoded.dictionary
    )


def find_word_starts(texts: RaggedArray) -> RaggedArray:
    """Return the start offsets of each text's words in ``texts.values``."""
    is_word_byte = (texts.values != 0x20) & (
        (texts.values < 0x09) | (texts.values > 0x0D)
    )
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_word_byte & follows_boundary[:-1])
    return RaggedArray(starts, np.searchsorted(starts, texts.bounds))
