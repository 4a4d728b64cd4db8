"""Subword tokenization from a ``tokenizers`` file, encoding each distinct word only once."""

import json
import os
import re
import string
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lanewise.errors import MissingInputError
from lanewise.llm.arrays import RaggedArray

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Encoder cache limits: maximum number of words and maximum bytes per word.
REMEMBERED_WORDS, REMEMBERED_BYTES = 500_000, 32
# Most work is done once per distinct word in a batch, so larger batches amortize it better.
WORD_BATCH_BYTES = 4 << 20
# Latin, Greek and Cyrillic letters. The byte-level pre-tokenizer never splits a run of letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_VISIBLE = _byte_mask(bytes(range(0x21, 0x7F)))
_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
# In UTF-8, lead byte C3 followed by any continuation byte except these two encodes a letter, such as U+00E9.
_ACCENTED = 0xC3
_NO_LETTERS = _byte_mask(b"\x97\xb7")
# Exclude "|" because it follows a letter inside special tokens.
_PUNCTUATION = _byte_mask(string.punctuation.replace("|", "").encode())
# Lead bytes of characters that cannot be whitespace. Multibyte UTF-8 whitespace starts with C2, E1, E2 or E3.
_WORD_START = _VISIBLE | _byte_mask(bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]))
_SPLIT_CANDIDATES = _PUNCTUATION | _byte_mask(b" \n")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file from the driver, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise MissingInputError(
            f"Name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_TOKENIZER_FILE}"
        )
    tokenizer_file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(tokenizer_file.read_text(encoding="utf-8"))


def _find_safe_splits(text: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer always starts a new token, regardless of context."""
    offsets = np.flatnonzero(_SPLIT_CANDIDATES.take(text[2:-1])) + 2
    prev_byte = text[offsets - 1]
    current_byte = text[offsets]
    next_byte = text[offsets + 1]
    starts_word = (current_byte == ord(" ")) & _WORD_START[next_byte]
    ends_line = (current_byte == ord("\n")) & _VISIBLE[prev_byte]
    follows_alnum = _ALPHANUMERIC[prev_byte] | (
        (text[offsets - 2] == _ACCENTED) & ~_NO_LETTERS[prev_byte]
    )
    return offsets[
        starts_word | ends_line | (_PUNCTUATION[current_byte] & follows_alnum)
    ]


def _supports_safe_splits(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsafe_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].isalpha()
        or (
            _find_safe_splits(
                np.frombuffer(f"..{token['content']}.".encode(), np.uint8)
            )
            > 2
        ).any()
        for token in definition["added_tokens"]
    )
    return (
        is_plain_byte_level and not definition["normalizer"] and not has_unsafe_tokens
    )


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    For a plain byte-level tokenizer, texts are split into words at guaranteed token boundaries and
    the ids of frequent words are cached. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_safe_splits(json.loads(definition))
        self._model = self._tokenizer.model
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._spelling = {
            ord(char): pre_tokenize(char)[0][0] for char in f" {_LETTERS}"
        }
        self._known: dict[bytes, bytes] = {}
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts have no tokens."""
        content = RaggedArray.from_binary(texts)
        is_boundary = np.zeros(len(content.values) + 1, bool)
        if self._by_word:
            is_boundary[_find_safe_splits(content.values)] = True
            # Undo splits at a text's trailing space, since they were based on the first byte of the next text.
            last_offsets = content.bounds[1:][content.sizes > 0] - 1
            is_boundary[last_offsets[content.values[last_offsets] == ord(" ")]] = False
        is_boundary[content.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = RaggedArray(content.values, word_bounds).to_binary().dictionary_encode()
        token_ids = self._encode_distinct(words.dictionary).take(
            words.indices.to_numpy()
        )
        return RaggedArray(
            token_ids.values,
            token_ids.bounds[np.searchsorted(word_bounds, content.bounds)],
        )

    def _encode_distinct(self, distinct_words: pa.Array) -> RaggedArray:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self._known.get, words))
        for index in [
            index for index, cached in enumerate(token_ids) if cached is None
        ]:
            token_ids[index] = self._encode_new(words[index].decode(errors="replace"))
            if len(words[index]) <= REMEMBERED_BYTES:
                self._known[words[index]] = token_ids[index]
        if len(self._known) > REMEMBERED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._known) - REMEMBERED_WORDS * 3 // 4):
                self._known.popitem()
        return RaggedArray.from_binary(pa.array(token_ids, pa.large_binary()), ID_TYPE)

    def _encode_new(self, text: str) -> bytes:
        """Encode uncached text. Plain words skip pre-tokenization and go straight to the model at a third of the cost."""
        if self._by_word and _PLAIN_WORD.fullmatch(text):
            token_ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(token_ids)}I", *token_ids)


@lru_cache(maxsize=1)
def lasting_encoder(definition: str) -> Encoder:
    """Return an encoder cached per process, so later tasks on the same worker reuse its word cache."""
    return Encoder(definition)
