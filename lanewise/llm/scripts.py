"""Unicode script ranges and segmentation of text into single-script letter runs."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lanewise.llm.arrays import RaggedArray, sizes_to_bounds, find_run_bounds

# Inclusive code point ranges of each script's Unicode blocks.
SCRIPT_RANGES = {
    "Latin": [
        (0x0000, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# The first two script ids are reserved for non-letters and letters of unlisted scripts.
_NO_LETTER, _UNLISTED = 0, 1
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2


class LetterRuns(NamedTuple):
    """Dictionary-encoded letter runs per text: ``codes`` indexes ``distinct``, which holds lowercase code points.

    ``starts`` and ``ends`` are each run's offsets in its text. ``scripts`` is the script id of each distinct run.
    """

    codes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    distinct: RaggedArray
    scripts: np.ndarray


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the script id and lowercase lookup tables, indexed by code point."""
    lowercase_lookup = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    script_lookup = np.full(len(lowercase_lookup), _UNLISTED, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), _UNLISTED + 1):
        for first, last in blocks:
            script_lookup[first : last + 1] = script_id
    script_lookup[~np.char.isalpha(lowercase_lookup.view("U1"))] = _NO_LETTER
    uppercase_points = np.flatnonzero(np.char.isupper(lowercase_lookup.view("U1")))
    lowercase_lookup[uppercase_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_points
    ]
    return script_lookup, lowercase_lookup


def find_letter_runs(texts: pa.Array) -> LetterRuns:
    """Find the maximal single-script letter runs in each text. Null texts have no runs."""
    script_lookup, lowercase_lookup = _build_lookup_tables()
    strings = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    text_bounds = sizes_to_bounds(np.array([len(text) + 1 for text in strings]))
    code_points = np.frombuffer(" ".join(strings).encode("utf-32-le"), "<u4")
    scripts = script_lookup.take(code_points)
    run_bounds = find_run_bounds(scripts)
    is_word = scripts[run_bounds[:-1]] != _NO_LETTER
    starts = run_bounds[:-1][is_word]
    ends = run_bounds[1:][is_word]
    words = (
        RaggedArray.of_sizes(
            lowercase_lookup.take(code_points[scripts != _NO_LETTER]), ends - starts
        )
        .to_binary()
        .dictionary_encode()
    )
    codes = RaggedArray(words.indices.to_numpy(), np.searchsorted(starts, text_bounds))
    distinct = RaggedArray.from_binary(words.dictionary, np.uint32)
    offsets = np.repeat(text_bounds[:-1], codes.sizes)
    return LetterRuns(
        codes,
        starts - offsets,
        ends - offsets,
        distinct,
        script_lookup[distinct.values[distinct.bounds[:-1]]],
    )
