"""Word shape features for the PII tagger, with one sequence per line of text.

A shape encodes a word's pattern of digits, case and punctuation but not its letters (``Ann.Lee@x.org`` becomes
``Aa.Aa@a.a``), so the tagger generalises across languages from few examples. A few cue words are matched by spelling.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlab.llm.arrays import (
    Words,
    to_binary_array,
    flatten_bytes,
    owners,
    find_runs,
)
from cohortlab.llm.crf import PackedSequences

# Context words that indicate either PII or a number that is not PII.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle señor señora",
    "naming": "name signed",
    "street": "street avenue road boulevard drive",
    "phone": "phone tel telephone mobile fax call",
    "identity": "ssn passport",
    "card": "card visa mastercard",
    "at": "[at] (at) {at}",
    "dot": "[dot] (dot) {dot}",
    "harmless": "order invoice version isbn page total",
}
CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}

LEADING_PUNCTUATION = "\"'<*#|¡¿«“‘"
TRAILING_PUNCTUATION = "\"'>*#|.,;:!?$%&»”’"
MAX_SHAPE_LENGTH = 24

_LETTERS = (
    string.ascii_uppercase.encode()
    + string.ascii_lowercase.encode()
    + bytes(range(128, 256))
)
_SHAPE_OF_BYTE = bytes.maketrans(
    _LETTERS + string.digits.encode(), b"A" * 26 + b"a" * 154 + b"9" * 10
)


@dataclass(frozen=True)
class FeaturizedTexts:
    """A tokenised batch of texts, with each word's row index and byte range and one CRF sequence per line."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    chains: PackedSequences

    @classmethod
    def of(cls, texts: pa.Array) -> FeaturizedTexts:
        words, (data, offsets) = Words.of(texts), flatten_bytes(texts)
        row_indices = owners(words.per_text)
        line_ids = row_indices + np.searchsorted(
            np.flatnonzero(data == ord("\n")), words.starts
        )
        features, type_ids = _build_word_types(words.spellings)
        starts = words.starts - offsets[row_indices]
        ends = starts + pc.binary_length(words.spellings).to_numpy()[words.codes]
        return cls(
            row_indices,
            starts,
            ends,
            line_ids,
            PackedSequences.of(features, type_ids[words.codes], find_runs(line_ids)[1]),
        )


def _build_word_types(vocabulary: pa.Array) -> tuple[list[tuple[str, ...]], np.ndarray]:
    """Return the features of each distinct (shape, cue, title case) word type, and the type id of each word."""
    data, offsets = flatten_bytes(vocabulary)
    shape_bytes = np.frombuffer(data.tobytes().translate(_SHAPE_OF_BYTE), np.uint8)
    keep_mask = (shape_bytes != np.roll(shape_bytes, 1)) | (shape_bytes == ord("9"))
    keep_mask[offsets[:-1]] = True
    shapes = to_binary_array(
        shape_bytes[keep_mask], np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    ).dictionary_encode()

    trimmed = pc.utf8_trim(vocabulary, LEADING_PUNCTUATION + TRAILING_PUNCTUATION)
    cue_ids = (
        pc.index_in(pc.utf8_lower(trimmed), pa.array(list(CUE_BY_WORD)))
        .fill_null(len(CUE_BY_WORD))
        .to_numpy()
    )
    is_title = pc.utf8_is_title(trimmed).to_numpy(zero_copy_only=False)
    dims = (len(shapes.dictionary) + 1, len(CUE_BY_WORD) + 1, 2)
    type_keys = np.ravel_multi_index(
        (shapes.indices.to_numpy(), cue_ids, is_title), dims
    )
    unique_keys, type_ids = np.unique(type_keys, return_inverse=True)
    shape_names = shapes.dictionary.cast(pa.string()).to_pylist()
    cue_names = [*CUE_BY_WORD.values(), ""]
    word_types = zip(*np.unravel_index(unique_keys, dims), strict=True)
    return [
        _extract_features(shape_names[shape], cue_names[cue], bool(title))
        for shape, cue, title in word_types
    ], type_ids


def _extract_features(shape: str, cue: str, is_title: bool) -> tuple[str, ...]:
    trimmed = shape.lstrip(LEADING_PUNCTUATION).rstrip(TRAILING_PUNCTUATION)
    trimmed = "Aa" if is_title and trimmed == "a" else trimmed
    n_digits = trimmed.count("9")
    unique_chars = "".join(sorted(set(trimmed)))
    has_trailing_punctuation = shape[-1] in TRAILING_PUNCTUATION and bool(trimmed)
    return (
        f"shape={trimmed[:MAX_SHAPE_LENGTH]}",
        f"marks={unique_chars}",
        f"digits={min(n_digits, 20)} letters={'a' in unique_chars or 'A' in unique_chars}",
        f"at={'@' in trimmed[1:-1]} colons={min(trimmed.count(':'), 3)} dots={min(trimmed.count('.'), 4)}",
        f"closed={has_trailing_punctuation} cue={cue}",
        f"closed={has_trailing_punctuation} title={is_title}",
        f"cue={cue}",
    )
