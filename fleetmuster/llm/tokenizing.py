"""Token encoding with the `tokenizers` library, caching the ids of each distinct word per Python worker."""

from __future__ import annotations

import json
import os
from array import array
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetmuster.llm.arrays import lengths_to_offsets, iter_chunk_slices, concat_ranges
from fleetmuster.llm.tasks import broadcast_by_value
from fleetmuster.llm.texts import TextBatch, WordSpans, byte_class, split_at_offsets

FOLDER_VARIABLE = "TOKENIZER_DIR"
# Limits each worker's word cache to about 60 MB. The cache is cleared when it is full.
MAX_REMEMBERED_IDS = 1 << 23
_BYTES_PER_CALL = 2_000

# Pre-tokenizer pattern used by BPE vocabularies with end-of-word markers.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BLANKS, _STOPS = b" \n", b".,;:!?"
_IS_BLANK = byte_class(_BLANKS)
_IS_STOP = byte_class(_STOPS)
_IS_LETTER = byte_class(value for value in range(128) if bytes([value]).isalpha())
_IS_VISIBLE = byte_class([*range(0x21, 0x7F), *range(0x80, 0x100)])
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MAY_BE_WIDE_SPACE = byte_class([0x80, 0x81, 0x9A, 0xA0, 0xC2])


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(FOLDER_VARIABLE)
    if not directory:
        raise ValueError(f"Set {FOLDER_VARIABLE} to the folder that holds {name}.")
    return os.path.join(directory, name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast:
    """Broadcast an `Encoder` to all tasks. `tokenizer_file` only needs to exist on the driver."""
    return broadcast_by_value(
        spark, Encoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    )


class Encoder:
    """Caching encoder equivalent to tokenizing each full text without special tokens and appending `end_id`.

    With common pre-tokenizer patterns, a token never extends from a visible character into whitespace, or from a
    letter into punctuation. Texts are split at those boundaries, and each distinct segment is tokenized once.
    Tokenizers with any other pre-tokenization or normalisation receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(tokenizer_json))
        self._end_id = end_id
        self._forget()

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of `texts` and the per-text offsets."""
        boundaries = (
            _find_word_boundaries(texts) if self._by_word else np.unique(texts.offsets)
        )
        words = WordSpans(
            texts.data,
            boundaries[:-1],
            np.diff(boundaries),
            np.searchsorted(boundaries, texts.offsets),
        )
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        is_uncached = (
            self._hashes.take(np.searchsorted(self._hashes, hashes), mode="clip")
            != hashes
        )
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        self._learn(
            hashes[is_uncached],
            split_at_offsets(texts.data, boundaries).take(word_indices[is_uncached]),
        )

        cache_indices = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_indices][codes]
        sizes = self._sizes[cache_indices][codes]
        ids = np.frombuffer(self._ids, np.uint32).take(concat_ranges(starts, sizes))
        offsets = lengths_to_offsets(sizes)[words.offsets]
        return np.insert(ids, offsets[1:], self._end_id).astype(
            "<u4", copy=False
        ), offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        # Reset the cache: sorted word hashes, and the start and length of each word's token ids in `_ids`.
        self._hashes = np.zeros(1, np.uint64)
        self._starts, self._sizes, self._ids = (
            np.zeros(1, np.int32),
            np.zeros(1, np.int32),
            array("I"),
        )

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        is_plain = np.array(
            [
                self._by_word and word[0] == " " and word[1:].isalpha()
                for word in strings
            ],
            bool,
        )
        starts, sizes, byte_lengths = (
            *np.zeros((2, len(strings)), np.int32),
            pc.binary_length(words).to_numpy(),
        )
        for group in (np.flatnonzero(is_plain), np.flatnonzero(~is_plain)):
            for indices in (
                group[chunk]
                for chunk in iter_chunk_slices(byte_lengths[group], _BYTES_PER_CALL)
            ):
                ids, sizes[indices] = self._tokenize(
                    [strings[i] for i in indices.tolist()], is_plain[indices[0]]
                )
                starts[indices] = (
                    len(self._ids) + lengths_to_offsets(sizes[indices])[:-1]
                )
                self._ids.fromlist(ids)
        positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._starts, self._sizes = np.insert(
            self._starts, positions, starts
        ), np.insert(self._sizes, positions, sizes)

    def _tokenize(self, words: list[str], plain: bool) -> tuple[list[int], np.ndarray]:
        """Return the token ids of `words` and the token count per word.

        `plain` words (a space followed by letters) are joined for speed; the tokenizer splits them into the same words.
        """
        tokenizer_input = "".join(words) if plain else words
        encoded = self._tokenizer.encode(
            tokenizer_input, is_pretokenized=not plain, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return (
            (encoded.ids, sizes)
            if len(sizes) == len(words)
            else self._tokenize(words, plain=False)
        )


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    visible = texts.marks(_IS_VISIBLE).copy()
    visible[1:] &= ~texts.marks(_MAY_BE_WIDE_SPACE)[:-1]
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = (
        visible[:-1] & texts.marks(_IS_BLANK)[1:]
        | texts.marks(_IS_LETTER)[:-1] & texts.marks(_IS_STOP)[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer is known to encode segments between `_find_word_boundaries` independently."""

    def get_steps(stage: str, list_key: str) -> list[dict]:
        return config[stage].get(list_key, [config[stage]]) if config.get(stage) else []

    def is_local_normalizer(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return step["type"] in ("NFC", "Lowercase") or collapses_whitespace

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True) and not step["add_prefix_space"]
        return (
            step.get("pattern") == {"Regex": _WORD_END_PATTERN}
            and step["behavior"] == "Removed"
            and step["invert"]
        )

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and not set(token["content"].encode()) & set(
            _BLANKS + _STOPS
        )

    return (
        all(map(is_local_normalizer, get_steps("normalizer", "normalizers")))
        and any(map(is_word_splitter, get_steps("pre_tokenizer", "pretokenizers")[:1]))
        and all(map(is_split_safe, config.get("added_tokens", [])))
    )
