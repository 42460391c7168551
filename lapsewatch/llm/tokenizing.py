"""Encode texts into the same token ids that the ``tokenizers`` library produces.

Most of a corpus consists of a few distinct words. Texts are therefore split at positions that no
token can span, and only fragments missing from the worker's cache are passed to the library.
"""

import json
import os
import re
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lapsewatch.llm.arrays import (
    to_python_list,
    to_binary_array,
    distinct,
    get_string_buffers,
)

# Token id columns are binary: one little-endian unsigned 32-bit integer per id.
ID_TYPE = np.dtype("<u4")
# Each worker caches between this many fragments and twice as many, using at most about 100 MB.
REMEMBERED_FRAGMENTS = 300_000
_LONGEST_REMEMBERED = 32
# A matching fragment is a single word normalised per character, so it can skip the pre-tokenizer.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Normalizer and pre-tokenizer steps of a BPE with end-of-word markers, as in its JSON config.
_WORD_BPE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The corresponding steps for a standard byte-level BPE.
_BYTE_BPE_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as a JSON string that can be shipped to executors with each task.

    Relative paths are resolved against ``TOKENIZER_DIR`` if it is set.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def is_word_bpe(config: dict) -> bool:
    """True for a BPE over lower-cased words that marks their ends."""
    return _matches_bpe_pipeline(config, _WORD_BPE_STEPS)


def encode_documents(
    tokenizer_json: str, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
    ids, offsets = _get_encoder(tokenizer_json).encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _CachingEncoder(dict):
    """Encoder that caches the token ids of recently seen fragments."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._may_cut = is_word_bpe(config) or _matches_bpe_pipeline(
            config, _BYTE_BPE_STEPS
        )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spellings = (
            list(map(self._spell, map(chr, range(256)))) if self._may_cut else None
        )
        self._older = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self) > REMEMBERED_FRAGMENTS:
            self._older = self.copy()
            self.clear()
        data, text_offsets = get_string_buffers(texts)
        split_points = (
            _find_split_points(data, text_offsets)
            if self._may_cut
            else distinct(text_offsets)
        )
        fragments = to_binary_array(data, split_points).dictionary_encode()
        encoded = list(map(self.__getitem__, to_python_list(fragments.dictionary)))
        ids, id_offsets = get_string_buffers(
            pa.array(encoded, pa.large_binary()).take(fragments.indices)
        )
        first_fragment_indices = np.searchsorted(split_points, text_offsets)
        return ids.view(ID_TYPE), id_offsets[first_fragment_indices] // ID_TYPE.itemsize

    def __missing__(self, fragment: bytes) -> bytes:
        ids = self._older.get(fragment) or self._tokenize(fragment.decode())
        if len(fragment) <= _LONGEST_REMEMBERED:
            self[fragment] = ids
        return ids

    def _tokenize(self, fragment: str) -> bytes:
        if self._may_cut and _PLAIN_WORD.fullmatch(fragment):
            ids = [
                token.id for token in self._merge(fragment.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode(fragment, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _spell(self, character: str) -> str:
        """Apply the normalizer and pre-tokenizer to a single character."""
        if self._tokenizer.normalizer:
            character = self._tokenizer.normalizer.normalize_str(character)
        words = self._tokenizer.pre_tokenizer.pre_tokenize_str(character)
        return "".join(word for word, _ in words)


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be split without affecting tokenization.

    These are text boundaries, whitespace after non-whitespace, and a full stop or comma after a-z.
    """
    previous, current = data[1:-1], data[2:]
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    # No character with a UTF-8 lead byte from 0xC3 to 0xDF is whitespace.
    after_non_space = ((previous > 0x20) & (previous < 0x7F)) | (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[2:-1] = after_non_space & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    split_mask[2:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    split_mask[text_offsets] = True
    return np.flatnonzero(split_mask)


def _matches_bpe_pipeline(config: dict, expected_steps: list[dict]) -> bool:
    """Check for a standard BPE with the expected steps and only ``<|name|>``-style added tokens."""
    steps = []
    for component, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config.get(component):
            steps += config[component].get(sequence_key, [config[component]])
    has_standard_tokens = all(
        token["content"] == f"<|{token['content'][2:-2]}|>"
        and token["content"][2:-2].isidentifier()
        and not any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in config["added_tokens"]
    )
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    is_standard_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    return steps == expected_steps and has_standard_tokens and is_standard_bpe
