"""A word-level BPE tokenizer, compiled into a deterministic transducer that counts tokens.

The input symbols are code points. Each state holds the kind of word being read and the suffix of
that word whose tokens could still change. Each transition outputs the number of tokens that it
finalises. The full automaton would be huge, so, as in a lazy DFA regex engine, transitions are
compiled on first use and cached in a fixed-size hash table.
"""

import json
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers

START = 0
TABLE_BITS = 22
# The automaton is reset once it exceeds this many states (about 100 MB).
MOST_STATES = 700_000

# State modes: the kind of word being read. The first four also serve as character classes.
_SPACE, _LETTERS, _DIGIT, _MARKS, _CONTRACTION = " a0!'"
# English contractions that are pre-tokenized as separate words, and their incomplete prefixes.
_CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
_UNFINISHED_CONTRACTIONS = {"'r", "'v", "'l"}

_CODE_POINT_BITS = 21
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class CountingTransducer:
    """Counts tokens in NFC text that has no special tokens. A space returns to ``START``."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.special_tokens = [token["content"] for token in config["added_tokens"]]
        suffix = config["model"]["end_of_word_suffix"]
        vocabulary = config["model"]["vocab"]
        subwords = {token.removesuffix(suffix or "") for token in vocabulary}
        self._token_beginnings = {
            s[: end + 1] for s in subwords for end in range(len(s))
        }

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._ended_word = tokenizer.model
        config["model"]["end_of_word_suffix"] = None
        self._open_word = Tokenizer.from_str(json.dumps(config)).model

        self._characters = lru_cache(100_000)(self._characters)
        self._token_starts = lru_cache(100_000)(self._token_starts)
        self._reset()

    def advance(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one vectorised transition and return the next states and emitted token counts."""
        keys = states << _CODE_POINT_BITS | code_points
        slots = (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - TABLE_BITS)
        ).view(np.int64)
        cached_keys, transitions = self._table.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            missing_keys = keys[misses].tolist()
            compiled = {key: self._compile(key) for key in set(missing_keys)}
            transitions[misses] = [compiled[key] for key in missing_keys]
            self._table[slots[misses]] = np.stack(
                [keys[misses], transitions[misses]], axis=1
            )
        return transitions >> 32, transitions & 0xFFFFFFFF

    def trim(self) -> None:
        """Reset the automaton if it has too many states. Only ``START`` is valid after a reset."""
        if len(self._states) > MOST_STATES:
            self._reset()

    def _reset(self) -> None:
        self._states, self._numbers = [_SPACE], {_SPACE: START}
        self._table = np.full((1 << TABLE_BITS, 2), -1, np.int64)

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CODE_POINT_BITS)
        state, emitted = self._states[state_id], 0
        for kind, symbols in self._characters(code_point):
            state, num_tokens = self._read(state[0], state[1:], kind, symbols)
            emitted += num_tokens
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state] << 32 | emitted

    def _characters(self, code_point: int) -> list[tuple[str, str]]:
        """Lowercase a code point and return each character's class and byte-level symbols.

        Uses the tokenizer's own pre-tokenizer so that both follow the same Unicode version.
        """
        classified = []
        for character in normalizers.Lowercase().normalize_str(chr(code_point)):
            if not (pre_tokens := self._split(character)):
                classified.append((_SPACE, ""))
                continue
            kinds = (
                k for k in (_LETTERS, _MARKS) if len(self._split(k + character)) == 1
            )
            classified.append((next(kinds, _DIGIT), pre_tokens[0][0]))
        return classified

    def _read(self, mode: str, tail: str, kind: str, symbols: str) -> tuple[str, int]:
        emitted = 0
        if mode == _CONTRACTION:
            if tail + symbols in _CONTRACTIONS:
                return _SPACE, self._count(tail + symbols)
            if kind == _LETTERS and tail + symbols in _UNFINISHED_CONTRACTIONS:
                return _CONTRACTION + tail + symbols, 0
            if tail == "'":
                mode = _MARKS
            else:
                mode = _LETTERS
                tail = tail[1:]
                emitted = self._count("'")
        if kind == mode and kind in (_LETTERS, _MARKS):
            tail, num_final = self._drop_final_tokens(tail + symbols)
            return mode + tail, emitted + num_final
        return (
            _CONTRACTION if symbols == "'" else kind
        ) + symbols, emitted + self._count(tail)

    def _drop_final_tokens(self, tail: str) -> tuple[str, int]:
        """Strip leading tokens that further input cannot change; return the rest and their count.

        BPE encodes the two sides of a token boundary independently. For any continuation of the
        word, the token covering the last symbol starts where the rest of the tail is a token
        prefix, and the text before it is encoded independently. A boundary shared by all such
        start positions is final.
        """
        if tail in self._token_beginnings:
            return tail, 0
        boundary_mask = -1
        for start in range(1, len(tail)):
            if tail[start:] in self._token_beginnings:
                boundary_mask &= self._token_starts(tail[:start])
        return tail[boundary_mask.bit_length() - 1 :], boundary_mask.bit_count() - 1

    def _token_starts(self, prefix: str) -> int:
        """Return a bitmask of the token boundaries in a word prefix, including both ends."""
        boundary_mask, position = 1, 0
        for token in self._open_word.tokenize(prefix):
            position += len(token.value)
            boundary_mask |= 1 << position
        return boundary_mask

    def _count(self, suffix: str) -> int:
        return len(self._ended_word.tokenize(suffix))
