"""Count tokens without materializing them, by running a compiled tokenizer over chunks in parallel.

Each text is split into fixed-length chunks, regardless of word boundaries. Each chunk has a
transition map from its entry state to its exit state and the number of tokens emitted. The maps
of all chunks in a batch are computed in one vectorized operation and then composed with a
parallel prefix scan (Mytkowicz, Musuvathi and Schulte, 2014). No shuffle is required.
"""

import json
import re
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import normalizers

from lapsewatch.llm.arrays import lengths_to_offsets, ranges, records
from lapsewatch.llm.texts import map_texts
from lapsewatch.llm.tokenizing import is_word_bpe, read_tokenizer
from lapsewatch.llm.transducer import START, CountingTransducer

CHUNK_LENGTH = 128
# Number of preceding symbols used for the initial prediction of a chunk's entry state.
LOOKBACK = 24

# Text without these characters is already NFC-normalized.
_MAY_COMPOSE = re.compile(r"[^\x00-\u02FF]")
_transducer = lru_cache(maxsize=1)(CountingTransducer)


class _TransitionMaps(NamedTuple):
    """State transitions of all chunks. Entries and exits are packed as ``chunk << 32 | state``."""

    entries: np.ndarray
    exits: np.ndarray
    tokens: np.ndarray


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for the untruncated ``text``.

    Counts match the ``tokenizers`` library without added BOS or EOS tokens; a special token that
    appears in the text counts as one token. Null text is treated as empty. Rows are counted
    independently, so ids may be null or duplicated. Input columns are preserved unless an output
    column has the same name.
    """
    definition = read_tokenizer(tokenizer_path)
    if not is_word_bpe(json.loads(definition)):
        raise ValueError("Only a BPE over lower-cased words can be compiled")
    return map_texts(docs, partial(_count, definition), "n_bytes long, n_tokens long")


def _count(definition: str, texts: pa.Array) -> pa.StructArray:
    transducer = _transducer(definition)
    transducer.trim()
    padded_texts, special_counts = zip(
        *[_prepare(text, transducer) for text in texts.to_pylist()], strict=True
    )
    symbols = np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<i4").reshape(
        -1, CHUNK_LENGTH
    )
    chunk_offsets = lengths_to_offsets(
        [len(text) // CHUNK_LENGTH for text in padded_texts]
    )

    maps = _build_transition_maps(transducer, symbols)
    remaining_tokens = _compose_transition_maps(maps)[
        np.searchsorted(maps.entries, chunk_offsets << 32 | START)
    ]
    n_bytes = pc.binary_length(texts).cast(pa.int64())
    return records(
        n_bytes=n_bytes, n_tokens=np.array(special_counts) - np.diff(remaining_tokens)
    )


def _prepare(text: str, transducer: CountingTransducer) -> tuple[str, int]:
    """Remove special tokens, normalize to NFC and pad with spaces to a whole number of chunks.

    Return the padded text, which always ends in a space, and the number of special tokens removed.
    """
    n_special_tokens = 0
    for token in transducer.special_tokens:
        n_special_tokens += text.count(token)
        text = text.replace(token, " ")
    if not text.isascii() and _MAY_COMPOSE.search(text):
        text = normalizers.NFC().normalize_str(text)
    return text + " " * (CHUNK_LENGTH - len(text) % CHUNK_LENGTH), n_special_tokens


def _build_transition_maps(
    transducer: CountingTransducer, symbols: np.ndarray
) -> _TransitionMaps:
    """Compute each chunk's transitions for all exit states of the previous chunk, sorted by entry.

    The predicted entry state is correct whenever the lookback contains a space, so one pass is
    almost always enough. A state that was not predicted is also run speculatively on a growing
    number of subsequent chunks, so even a long periodic word converges in a few passes.
    """
    maps = _TransitionMaps(*np.empty((3, 0), np.int64))
    entries = np.arange(len(symbols)) << 32 | _predict_entry_states(transducer, symbols)
    lookahead = 1
    while len(entries):
        chunk_ids = entries >> 32
        states, token_counts = _run(
            transducer, entries & 0xFFFFFFFF, symbols[chunk_ids]
        )
        exits = (chunk_ids + 1) << 32 | states
        maps = _TransitionMaps(
            *np.concatenate([maps, [entries, exits, token_counts]], axis=1)
        )

        unresolved = np.setdiff1d(exits, maps.entries)
        n_chunks_ahead = np.minimum(lookahead, len(symbols) - (unresolved >> 32))
        candidates = ranges(unresolved >> 32, n_chunks_ahead) << 32 | np.repeat(
            unresolved & 0xFFFFFFFF, n_chunks_ahead
        )
        entries = np.setdiff1d(candidates, maps.entries)
        lookahead = min(2 * lookahead, len(symbols))
    return _TransitionMaps(*np.array(maps)[:, np.argsort(maps.entries)])


def _predict_entry_states(
    transducer: CountingTransducer, symbols: np.ndarray
) -> np.ndarray:
    lookback = symbols[:-1, -LOOKBACK:]
    # Mask everything before the last space to avoid compiling states for truncated words.
    before_space = np.logical_or.accumulate(lookback[:, ::-1] == ord(" "), axis=1)[
        :, ::-1
    ]
    last_words = np.where(before_space, ord(" "), lookback)
    states, _ = _run(transducer, np.full(len(lookback), START), last_words)
    return np.append(START, states)


def _run(
    transducer: CountingTransducer, states: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run each row of ``symbols`` from its initial state; return final states and token counts."""
    token_counts = np.zeros(len(states), np.int64)
    for column in np.ascontiguousarray(symbols.T):
        states, n_emitted = transducer.advance(states, column)
        token_counts += n_emitted
    return states, token_counts


def _compose_transition_maps(maps: _TransitionMaps) -> np.ndarray:
    """Return the token count from each entry to the end of the batch, plus a trailing zero.

    Uses pointer jumping, which takes log2(chunks) steps.
    """
    end = len(maps.entries)
    successors = np.append(np.searchsorted(maps.entries, maps.exits), end)
    token_counts = np.append(maps.tokens, 0)
    while (successors != end).any():
        token_counts = token_counts + token_counts[successors]
        successors = successors[successors]
    return token_counts
