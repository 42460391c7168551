"""Simple-8b encoding (Anh and Moffat, 2010): 64-bit words of a 4-bit selector and equal-width slots.

Each slot stores ``id + 1``. Zero is an escape code: the id is the next entry in a separate list,
so a rare large id does not widen the neighbouring slots. Ids are encoded in independent blocks
with stored offsets, which allows random access and vectorized encoding across blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from lapsewatch.llm.arrays import lengths_to_offsets
from lapsewatch.llm.tokenizing import ID_TYPE

# Slots per word and bits per slot, indexed by selector.
SLOTS_PER_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
)
BITS_PER_SELECTOR = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

IDS_PER_BLOCK = 1024
# Larger ids are escaped, so that a word holds at least four ids except at the end of a block.
MAX_INLINE_ID = 2**15 - 2

WORD_TYPE = np.dtype("<u8")
OFFSET_TYPE = np.dtype("<i8")
_SELECTOR_SHIFT = np.uint64(60)


@dataclass(frozen=True)
class EncodedIds:
    """Simple-8b encoded ids.

    ``offsets`` has one (id, word, escape) offset row per block, plus a final row of totals.
    """

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, ids: np.ndarray) -> Self:
        """Encode unsigned 32-bit ids, greedily packing as many as fit into each word."""
        escape_indices = np.flatnonzero(ids > MAX_INLINE_ID)
        codes = (ids + 1).astype(np.uint16)
        codes[escape_indices] = 0
        block_bounds = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
        best_selectors = _densest_selectors(codes)
        word_starts = _find_word_starts(best_selectors, block_bounds)

        selectors = best_selectors[word_starts]
        words = selectors.astype(WORD_TYPE) << _SELECTOR_SHIFT
        for word_indices, slot, shift, _ in _iter_slot_layouts(selectors):
            words[word_indices] |= (
                codes[word_starts[word_indices] + slot].astype(WORD_TYPE) << shift
            )
        offsets = [
            block_bounds,
            np.searchsorted(word_starts, block_bounds),
            np.searchsorted(escape_indices, block_bounds),
        ]
        return cls(
            words,
            ids[escape_indices].astype(ID_TYPE),
            np.stack(offsets, 1).astype(OFFSET_TYPE),
        )

    @classmethod
    def concatenate(cls, parts: Sequence[Self]) -> Self:
        """Concatenate the parts in order without re-encoding them."""
        block_sizes = [
            np.zeros((1, 3), OFFSET_TYPE),
            *[np.diff(p.offsets, axis=0) for p in parts],
        ]
        return cls(
            np.concatenate([part.words for part in parts]),
            np.concatenate([part.escapes for part in parts]),
            np.cumsum(np.concatenate(block_sizes), axis=0),
        )

    def __len__(self) -> int:
        return int(self.offsets[-1, 0])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
        start_offsets = self.offsets[
            np.searchsorted(self.offsets[:, 0], start, "right") - 1
        ]
        end_offsets = self.offsets[np.searchsorted(self.offsets[:, 0], stop)]
        words = self.words[start_offsets[1] : end_offsets[1]]
        selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
        word_starts = lengths_to_offsets(SLOTS_PER_SELECTOR[selectors])

        codes = np.zeros(word_starts[-1], ID_TYPE)
        for word_indices, slot, shift, mask in _iter_slot_layouts(selectors):
            codes[word_starts[word_indices] + slot] = (
                words[word_indices] >> shift & mask
            )
        ids = codes - 1
        ids[codes == 0] = self.escapes[start_offsets[2] : end_offsets[2]]
        return ids[start - start_offsets[0] : stop - start_offsets[0]]


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """Return, per position, the selector with the most slots that a word starting there can fill."""
    # End each block with a sentinel too wide to share a word, so no word crosses a block boundary.
    sentinel = np.iinfo(codes.dtype).max
    blocks = np.pad(codes, (0, -len(codes) % IDS_PER_BLOCK), constant_values=sentinel)
    window_max = np.pad(
        blocks.reshape(-1, IDS_PER_BLOCK), ((0, 0), (0, 1)), constant_values=sentinel
    )
    selectors = np.full(window_max.shape, len(SLOTS_PER_SELECTOR) - 1, np.uint8)
    window_size = 1
    for slots, bits in zip(
        SLOTS_PER_SELECTOR[-2::-1].tolist(),
        BITS_PER_SELECTOR[-2::-1].tolist(),
        strict=True,
    ):
        step, window_size = slots - window_size, slots
        window_max[:, :-step] = np.maximum(window_max[:, :-step], window_max[:, step:])
        fits = window_max < min(1 << bits, sentinel)
        if not fits.any():
            break
        selectors -= fits
    return selectors[:, :-1].ravel()[: len(codes)]


def _find_word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the position of each word's first id, scanning all blocks in lockstep."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    block_ends = block_bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SLOTS_PER_SELECTOR[selectors[positions]]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_word_start)


def _iter_slot_layouts(selectors: np.ndarray):
    """Yield (word indices, slot, shift, mask) for each nonzero-width slot of each used selector."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(BITS_PER_SELECTOR)) * BITS_PER_SELECTOR
    ):
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(BITS_PER_SELECTOR[selector])
        for slot in range(SLOTS_PER_SELECTOR[selector]):
            yield word_indices, slot, np.uint64(slot * bits), np.uint64((1 << bits) - 1)
