"""Detect license notices anywhere in a text, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
A single Aho-Corasick pass finds all seeds, and the ``regex`` library's fuzzy matching verifies
only the text around them. Case and punctuation are ignored. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    length,
    lit,
    sort_array,
    transform,
)

from lapsewatch.llm.arrays import lengths_to_offsets, records
from lapsewatch.llm.texts import CODE_POINT_START, ByteClass, Words, map_texts


class LicenseNotice(NamedTuple):
    """A labelled phrase (lower-case, single-spaced words) and its maximum edit distance."""

    label: str
    phrase: str
    max_edits: int


# Standard names of the four most common licenses.
BASE_NOTICES = (
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("mit", "mit license", 1),
)
# Additional license names, and distinctive phrases from the license texts.
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 5),
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)

_WORD_PATTERN = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORD_BYTES = ByteClass(lambda value: _WORD_PATTERN.match(chr(value)) is not None)
_SCAN_RESULT_SCHEMA = (
    "n_words long, notices array<struct<label: string, phrase: string, edits: long, "
    "first_word: long, start: long, end: long>>"
)


class _Match(NamedTuple):
    start: int
    end: int
    notice: int
    edits: int


def scan_licenses(
    docs_df: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Scan ``text`` for licenses, adding ``notices``, ``n_words``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and any non-ASCII characters, and notices only match
    whole words. Each match has a ``label``, ``phrase``, ``edits``, ``first_word`` (0-based) and a
    ``[start, end)`` span in code points. All exact matches are reported; among overlapping fuzzy
    matches, only the closest is kept. ``labels`` concatenates the distinct labels, and ``score``
    is the highest similarity (1 - edits / phrase length), or 0 if nothing matched.

    Null text is treated as empty. Rows are scanned independently, so ids may be null or
    duplicated. Other columns are preserved unless an added column overwrites them.
    """
    for notice in notices:
        if notice.phrase.split(" ") != _WORD_PATTERN.findall(notice.phrase):
            raise ValueError(
                f"{notice.phrase!r} must be lower-case words and single spaces"
            )
        if not 0 <= 2 * notice.max_edits < len(notice.phrase):
            raise ValueError(f"{notice.phrase!r} cannot have {notice.max_edits} edits")
    similarities = transform(
        "notices", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    return map_texts(
        docs_df, partial(_scan, tuple(notices)), _SCAN_RESULT_SCHEMA
    ).withColumns(
        {
            "labels": join_notice_labels(col("notices")),
            "score": coalesce(array_max(similarities), lit(0.0)),
        }
    )


def join_notice_labels(notices: Column) -> Column:
    """Return the distinct labels of an array of matched notices, sorted and comma-separated."""
    return array_join(sort_array(array_distinct(notices["label"])), ",")


def _scan(notices: tuple[LicenseNotice, ...], texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts, _WORD_BYTES, lower=True)
    offsets = words.offsets
    normalized_text, word_starts = _normalize_text(words)
    matches = np.array(
        _select_best_matches(_find_verified_matches(notices, normalized_text)), np.int64
    ).reshape(-1, 4)
    start, end, notice_idx, edits = matches.T

    first_word, end_word = np.searchsorted(word_starts, [start, end])
    text_idx = np.searchsorted(offsets, first_word, "right") - 1
    byte_positions = [
        words.text_offsets[text_idx],
        words.starts[first_word],
        words.ends[end_word - 1],
    ]
    text_start, start, end = _code_point_positions(words.data, np.array(byte_positions))
    match_records = records(
        label=pa.array([notices[index].label for index in notice_idx], pa.string()),
        phrase=pa.array([notices[index].phrase for index in notice_idx], pa.string()),
        edits=edits,
        first_word=first_word - offsets[text_idx],
        start=start - text_start,
        end=end - text_start,
    )
    matches_by_text = pa.ListArray.from_arrays(
        np.searchsorted(first_word, offsets), match_records
    )
    return records(n_words=np.diff(offsets), notices=matches_by_text)


def _normalize_text(words: Words) -> tuple[str, np.ndarray]:
    """Return a string with one line of single-spaced words per text, and each word's offset."""
    data = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = words.in_word.copy()
    word_offsets = words.offsets
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    data[words.ends[word_offsets[word_offsets > 0] - 1]] = ord("\n")
    normalized_bytes = data[keep_mask].tobytes()
    return normalized_bytes.decode(), _code_point_positions(
        normalized_bytes, lengths_to_offsets(words.ends - words.starts + 1)
    )


def _code_point_positions(data: bytes, byte_positions: np.ndarray) -> np.ndarray:
    continuation_bytes = np.flatnonzero(~CODE_POINT_START.mask(data))
    return byte_positions - np.searchsorted(continuation_bytes, byte_positions)


def _find_verified_matches(
    notices: tuple[LicenseNotice, ...], normalized_text: str
) -> Iterator[_Match]:
    """Yield every span of whole words within a notice's maximum edit distance."""
    expected_starts = {
        (index, hit_last_pos + 1 - seed_end)
        for hit_last_pos, seed_entries in _build_seed_automaton(notices).iter(
            normalized_text
        )
        for index, seed_end in seed_entries
    }
    for index, expected_start in expected_starts:
        _, phrase, max_edits = notices[index]
        for start in _find_word_boundaries(
            normalized_text, expected_start - 1, max_edits
        ):
            for end in _find_word_boundaries(
                normalized_text, expected_start + len(phrase), max_edits
            ):
                candidate = normalized_text[start + 1 : max(end, 0)]
                if (
                    "\n" not in candidate
                    and (edits := _edit_distance(phrase, candidate, max_edits))
                    is not None
                ):
                    yield _Match(start + 1, end, index, edits)


def _find_word_boundaries(normalized_text: str, center: int, radius: int) -> list[int]:
    """Return separator positions within ``radius`` of ``center``; -1 marks the start of text."""
    search_range = range(
        max(center - radius, -1), min(center + radius + 1, len(normalized_text))
    )
    return [position for position in search_range if normalized_text[position] in " \n"]


def _edit_distance(phrase: str, candidate: str, max_edits: int) -> int | None:
    if not _compile_fuzzy_pattern(phrase, max_edits).fullmatch(candidate):
        return None
    return next(
        n
        for n in range(max_edits + 1)
        if _compile_fuzzy_pattern(phrase, n).fullmatch(candidate)
    )


def _select_best_matches(matches: Iterator[_Match]) -> list[_Match]:
    """Keep exact matches, and fuzzy matches that overlap no closer match of the same notice."""
    selected, covered_positions = [], defaultdict(set)
    for match in sorted(set(matches), key=lambda match: (match.edits, match)):
        positions = range(match.start, match.end)
        if match.edits == 0 or covered_positions[match.notice].isdisjoint(positions):
            selected.append(match)
            covered_positions[match.notice].update(positions)
    return sorted(selected)


@cache
def _compile_fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")


@cache
def _build_seed_automaton(notices: tuple[LicenseNotice, ...]) -> ahocorasick.Automaton:
    """Build an automaton mapping each seed to its (notice index, end offset in phrase) pairs."""
    entries_by_seed = defaultdict(list)
    for index, (_, phrase, max_edits) in enumerate(notices):
        split_points = [
            len(phrase) * part // (max_edits + 1) for part in range(max_edits + 2)
        ]
        for start, end in pairwise(split_points):
            entries_by_seed[phrase[start:end]].append((index, end))
    automaton = ahocorasick.Automaton()
    for seed, seed_entries in entries_by_seed.items():
        automaton.add_word(seed, seed_entries)
    automaton.make_automaton()
    return automaton
