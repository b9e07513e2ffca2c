"""License detection in documents, using templates compiled to word-level automata.

A template's mandatory words must all match exactly and in order; only its optional and replaceable
regions may differ. ASCII case, punctuation and whitespace are ignored, so comment markers and line
breaks do not affect matching. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabwright.llm.corpus import select_texts
from tabwright.llm.license_templates import TEMPLATES
from tabwright.llm.words import NON_ALPHANUMERIC_BYTES, TokenizedTexts, slice_batches

MARKUP_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
CHARACTERS_PER_WORD = 5
DEFAULT_REPLACEMENT_WORDS = 20

MATCH_TYPE = pa.struct(
    [("first_word", pa.int64()), ("end_word", pa.int64()), ("label", pa.string())]
)
SCAN_RESULT_SCHEMA = (
    "doc_id long, n_words long, covered_words long, "
    "matches array<struct<first_word: long, end_word: long, label: string>>"
)


class TemplateAutomaton:
    """A template compiled to a nondeterministic finite automaton (NFA), with state sets as bitmasks.

    Consuming a word advances a state to the next bit if it expects that word or is a wildcard. A region adds
    epsilon transitions to the state after it: from its first state if optional, from all if replaceable.
    """

    def __init__(self, label: str, template: str):
        self.label = label
        self._expects: dict[bytes, int] = {}
        self._expects_any = self._start = 0
        self._skips: list[tuple[int, int]] = []
        state, open_regions = 1, []
        literals, tags, attributes = (
            MARKUP_PATTERN.split(template)[offset::3] for offset in range(3)
        )
        for literal, tag, tag_attributes in zip(
            literals, [*tags, None], [*attributes, None], strict=True
        ):
            words = _tokenize_texts(pa.array([literal]))
            if words.counts[0] and not open_regions and not self._start:
                self._start, self._anchor = state, words.hashes()
            for word in map(words.word, range(words.counts[0])):
                self._expects[word] = self._expects.get(word, 0) | state
                state <<= 1
            if tag == "beginOptional":
                open_regions.append(state)
            elif tag == "endOptional" and open_regions:
                self._skips.append((open_regions.pop(), state))
            elif tag == "var":
                exit_state = state << _parse_replacement_word_limit(tag_attributes)
                self._expects_any |= exit_state - state
                self._skips.append((exit_state - state, exit_state))
                state = exit_state
        if (
            open_regions
            or tags.count("beginOptional") != tags.count("endOptional")
            or not self._start
        ):
            raise ValueError(
                f"The template of {label} needs balanced markup and a mandatory word."
            )
        self._accepting = state
        # Sort so that a single pass follows chained epsilon transitions.
        self._skips.sort()

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions where the first mandatory words occur. Earlier regions cannot affect a match."""
        positions = np.flatnonzero(
            hashes[: max(0, len(hashes) - len(self._anchor) + 1)] == self._anchor[0]
        )
        for offset, expected_hash in enumerate(self._anchor[1:], 1):
            positions = positions[hashes[positions + offset] == expected_hash]
        return positions

    def match(self, words: TokenizedTexts, start: int, end: int) -> int | None:
        """Return the exclusive end of the longest match at word ``start`` within ``[start, end)``, or None."""
        states, match_end = self._start, None
        for position in range(start, end):
            states = (
                states
                & (self._expects.get(words.word(position), 0) | self._expects_any)
            ) << 1
            if not states:
                break
            for sources, target in self._skips:
                if states & sources:
                    states |= target
            if states & self._accepting:
                match_end = position + 1
        return match_end


def find_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Scan for ``(label, template)`` pairs and return ``doc_id, n_words, covered_words, matches`` per row.

    Each match is ``first_word, end_word, label``, with zero-based word offsets and an exclusive end. It starts
    at the template's first mandatory word. All matches are returned in order, including overlapping ones.

    Null or empty text has no words. Rows are scanned independently, including those with null or
    duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    automata = [TemplateAutomaton(label, template) for label, template in templates]
    return (
        select_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(partial(_scan_batches, automata), SCAN_RESULT_SCHEMA)
    )


def _scan_batches(
    automata: list[TemplateAutomaton], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = _tokenize_texts(batch["text"])
        hashes, offsets = words.hashes(), words.offsets
        matches = [[] for _ in range(len(batch))]
        is_covered = np.zeros(len(hashes), bool)
        for automaton in automata:
            positions = automaton.places(hashes)
            for start, row in zip(
                positions,
                np.searchsorted(offsets, positions, side="right") - 1,
                strict=True,
            ):
                if end := automaton.match(words, start, offsets[row + 1]):
                    matches[row].append(
                        (start - offsets[row], end - offsets[row], automaton.label)
                    )
                    is_covered[start:end] = True
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "covered_words": np.diff(
                    np.searchsorted(np.flatnonzero(is_covered), offsets)
                ),
                "matches": pa.array(map(sorted, matches), pa.list_(MATCH_TYPE)),
            }
        )


def _tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts), NON_ALPHANUMERIC_BYTES)


def _parse_replacement_word_limit(tag_attributes: str) -> int:
    limit_match = re.search(r'match="\.\{\d*,(\d+)\}"', tag_attributes)
    return (
        math.ceil(int(limit_match[1]) / CHARACTERS_PER_WORD)
        if limit_match
        else DEFAULT_REPLACEMENT_WORDS
    )
