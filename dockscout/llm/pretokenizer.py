"""Vectorized version of the ``tokenizers`` byte-level pre-tokenizer, based on comparing adjacent characters.

Text is split into pre-tokens: contractions and runs of letters, digits, other symbols or whitespace. A single space is
attached to the following pre-token. Each boundary depends only on three characters to either side, so texts of any
length can be processed in chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, normalizers

from dockscout.llm.text import code_points, all_unicode_chars

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CHUNK_BYTES = 1 << 18
_CONTEXT_BYTES = 32


class ByteLevelSplitter:
    """Finds pre-token boundaries. Character classes come from ``tokenizers``, whose Unicode data is not Python's."""

    def __init__(self, chunk_bytes: int = _CHUNK_BYTES):
        self._stretch_bytes = chunk_bytes
        characters = all_unicode_chars()
        self._kind_of = np.full(ord(characters[-1]) + 1, _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
            (_BLANK, r"\s"),
        ):
            matching_chars = normalizers.Replace(
                Regex(f"[^{pattern}]+"), ""
            ).normalize_str(characters)
            self._kind_of[code_points(matching_chars)] = char_class

    def piece_starts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of pre-token starts over the UTF-8 bytes in ``data``, given the mask of text starts."""
        starts = np.zeros(len(data), bool)
        for chunk_start in range(0, len(data), self._stretch_bytes):
            chunk_end = chunk_start + self._stretch_bytes
            low, high = (
                _find_character_start(data, offset)
                for offset in (chunk_start - _CONTEXT_BYTES, chunk_end + _CONTEXT_BYTES)
            )
            is_lead_byte = data[low:high] & 0xC0 != 0x80
            codepoints = code_points(data[low:high].tobytes().decode())
            window_mask = np.zeros(high - low, bool)
            window_mask[is_lead_byte] = self._character_starts(
                codepoints, text_starts[low:high][is_lead_byte]
            )
            starts[chunk_start:chunk_end] = window_mask[
                chunk_start - low : chunk_end - low
            ]
        return starts

    def _character_starts(
        self, codepoints: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kind_of[codepoints]
        ends_whitespace_run = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~is_text_start[1:]
        )
        starts = is_text_start.copy()
        starts[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            codepoints[:-1] != ord(" ")
        )
        starts[:-1] |= ends_whitespace_run
        apostrophes = np.flatnonzero(starts & (codepoints == ord("'")))
        for contraction in CONTRACTIONS:
            positions = _filter_by_lookahead(
                apostrophes, code_points(contraction)[1:], codepoints, is_text_start
            )
            starts[positions + 1] = False
            starts[
                positions[positions + len(contraction) < len(codepoints)]
                + len(contraction)
            ] = True
        return starts


def _filter_by_lookahead(
    positions: np.ndarray,
    lookahead: Sequence[int],
    codepoints: np.ndarray,
    is_text_start: np.ndarray,
) -> np.ndarray:
    """Return the positions that are followed by the ``lookahead`` code points within the same text."""
    positions = positions[positions + len(lookahead) < len(codepoints)]
    for offset, expected in enumerate(lookahead, start=1):
        positions = positions[
            (codepoints[positions + offset] == expected)
            & ~is_text_start[positions + offset]
        ]
    return positions


def _find_character_start(data: np.ndarray, offset: int) -> int:
    """Clamp ``offset`` to the bounds of ``data`` and move it back to the nearest UTF-8 character boundary."""
    offset = min(max(offset, 0), len(data))
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset
