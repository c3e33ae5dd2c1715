"""Column expressions and Unicode helpers for text processing."""

from __future__ import annotations

import string
import sys
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def all_unicode_chars() -> str:
    """Return every non-surrogate Unicode character in order, for probing how a library handles each one."""
    return (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def byte_count(text: Column) -> Column:
    """Return the UTF-8 length of ``text`` in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses the built-in ``lower``, which is faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_lowercase_words(text: Column, word_pattern: str) -> Column:
    """Return all matches of ``word_pattern`` after applying ``lower_ascii``. Null is treated as an empty string."""
    return F.regexp_extract_all(
        F.coalesce(lower_ascii(text), F.lit("")), F.lit(word_pattern), 0
    )


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(elements, start)`` to each sliding window of ``window_size`` elements in an array.

    The result is empty if the array is shorter than the window. ``items`` is evaluated once per window element, so it
    must be a precomputed column rather than an expression.
    """
    starts = F.when(
        F.size(items) >= window_size, F.sequence(F.lit(0), F.size(items) - window_size)
    ).otherwise(F.array())
    return F.transform(
        starts,
        lambda start: func(
            [items[start + offset] for offset in range(window_size)], start
        ),
    )


def document_key() -> Column:
    """Return a composite key that distinguishes documents even when ``doc_id`` is null or duplicated.

    Rows with the same id and text share a key.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
