"""Build a dictionary of common corpus words and measure its coverage of names or passwords, without UDFs."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscout.storage import IterationStore

DICTIONARY_SIZE = 20_000
MIN_DOCUMENTS = 3

# Match standalone words only, so substrings of a leaked key are never counted, however often the key is duplicated.
_PLAIN_WORD_PATTERN = (
    r"(?<![\w+/\x{80}-\x{24F}])[A-Za-z]{3,20}+(?![\w+/\x{80}-\x{24F}])"
)
# Matches the words in a camelCase or snake_case identifier, such as parseHTTPReply or parse_http_reply.
_IDENTIFIER_WORD_PATTERN = "[A-Z]?[a-z]++|[A-Z]+(?![a-z])"
_WORDS_PER_BUCKET = 8
# Each partition returns its own top-k words, so the partition count bounds the data collected to the driver.
_RANKING_PARTITIONS = 32


def build_dictionary(
    documents: DataFrame, size: int = DICTIONARY_SIZE
) -> tuple[str, ...]:
    """Return the top ``size`` lowercased ASCII words by document frequency, breaking ties alphabetically.

    All texts are scanned in full. A word counts once per row and must appear in at least ``MIN_DOCUMENTS`` rows. Null
    text has no words, and empty input returns an empty dictionary.
    """
    words = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(_PLAIN_WORD_PATTERN), 0
    )
    distinct_words = F.array_distinct(F.split(F.lower(F.array_join(words, " ")), " "))
    doc_frequencies = (
        documents.select(F.explode(distinct_words).alias("word"))
        .groupBy("word")
        .count()
    )
    with IterationStore(documents.sparkSession) as tables:
        frequent_words = tables.store(
            doc_frequencies.where(f"word != '' AND count >= {MIN_DOCUMENTS}")
        ).coalesce(_RANKING_PARTITIONS)
        return tuple(
            row.word
            for row in frequent_words.orderBy(F.desc("count"), "word")
            .limit(size)
            .collect()
        )


def count_dictionary_chars(name: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters of ``name`` covered by dictionary words, using a literal array of hash buckets for lookup."""
    buckets = [" "] * (len(dictionary) // _WORDS_PER_BUCKET + 1)
    for word in dictionary:
        buckets[zlib.crc32(word.encode()) % len(buckets)] += f"{word} "
    hash_table = F.split(F.lit(",".join(buckets)), ",")

    def add_matched_length(acc: Column, token: Column) -> Column:
        bucket = hash_table[(F.crc32(F.lower(token)) % len(buckets)).cast("int")]
        return acc + F.length(token) * bucket.contains(
            F.concat(F.lit(" "), F.lower(token), F.lit(" "))
        ).cast("int")

    return F.aggregate(
        F.regexp_extract_all(name, F.lit(_IDENTIFIER_WORD_PATTERN), 0),
        F.lit(0),
        add_matched_length,
    )
