"""Normalised word counts equal a brute-force Python count on the odd-row tables."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

from kiln.plans import text

# Unicode White_Space characters (the property Java's \p{IsWhite_Space} tests).
WHITE_SPACE = "\t\n\u000b\u000c\r \u0085                 　"


def letter_or_digit(ch: str) -> bool:
    return unicodedata.category(ch)[0] in ("L", "N")


def brute_force(lines) -> Counter:
    counts: Counter = Counter()
    splitter = re.compile("[" + re.escape(WHITE_SPACE) + "]+")
    for line in lines:
        if line is None:
            continue
        for piece in splitter.split(line):
            word = piece.lower()
            start, end = 0, len(word)
            while start < end and not letter_or_digit(word[start]):
                start += 1
            while end > start and not letter_or_digit(word[end - 1]):
                end -= 1
            if word[start:end]:
                counts[word[start:end]] += 1
    return counts


def test_normalized_counts_match_brute_force(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        lines = pq.read_table(os.path.join(folder, "text_lines.parquet")).column("line").to_pylist()
        want = brute_force(lines)
        got = {r["word"]: r["count"] for r in text.word_count_normalized(spark, folder).collect()}
        assert got == dict(want)
