"""Licence detection with ordered signature rules.

A text is read as lower-case words. A rule is tried only if the text has all of
its keywords, so most texts cost one look at their words. Of overlapping
matches, one that lies inside a match of an earlier rule is dropped: "GNU Lesser
General Public License, version 3" is one licence, not three. Named phrases can
be counted besides; they are found the same way but never dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.llm.license_rules import RULES
from loancast.llm.scratch import with_small_batches

# Bytes that belong to no word become spaces, and A-Z become a-z.
WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz"
AS_WORDS = bytes(b if b in WORD_BYTES or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

FOUND = "struct<n_words: bigint, matches: array<struct<label: string, phrase: boolean, first: bigint, words: bigint>>, score: double>"
FOUND_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("matches", pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first", pa.int64()), ("words", pa.int64())]))),
        ("score", pa.float64()),
    ]
)


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


def whole_words(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """The signature rules, most preferred first."""
    lines = (line for line in RULES.splitlines() if line and not line.startswith("#"))
    parts = ([part.strip() for part in line.split("|", 2)] for line in lines)
    return tuple(Rule(label, frozenset(words.encode().split()), whole_words(pattern)) for label, words, pattern in parts)


class Scanner:
    """Finds licences and phrases in one text after another."""

    def __init__(self, phrases: dict[str, str]):
        # A lookahead finds places that overlap too.
        self.phrases = [Rule(label, frozenset(words.encode().split()), re.compile(rf"(?<![^ ])(?=({re.escape(words)})(?![^ ]))".encode())) for words, label in phrases.items()]
        self.keywords = frozenset().union(*(rule.keywords for rule in (*rules(), *self.phrases)))

    def scan(self, text: bytes | None) -> dict:
        """Number of words, matches in the order of the text, and the share of words that they cover."""
        words = (text or b"").translate(AS_WORDS).split()
        present = self.keywords.intersection(words)
        matches = []
        if present:
            joined = b" ".join(words)
            named = [(m.start(1), m.end(1), rule.label, True) for rule in self.phrases if rule.keywords <= present for m in rule.pattern.finditer(joined)]
            matches = self._in_words(joined, named + self._licences(joined, present))
        covered = end = 0
        for match in matches:
            covered += max(0, match["first"] + match["words"] - max(end, match["first"]))
            end = max(end, match["first"] + match["words"])
        return {"n_words": len(words), "matches": matches, "score": covered / len(words) if words else 0.0}

    @staticmethod
    def _licences(joined: bytes, present: frozenset[bytes]) -> list[tuple[int, int, str, bool]]:
        """Matches of the rules, without those inside a match of an earlier rule."""
        found = [(order, m.start(), m.end(), rule.label) for order, rule in enumerate(rules()) if rule.keywords <= present for m in rule.pattern.finditer(joined)]
        # From left to right and the longest first, so that what holds a match comes before it.
        found.sort(key=lambda match: (match[1], -match[2], match[0]))
        kept, open_ends = [], []
        for order, start, end, label in found:
            open_ends = [(o, e) for o, e in open_ends if e > start]
            if not any(o < order and e >= end for o, e in open_ends):
                kept.append((start, end, label, False))
            open_ends.append((order, end))
        return kept

    @staticmethod
    def _in_words(joined: bytes, matches: list[tuple[int, int, str, bool]]) -> list[dict]:
        """The matches by their place among the words, in order."""
        placed, at, word = [], 0, 0
        for start, end, label, phrase in sorted(matches):
            word += joined.count(b" ", at, start)
            at = start
            placed.append({"label": label, "phrase": phrase, "first": word, "words": joined.count(b" ", start, end) + 1})
        return placed


def scanned(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """``docs`` with ``n_words``, ``matches`` and ``score``, in place of any such columns.

    ``phrases`` gives a label to each phrase (lower-case words with one space
    between them) whose places are all wanted. A match tells its label, whether
    it is such a phrase, its first word (from 0) and how many words it has. The
    score is the share of the text's words inside matches: near 1 for a licence
    text, near 0 for an article that names one. A null text is read as empty.
    """

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(phrases)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], FOUND_TYPE)

    docs = with_small_batches(docs)
    found = scan(F.col("text").cast("binary"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "matches", "score")]
    return docs.select(*kept, F.inline(F.array(found)))
