"""Detect license statements using ordered signature rules.

Each text is normalized to lower-case words, so punctuation, comment markers and line breaks do not prevent a match.
A keyword prefilter selects the rules to evaluate; most texts trigger none. Matches are word intervals, and overlaps
are resolved by containment and priority. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tremorgrid.llm.blocks import split_text, apply_text_udf
from tremorgrid.llm.corpus import doc_id
from tremorgrid.llm.license_rules import RULES, Rule

_RESULT_SCHEMA = """struct<n_words: bigint, detections: array<struct<
    label: string, first_word: bigint, end_word: bigint, confidence: double, pinned: boolean>>>"""
# Translation table that lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``detections`` (sorted by position) for each input row.

    A detection has a ``label``, a half-open word range ``[first_word, end_word)``, a ``confidence`` and its rule's
    ``pinned`` flag. A match is suppressed if it is contained in a match of equal or higher priority (ties go to the
    earlier rule), or if it overlaps a retained match of higher priority. Matches of pinned rules are always retained
    and never suppress other matches.

    Texts are scanned in full. A null or empty text has no words and no detections. Rows are processed independently,
    so null and duplicate IDs are preserved.
    """
    scanner = LicenseScanner(rules)
    scan_col = apply_text_udf(
        lambda texts: [scanner.scan(text) for text in texts], _RESULT_SCHEMA
    )
    return documents.select(doc_id(), scan_col.alias("scan")).select("doc_id", "scan.*")


class Match(NamedTuple):
    """A rule match over the half-open word range ``[first, end)``."""

    first: int
    end: int
    rule: Rule


class LicenseScanner:
    """Scans texts using rules indexed by keyword. Each rule is compiled lazily on its first keyword hit."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = list(rules)
        self._compiled: dict[int, re.Pattern] = {}
        self._gated = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and detections for a UTF-8 text."""
        normalized = text.translate(_WORD_BYTES)
        word_count, keywords = 0, set()
        for words in map(bytes.split, split_text(normalized)):
            word_count += len(words)
            keywords |= self._keywords.intersection(words)
        if not keywords:
            return word_count, []
        matches = self._matches(
            normalized,
            sorted({rule_id for word in keywords for rule_id in self._gated[word]}),
        )
        retained = [match for match in matches if match.rule.pinned]
        retained += resolve_overlaps(
            [match for match in matches if not match.rule.pinned]
        )
        retained.sort(key=lambda match: (match.first, match.end))
        return word_count, [
            (rule.label, *span, rule.confidence, rule.pinned)
            for *span, rule in retained
            if rule.label
        ]

    def _matches(self, normalized: bytes, rule_ids: list[int]) -> list[Match]:
        line = b" ".join(
            [
                b"",
                *(
                    b" ".join(words)
                    for words in map(bytes.split, split_text(normalized))
                    if words
                ),
                b"",
            ]
        )
        spans, rules = [], []
        for rule_id in rule_ids:
            if rule_id not in self._compiled:
                self._compiled[rule_id] = re.compile(
                    f" (?:{self._rules[rule_id].pattern})(?= )".encode()
                )
            for match in self._compiled[rule_id].finditer(line):
                spans.append(match.span())
                rules.append(self._rules[rule_id])
        space_offsets = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        return [
            Match(first, end, rule)
            for (first, end), rule in zip(
                space_offsets.searchsorted(spans).tolist(), rules
            )
        ]


def resolve_overlaps(matches: list[Match]) -> list[Match]:
    """Return the matches retained after overlap resolution. The input must be in rule order.

    Priorities are processed in descending order. Within each priority, a left-to-right sweep drops matches contained
    in an earlier interval.
    """
    covered = bytearray(max((match.end for match in matches), default=0))
    retained = []
    for priority in sorted({match.rule.priority for match in matches}, reverse=True):
        candidates = [
            m
            for m in matches
            if m.rule.priority == priority and 1 not in covered[m.first : m.end]
        ]
        max_end = 0
        for match in sorted(candidates, key=lambda match: (match.first, -match.end)):
            if match.end > max_end:
                max_end = match.end
                covered[match.first : match.end] = b"\1" * (match.end - match.first)
                retained.append(match)
    return retained
