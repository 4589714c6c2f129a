"""Detect license statements using prioritized regex rules.

A single lookup on each batch's vocabulary finds the keywords in each text, and only the rules for
those keywords are evaluated. Most texts skip regex matching entirely. Overlapping detections are
resolved by priority and containment: "GNU Lesser General Public License, version 3" is reported
as LGPL 3.0 only, not also as GPL 3.0.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import annotate, sanitise_text
from orderloom.llm.license_rules import RULES, Rule
from orderloom.llm.words import LETTERS_AND_DIGITS, Words, split_words

_SCHEMA = """n_words long, detections array<struct<label: string, base: boolean,
    confidence: double, suppressed: boolean, first_word: long, end_word: long, start: long,
    end: long>>"""


class _Match(NamedTuple):
    first: int
    end: int
    rule: int


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Match the license rules against the full text of each document, without a shuffle.

    Adds or replaces three columns: ``n_words``; ``detections``, in text order, each with its label,
    word and code point offsets (end-exclusive) and a ``suppressed`` flag; and ``labels``, the
    sorted distinct labels of base or unsuppressed detections. Also adds or replaces ``score``, the
    highest confidence among unsuppressed detections, or 0 if there are none.

    A detection is suppressed if it overlaps an unsuppressed detection of higher priority or is
    contained in one of equal priority. Ties on the same span go to the earlier rule. Null or empty
    text has no words or detections. Duplicate rows get identical results, and empty input returns
    an empty DataFrame.
    """
    scanned_df = annotate(
        docs, [sanitise_text(text_col)], _Scanner(rules).scan, _SCHEMA
    )
    labels = F.filter("detections", lambda det: det.base | ~det.suppressed)["label"]
    score = F.array_max(
        F.filter("detections", lambda det: ~det.suppressed)["confidence"]
    )
    return scanned_df.withColumns(
        {
            "labels": F.array_sort(F.array_distinct(labels)),
            "score": F.coalesce(score, F.lit(0.0)),
        }
    )


class _Scanner:
    """Rule matcher with a keyword prefilter. Patterns are compiled lazily in each task."""

    def __init__(self, rules: Sequence[Rule]):
        index = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                index[keyword].append(rule_id)
        self._rules, self._patterns = rules, {}
        self._keywords = pa.array(list(index), pa.string())
        self._gated = list(index.values())

    def scan(self, texts: pa.Array) -> dict:
        """Return the word count and detections for each text."""
        words = split_words(texts, LETTERS_AND_DIGITS)
        kw_ids = pc.index_in(words.vocabulary, self._keywords).fill_null(-1).to_numpy()
        kw_ids = kw_ids[words.codes]
        positions = np.flatnonzero(kw_ids >= 0)
        candidate_rules = defaultdict(set)
        for row, kw_id in set(
            zip(words.text_of(positions).tolist(), kw_ids[positions].tolist())
        ):
            candidate_rules[row].update(self._gated[kw_id])

        detections = [[]] * len(texts)
        for row, rule_ids in candidate_rules.items():
            if matches := self._match(words, row, rule_ids):
                detections[row] = self._describe(words, row, matches)
        return {"n_words": words.counts, "detections": detections}

    def _match(self, words: Words, row: int, rule_ids: Iterable[int]) -> list[_Match]:
        start, end = words.byte_bounds[row : row + 2]
        text = b" ".join([b"", *words.data[start:end].tobytes().split(), b""]).decode()
        matches = []
        for rule_id in rule_ids:
            if rule_id not in self._patterns:
                self._patterns[rule_id] = re.compile(
                    f" (?:{self._rules[rule_id].pattern})(?= )"
                )
            word_idx = offset = 0
            for match in self._patterns[rule_id].finditer(text):
                word_idx = word_idx + text.count(" ", offset, match.start())
                offset = match.start()
                matches.append(
                    _Match(word_idx, word_idx + match[0].count(" "), rule_id)
                )
        return sorted(matches)

    def _standing(self, matches: list[_Match], n_words: int) -> set[_Match]:
        """Return the unsuppressed matches, using one pass per priority level."""

        def sort_key(match: _Match) -> tuple:
            return (
                -self._rules[match.rule].priority,
                match.first,
                -match.end,
                match.rule,
            )

        unsuppressed = set()
        covered = np.zeros(n_words, bool)
        for _, group in groupby(
            sorted(matches, key=sort_key), lambda match: sort_key(match)[0]
        ):
            selected, max_end = [], 0
            for match in group:
                if match.end > max_end and not covered[match.first : match.end].any():
                    selected.append(match)
                    max_end = match.end
            for match in selected:
                covered[match.first : match.end] = True
            unsuppressed.update(selected)
        return unsuppressed

    def _describe(self, words: Words, row: int, matches: list[_Match]) -> list[tuple]:
        unsuppressed = self._standing(
            matches, words.bounds[row + 1] - words.bounds[row]
        )
        word_starts, word_ends, _ = np.array(matches).T
        return [
            (
                rule.label,
                rule.base,
                rule.confidence,
                match not in unsuppressed,
                *match[:2],
                *span,
            )
            for match, span in zip(
                matches, words.char_spans(row, word_starts, word_ends).T
            )
            if (rule := self._rules[match.rule]).label
        ]
