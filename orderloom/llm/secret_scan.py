"""Detect credentials in text using three base regex rules and learned formats.

The base rules match secrets by context or by simple patterns. In addition, a probabilistic
automaton is learned for each kind of labelled credential (see ``automata``). Candidate tokens are
scored by the log-likelihood ratio of a format against random-string and ordinary-word baselines.
"""

import json
import math
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.automata import Automaton, learn_automaton
from orderloom.llm.credential_formats import example_credentials
from orderloom.llm.frames import annotate, sanitise_text
from orderloom.operators.ranking import get_top_n_per_group

EXAMPLES_PER_KIND = 500
MAX_KINDS = 1_000
# Minimum log-likelihood ratio against the best baseline for a candidate to count as a secret.
MIN_SCORE = 7.0
# Label for negative (non-secret) examples. Their automaton is a baseline for scoring the formats.
ORDINARY = "ordinary"
# Words shorter than ``LONG_WORD_LENGTH`` get a separate label so they don't dominate the sample.
ORDINARY_SHORT = "ordinary_short"
LONG_WORD_LENGTH = 16
# Longer examples, such as data blobs, are excluded from training.
MAX_EXAMPLE_LENGTH = 256

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Each rule is (kind, pattern, capture group of the secret, minimum secret length).
BASE_RULES = (
    ("assign", _ASSIGNMENT_PATTERN, 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Automata with cycles don't bound length, so limit it to these factors of the example lengths.
_SHORTER, _LONGER = 0.75, 1.5
# Train on ordinary words down to the minimum length that a base rule's format can match.
_MIN_WORD_LENGTH = math.ceil(
    _SHORTER * min(min_length for *_, min_length in BASE_RULES)
)
_WORD_PATTERN = rf"[A-Za-z0-9][A-Za-z0-9+_.-]{{{_MIN_WORD_LENGTH - 2},}}[A-Za-z0-9+_-]"
_WORDLIKE = re.compile(r"[A-Za-z][a-z_.-]*|[A-Z_.-]+")
_PUNCTUATION = "+_.-"
_ALPHABETS = [
    *map(
        set,
        (string.digits, string.ascii_lowercase, string.ascii_uppercase, _PUNCTUATION),
    )
]
_WORD_CHARS = set().union(*_ALPHABETS)
# Any other character, such as "/" or "=", may be either part of a credential or a delimiter.
_PIECE = re.compile(r"[A-Za-z0-9+_.-]+|(.)\1*+", re.DOTALL)
_SPAN_TYPE = (
    "struct<kind: string, start: long, end: long, base: boolean, score: double>"
)


class _Format(NamedTuple):
    automaton: Automaton
    shortest: int
    longest: int


class FormatModel(NamedTuple):
    """One automaton per credential kind, plus baselines for long and short ordinary words."""

    formats: dict[str, _Format]
    ordinary: Automaton
    ordinary_short: Automaton

    def best_format(self, candidate: str) -> tuple[float, str | None]:
        """Return the log-likelihood ratio and kind of the best-matching format."""
        length = len(candidate)
        best_log_prob = -math.inf
        best_kind = None
        for kind, (automaton, min_length, max_length) in self.formats.items():
            if _SHORTER * min_length <= length <= _LONGER * max_length:
                if (log_prob := automaton.log_likelihood(candidate)) > best_log_prob:
                    best_log_prob, best_kind = log_prob, kind
        if best_kind is None:
            return best_log_prob, None
        alphabet_size = sum(
            len(chars) for chars in _ALPHABETS if not chars.isdisjoint(candidate)
        )
        alphabet_size += len(set(candidate) - _WORD_CHARS)
        random_log_prob = -length * math.log(alphabet_size) - math.log(math.e * length)
        word_model = (
            self.ordinary if length >= LONG_WORD_LENGTH else self.ordinary_short
        )
        return (
            best_log_prob - max(random_log_prob, word_model.log_likelihood(candidate)),
            best_kind,
        )


class _CandidateFinder:
    """Finds candidate spans based on the alphabets and length ranges of a model's formats."""

    def __init__(self, model: FormatModel):
        formats = model.formats.values()
        self.least = math.ceil(
            _SHORTER * min((f.shortest for f in formats), default=LONG_WORD_LENGTH)
        )
        self.most = math.floor(_LONGER * max((f.longest for f in formats), default=0))
        self.initials = set().union(*(f.automaton.states[0] for f in formats))
        alphabet = _WORD_CHARS.union(
            *(transitions for f in formats for transitions in f.automaton.states)
        )
        self.pattern = f"[{re.escape(''.join(sorted(alphabet)))}]{{{self.least},}}"

    def within(self, token: re.Match) -> Iterator[tuple[int, int]]:
        """Yield spans of one or more consecutive token segments, by start, then longest first."""
        starts, ends, stripped_ends = set(), [], []
        for segment in _PIECE.finditer(token.string, *token.span()):
            starts |= {
                segment.start(),
                segment.end() - len(segment[0].lstrip(_PUNCTUATION)),
            }
            ends.append(segment.end())
            stripped_ends.append(segment.start() + len(segment[0].rstrip(".")))
        for start in sorted(starts - {token.end()}):
            if token.string[start] in self.initials:
                first_idx = bisect_left(ends, start + self.least)
                for end in reversed(
                    ends[first_idx : bisect_right(stripped_ends, start + self.most)]
                ):
                    yield start, end


def public_format_examples(spark: SparkSession) -> DataFrame:
    """Return ``kind`` and ``example`` rows of synthetic credentials for well-known services."""
    kinds, examples = zip(*example_credentials())
    return spark.createDataFrame(pa.table({"kind": kinds, "example": examples}))


def corpus_examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Extract ``kind`` and ``example`` rows from a corpus, labelled by the base rules.

    Secrets matched by rule ``x`` are labelled ``like_x``, so their format can also be detected
    without the rule's context. Words outside any secret are labelled ``ORDINARY`` or
    ``ORDINARY_SHORT``; a repeated word is emitted at least once.
    """

    def label_batch(texts: pa.Array) -> dict:
        examples, seen = [[]] * len(texts), set()
        for row, base_matches, mask, tokens in _search(texts, _WORD_PATTERN):
            words = {
                token[0]
                for token in tokens
                if not base_matches or 0 in mask[slice(*token.span())]
            }
            examples[row] = [
                (f"like_{kind}", secret) for kind, _, secret in base_matches
            ]
            for word in filter(_WORDLIKE.fullmatch, words - seen):
                examples[row].append(
                    (
                        ORDINARY if len(word) >= LONG_WORD_LENGTH else ORDINARY_SHORT,
                        word,
                    )
                )
            seen |= words
        return {"examples": examples}

    schema = "examples array<struct<kind: string, example: string>>"
    return annotate(docs, [sanitise_text(text_col)], label_batch, schema).select(
        F.inline("examples")
    )


def learn_formats(
    examples: DataFrame, examples_per_kind: int = EXAMPLES_PER_KIND
) -> FormatModel:
    """Learn one automaton per ``kind`` from at most ``examples_per_kind`` distinct examples.

    Rows containing a null are skipped. Empty input produces a model with no formats. Raises
    ``ValueError`` if there are more than ``MAX_KINDS`` kinds.
    """

    def fit_group(group: pa.Table) -> pa.Table:
        texts = group["example"].to_pylist()
        format_spec = [
            learn_automaton(texts).states,
            min(map(len, texts)),
            max(map(len, texts)),
        ]
        return pa.table(
            {"kind": group["kind"][:1], "format": [json.dumps(format_spec)]}
        )

    is_valid = F.col("kind").isNotNull() & F.length("example").between(
        1, MAX_EXAMPLE_LENGTH
    )
    examples = examples.select("kind", "example").where(is_valid).distinct()
    sample = get_top_n_per_group(
        examples, ["kind"], [F.xxhash64("example")], examples_per_kind
    )
    format_specs = sample.groupBy("kind").applyInArrow(
        fit_group, "kind string, format string"
    )
    rows = format_specs.orderBy("kind").take(MAX_KINDS + 1)
    if len(rows) > MAX_KINDS:
        raise ValueError(f"more than {MAX_KINDS} kinds of credentials")

    formats = {}
    for kind, format_json in rows:
        states, min_length, max_length = json.loads(format_json)
        formats[kind] = _Format(Automaton(states), min_length, max_length)
    word_models = [
        formats.pop(kind).automaton if kind in formats else Automaton([{}])
        for kind in (ORDINARY, ORDINARY_SHORT)
    ]
    return FormatModel(formats, *word_models)


def scan_secrets(
    docs: DataFrame,
    model: FormatModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``secrets`` with the spans detected in each full text. Does not shuffle.

    Each span has a ``kind``, ``start`` and ``end`` (code point offsets, end exclusive). Base rule
    matches set ``base``; other spans carry their format's ``score``. A base span covers the rule's
    entire match, and spans from different rules may overlap. Spans are sorted by start, then in
    ``BASE_RULES`` order, with learned formats last. Ties between formats go to the first by name.

    The formats determine the token alphabet and minimum length. The candidates are the whole
    token, its segments between delimiters such as "/" and "=", and every run of consecutive
    segments. Candidates inside an already detected span are skipped. Trailing periods are
    included only if the format requires them.

    Null or empty text has no spans. Duplicate rows get identical results, and empty input
    produces empty output.
    """
    finder = _CandidateFinder(model)

    def find_format_spans(token: re.Match, mask: bytearray) -> Iterator[tuple]:
        last_end = 0
        for start, end in finder.within(token):
            if end > last_end and 0 in mask[start:end]:
                span_text = token.string[start:end]
                for candidate in dict.fromkeys([span_text.rstrip("."), span_text]):
                    score, kind = model.best_format(candidate)
                    if score >= min_score:
                        yield kind, start, start + len(candidate), False, score
                        last_end = end
                        break

    def scan_batch(texts: pa.Array) -> dict:
        secrets = [[]] * len(texts)
        for row, base_matches, mask, tokens in _search(texts, finder.pattern):
            spans = [
                (kind, *match.span(), True, None) for kind, match, _ in base_matches
            ]
            spans += [
                span for token in tokens for span in find_format_spans(token, mask)
            ]
            secrets[row] = sorted(spans, key=lambda span: span[1])
        return {"secrets": secrets}

    return annotate(
        docs, [sanitise_text(text_col)], scan_batch, f"secrets array<{_SPAN_TYPE}>"
    )


def _search(
    texts: pa.Array, token_pattern: str
) -> Iterator[tuple[int, list[tuple], bytearray, Iterable[re.Match]]]:
    """Yield the row index, base rule matches, coverage mask and tokens of each matching text.

    Base rule matches are ``(kind, match, secret)`` tuples; the mask marks their characters.
    """
    patterns = [*(rule[1] for rule in BASE_RULES), token_pattern]
    # Prefilter texts with Arrow's fast regex engine, then get match positions from Python's.
    may_match = np.stack(
        [pc.match_substring_regex(texts, pattern) for pattern in patterns], axis=1
    )
    for row in np.flatnonzero(may_match.any(axis=1)):
        text = texts[row].as_py()
        *matches_by_rule, tokens = (
            re.finditer(pattern, text, re.ASCII) if should_search else ()
            for pattern, should_search in zip(patterns, may_match[row])
        )
        base_matches = [
            (kind, match, match[group])
            for (kind, _, group, min_length), matches in zip(
                BASE_RULES, matches_by_rule
            )
            for match in matches
            if len(match[group]) >= min_length
        ]
        mask = bytearray(len(text))
        for _, match, _ in base_matches:
            mask[slice(*match.span())] = b"\1" * len(match[0])
        yield row, base_matches, mask, tokens
