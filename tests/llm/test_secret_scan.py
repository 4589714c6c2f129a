"""Tests for grammar inference and secret scanning. All credentials are synthetic."""

import hashlib
import math
import re
import string

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.automata import learn_automaton
from orderloom.llm.credential_formats import example_credentials
from orderloom.llm.secret_scan import (
    corpus_examples,
    learn_formats,
    public_format_examples,
    scan_secrets,
)
from tests.llm.corpus import (
    collect_by_id,
    prose,
    create_text_df,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import table

BASE62 = string.ascii_letters + string.digits


@pytest.fixture(scope="module")
def public_formats(spark):
    return learn_formats(public_format_examples(spark))


def test_automaton_learns_fixed_prefix_and_self_loop_for_body(draw):
    def generate_key():
        return "kk_" + "".join(draw.choices("0123456789abcdef", k=24))

    automaton = learn_automaton(generate_key() for _ in range(200))
    assert len(automaton.states) == 4
    for transitions in automaton.states:
        assert sum(
            math.exp(log_prob) for log_prob, _ in transitions.values()
        ) == pytest.approx(1)
    assert automaton.log_likelihood(generate_key()) == pytest.approx(
        -24 * math.log(16) - 4.2, abs=2
    )
    for invalid_key in (
        f"k{generate_key()}",
        generate_key().replace("k", "j"),
        generate_key().upper(),
        "kk",
    ):
        assert automaton.log_likelihood(invalid_key) == -math.inf


def test_detects_unseen_credentials_but_not_random_tokens(draw, public_formats):
    scored = [
        (kind, *public_formats.best_format(c))
        for kind, c in example_credentials(50, seed=1)
    ]
    assert (
        np.mean([predicted == kind and score >= 7 for kind, score, predicted in scored])
        > 0.98
    )
    random_tokens = [
        "".join(draw.choices(alphabet, k=draw.randint(16, 70)))
        for alphabet in (BASE62, string.digits, string.ascii_uppercase, f"{BASE62}_-.")
        for _ in range(500)
    ]
    assert max(public_formats.best_format(token)[0] for token in random_tokens) < 7


def test_format_learned_from_assignments_matches_standalone_secret(spark, draw):
    def generate_key():
        return "acme-" + "".join(draw.choices(BASE62, k=20))

    texts = [f"{prose(draw, 30, 'bb')} api_key: {generate_key()}" for _ in range(150)]
    texts += [
        f"é Use {generate_key()}. Not {generate_key()[5:]}, 4111111111111111 or Unterhaltungselektronik."
    ]
    docs = create_text_df(spark, texts)
    *assignment_spans, (standalone_span,) = collect_by_id(
        scan_secrets(docs, learn_formats(corpus_examples(docs))), "secrets"
    )
    assert {tuple(span.kind for span in spans) for spans in assignment_spans} == {
        ("assign",)
    }
    assert standalone_span[:4] == ("like_assign", 6, 31, False)


@pytest.mark.parametrize(
    "shape", ["pin_####", "acme-##################==", "acme-####/######/####"]
)
def test_short_padded_and_slash_separated_secrets_match_in_full(spark, draw, shape):
    def generate_key():
        # Synthetic test credential.
        return re.sub("#", lambda _: draw.choice(BASE62), shape)

    templates = [
        "Use {} now",
        "é {}.",
        "KEY={}",
        "https://host.example/v1/{}?x",
        "--{}",
    ]
    keys = [generate_key() for _ in templates]
    texts = [f"{prose(draw, 30)} api_key: {generate_key()}" for _ in range(300)]
    texts += [
        *map(str.format, templates, keys),
        "usr/local/share/doc pinned a=b ========",
    ]
    docs = create_text_df(spark, texts)
    results = collect_by_id(
        scan_secrets(docs, learn_formats(corpus_examples(docs))), "text", "secrets"
    )
    assert {tuple(span.kind for span in spans) for _, spans in results[:300]} == {
        ("assign",)
    }
    standalone_secrets = [
        [text[span.start : span.end] for span in spans] for text, spans in results[300:]
    ]
    assert standalone_secrets == [*([key] for key in keys), []]


def find_base_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""(?ai)({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches = [
        ("assign", m) for m in re.finditer(assignment_pattern, text) if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    matches.sort(key=lambda item: item[1].start())
    return [f"{kind}:{m.start()}:{m.end()}" for kind, m in matches]


def test_base_spans_match_brute_force(spark, draw, tmp_path):
    fragments = [
        "Token",
        "api_key=",
        "SECRET: ",
        "ſecret=",
        '"',
        " ",
        "=",
        "AKIA",
        "0123456789",
        "😀",
    ]
    fragments += ["abcdef0123456789", "Z", "\n"]
    texts = ["".join(draw.choices(fragments, k=30)) for _ in range(400)]
    result_df = queries.secret_scan(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    )
    columns = "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    for text, (*counts, digest, spans) in zip(
        texts, collect_by_id(result_df, *columns), strict=True
    ):
        base_spans = find_base_spans(text)
        assert counts == [
            ",".join(base_spans).count(kind) for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans


def test_handles_null_empty_and_large_inputs(spark, public_formats):
    kind, credential = example_credentials(1, seed=2)[-1]
    long_text = "x" * 3_000_000 + f" {credential}"
    docs = add_conflicting_columns(
        create_text_df(spark, [None, "", long_text, long_text]), "secrets", "examples"
    )
    results = collect_by_id(scan_secrets(docs, public_formats), "secrets")
    assert [[span[:3] for span in spans] for spans in results] == [
        *[[]] * 2,
        *[[(kind, 3_000_001, len(long_text))]] * 2,
    ]
    invalid_examples_df = table(
        spark, "kind string, example string", [(None, "a"), ("a", None), ("a", "")]
    )
    empty_formats = learn_formats(invalid_examples_df.union(corpus_examples(docs)))
    assert collect_by_id(scan_secrets(docs, empty_formats), "secrets") == [[]] * 4
