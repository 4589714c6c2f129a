"""Tests for language identification on synthetic languages and the sample corpus."""

import zlib

import numpy as np
import pytest

from orderloom.llm import language_id, queries
from orderloom.llm.language_id import (
    LanguageModel,
    design_codewords,
    identify_languages,
    train_language_model,
)
from orderloom.sources.parquet import load_table
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    prose,
    create_text_df,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, table

SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_codewords_correct_classifier_errors(languages):
    codewords = design_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= max(3, codewords.shape[1] / 4)
    margins = 3 * codewords
    margins[:, : (distances.min() - 1) // 2] *= -1
    model = LanguageModel([], codewords, np.ones_like(codewords), None)
    assert list(model.decode(margins).argmax(axis=1)) == list(range(languages))


def test_decode_downweights_unreliable_classifier():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[3.0, -2.0]])
    unweighted_pred, weighted_pred = (
        LanguageModel([], codewords, np.array([weights, weights]), None)
        .decode(margins)
        .argmax()
        for weights in ([1.0, 1.0], [0.5, 1.5])
    )
    assert (unweighted_pred, weighted_pred) == (0, 1)


def test_held_out_accuracy(spark, sample_dir):
    docs_df = load_table(spark, sample_dir, "documents")
    rows = queries.language_id(spark, sample_dir).join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows) and len(rows) == docs_df.count()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
    assert np.mean([row.ambiguous for row in rows]) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, draw, tmp_path):
    rows = []
    for doc_id in range(60):
        language = draw.choice(["aa", "bb"])
        label = "leak" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else language
        rows.append((doc_id, prose(draw, 20, language), label))
    predictions_df = queries.language_id(spark, write_corpus(tmp_path, rows))
    assert set(collect_sorted_rows(predictions_df, "lang_pred", "runner_up")) == {
        ("aa", "bb"),
        ("bb", "aa"),
    }


def test_distinguishes_many_languages_with_shared_alphabet(spark, draw):
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    syllables_by_lang = {f"l{n}": draw.sample(syllables, 14) for n in range(12)}

    def generate_text(label):
        return " ".join(
            "".join(draw.choices(syllables_by_lang[label], k=3)) for _ in range(25)
        )

    labels = [*syllables_by_lang] * 20
    train_df = table(
        spark,
        SCHEMA,
        [(n, generate_text(label), label) for n, label in enumerate(labels)],
    )
    model = train_language_model(train_df, docs_per_language=10)
    predictions_df = identify_languages(
        create_text_df(spark, [*map(generate_text, labels)]), model
    )
    assert np.mean(np.equal(collect_by_id(predictions_df, "lang_pred"), labels)) > 0.97


def test_handles_edge_case_rows(spark, draw):
    rows = [(None, prose(draw, 40, label), label) for label in [*SYLLABLES] * 20]
    rows += [
        (1, None, "no text"),
        (2, "123", "no letter"),
        (3, "ka ki", None),
        *rows[:3],
    ]
    model = train_language_model(
        add_conflicting_columns(table(spark, SCHEMA, rows), "label", "language")
    )
    assert model.languages == sorted(SYLLABLES)

    mixed_language_text = (
        f"{prose(draw, 1000, 'aa')} " + f"{prose(draw, 1000, 'bb')} " * 300
    )
    cases = [
        (None, "und", False),
        ("", "und", False),
        ("12 … 😀 ½ ́", "und", False),
        (f"«{prose(draw, 9, 'dd').upper()}»", "dd", False),
        (mixed_language_text, "bb", False),
        (mixed_language_text, "bb", False),
        ("漢", "aa", True),
    ]
    docs_df = add_conflicting_columns(
        create_text_df(spark, [case[0] for case in cases]), "score", "LANG_PRED"
    )
    predictions_df = identify_languages(docs_df, model)
    assert collect_by_id(predictions_df, "lang_pred", "ambiguous") == [
        case[1:] for case in cases
    ]
    assert collect_by_id(predictions_df, "score")[:3] == [0, 0, 0]


@pytest.mark.parametrize(
    "label, expected", [(None, ("und", 0, None)), ("aa", ("aa", 1, None))]
)
def test_handles_fewer_than_two_languages(spark, label, expected):
    docs_df = table(spark, SCHEMA, [(1, "kaki", label)])
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert collect_by_id(predictions_df, "lang_pred", "score", "runner_up") == [
        expected
    ]


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="labels"):
        train_language_model(table(spark, SCHEMA, [(n, "a", str(n)) for n in range(3)]))
