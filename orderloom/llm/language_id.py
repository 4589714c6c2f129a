"""Language identification with error-correcting output codes.

Each language is assigned a +1/-1 codeword (Dietterich and Bakiri, JAIR 1995). Each bit defines a
binary split of the languages, learned by a naive Bayes classifier on hashed character n-grams. A
text is assigned the codeword nearest to its margins, which tolerates some classifier errors.

Decoding is loss-weighted (Escalera, Pujol and Radeva, TPAMI 2010): each margin's loss is weighted
by that classifier's accuracy on the candidate language.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    chunk_slices,
    row_sums,
    mix64,
)
from orderloom.llm.frames import CHUNK_BYTES, annotate, column, sanitise_text
from orderloom.llm.words import LETTERS, split_words
from orderloom.sources.workspace import materialize

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 1_000
MIN_GAP = 0.5

_LONGEST_NGRAM = 4
_BUCKETS = 1 << 17
# Fraction of each language's probability mass spread uniformly to cover unseen n-grams.
_SMOOTHING = 0.05
# Pseudocount of neutral n-grams added to every text, which lowers confidence on very short texts.
_PRIOR_NGRAMS = 20
# Margins are scaled to this mean magnitude on the training sample.
_TYPICAL_MARGIN = 4.0


class LanguageModel(NamedTuple):
    """``codewords`` and ``reliability`` have a row per language, ``weights`` one per classifier."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to language probabilities."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = positive_loss @ (self.reliability * (self.codewords > 0)).T
        losses += negative_loss @ (self.reliability * (self.codewords < 0)).T
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a model on at most ``docs_per_language`` distinct, untruncated texts per label.

    Rows without a label or text are skipped, and ids are used only for sampling. If no rows remain,
    the model has no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    labelled_df = docs.select(
        column(id_col).alias("id"),
        column(label_col).cast("string").alias("label"),
        column(text_col).alias("text"),
    ).where(F.col("label").isNotNull())
    languages, sample_df = _draw_sample(labelled_df, docs_per_language)
    codewords = design_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, codewords, np.zeros((0, _BUCKETS), np.float32)
        )

    weights = _fit_classifiers(sample_df, codewords)
    accuracy, mean_abs_margin = _assess_classifiers(sample_df, codewords, weights)
    weights *= _TYPICAL_MARGIN / np.maximum(mean_abs_margin, 1e-3)[:, None]
    return LanguageModel(
        languages, codewords, accuracy / accuracy.mean(1, keepdims=True), weights
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_gap: float = MIN_GAP,
    text_col: str = "text",
) -> DataFrame:
    """Predict the language of each document independently, using its full text.

    Adds ``lang_pred``, its probability ``score``, the next best language ``runner_up``, and
    ``ambiguous``, set when their probabilities differ by less than ``min_gap``, as in mixed or very
    short texts. Same-named columns are replaced. Ties go to the language that sorts first.

    Null texts and texts without letters get ``und`` with score 0 and are not ambiguous. The same
    applies to every text if the model has no languages. Duplicate rows get identical results, and
    empty input yields empty output.
    """
    labels = np.array([*model.languages, None], object)

    def predict_batch(texts: pa.Array) -> dict:
        margins, n_ngrams = _compute_margins(texts, model.weights)
        is_scorable = (n_ngrams > 0) & bool(model.languages)
        probs = np.zeros((len(texts), max(2, len(model.languages))))
        if is_scorable.any():
            probs[is_scorable, : len(model.languages)] = model.decode(
                margins[is_scorable]
            )
        top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        best_prob, second_prob = np.take_along_axis(probs, top_indices, axis=1).T
        top_labels = labels.take(top_indices, mode="clip")
        return {
            "lang_pred": np.where(is_scorable, top_labels[:, 0], UNDETERMINED),
            "score": best_prob,
            "runner_up": np.where(is_scorable, top_labels[:, 1], None),
            "ambiguous": is_scorable & (best_prob - second_prob < min_gap),
        }

    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return annotate(docs, [sanitise_text(text_col)], predict_batch, schema)


def design_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: exhaustive for up to six, else the best random code."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(0, n_languages - 1))
        return np.where(splits >> np.arange(n_languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(0)
    balanced = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2.0 - 1, 10 * n_languages.bit_length()
    )
    candidates = [rng.permuted(balanced, axis=0) for _ in range(100)]
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max())


def _draw_sample(labelled_df: DataFrame, size: int) -> tuple[list[str], DataFrame]:
    """Return the languages and up to ``size`` rows of each, as ``language`` index and ``text``.

    Frequent labels are downsampled within each partition, so that only the sample is shuffled.
    """
    counts = labelled_df.groupBy("label").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} distinct language labels")
    stride = _lookup_by_label({label: max(1, count // size) for label, count in counts})
    texts_df = labelled_df.where(F.xxhash64("id", "text") % stride == 0)
    texts_df = texts_df.select("label", sanitise_text("text").alias("text"))
    texts_df = texts_df.where(F.col("text").rlike(r"\p{L}")).distinct()
    candidates_df = materialize(
        texts_df.withColumn("lot", F.xxhash64("text")), "language-sample"
    )

    hash_cutoff = F.array_max(F.slice(F.sort_array(F.collect_list("lot")), 1, size))
    cutoffs = dict(sorted(candidates_df.groupBy("label").agg(hash_cutoff).collect()))
    label_index = _lookup_by_label({label: i for i, label in enumerate(cutoffs)}).cast(
        "int"
    )
    sample_df = candidates_df.where(F.col("lot") <= _lookup_by_label(cutoffs))
    return list(cutoffs), sample_df.select(label_index.alias("language"), "text")


def _lookup_by_label(values: dict[str, int]) -> Column:
    mapping = F.map_from_arrays(F.lit([*values]), F.lit([*values.values()]))
    return mapping.cast("map<string, long>")[F.col("label")]


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets at each character, one row per n-gram length, and the word offsets.

    N-grams include word boundaries but never cross them. Bucket 0 means no n-gram.
    """
    letters = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"(^|[^\pL\pM])\PL*", " "
    )
    joined = f"{flatten_bytes(letters)[0].tobytes().decode()}{' ' * _LONGEST_NGRAM}"
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    size = len(code_points) - _LONGEST_NGRAM
    is_letter = code_points != ord(" ")

    buckets = []
    hashes = np.zeros(size, np.uint64)
    valid = is_letter[:size]
    for offset in range(_LONGEST_NGRAM):
        hashes = mix64(hashes + code_points[offset : size + offset])
        if offset == 1:
            valid = valid | is_letter[1 : size + 1]
        elif offset:
            valid = valid & is_letter[offset - 1 : size + offset - 1]
        buckets.append(np.maximum(hashes.view(np.int64) & (_BUCKETS - 1), 1) * valid)
    return np.stack(buckets), lengths_to_offsets(pc.utf8_length(letters).to_numpy())


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's smoothed mean n-gram weight per classifier, and its n-gram count."""
    words = split_words(texts, LETTERS)
    buckets, word_offsets = _hash_ngrams(words.vocabulary)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        word_sums = row_sums(values.sum(axis=0), word_offsets).astype(np.float64)
        return row_sums(word_sums.take(words.codes), words.bounds)

    n_ngrams = sum_per_text(buckets > 0)
    margins = np.zeros((len(texts), len(weights)))
    for bit, classifier in enumerate(weights):
        margins[:, bit] = sum_per_text(classifier.take(buckets)) / (
            n_ngrams + _PRIOR_NGRAMS
        )
    return margins, n_ngrams


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = np.zeros(_BUCKETS)
            for chunk in chunk_slices(flatten_bytes(texts)[1], CHUNK_BYTES):
                words = split_words(texts[chunk], LETTERS)
                buckets, word_offsets = _hash_ngrams(words.vocabulary)
                frequencies = np.repeat(np.bincount(words.codes), np.diff(word_offsets))
                counts += sum(
                    np.bincount(row, frequencies, _BUCKETS) for row in buckets
                )
            seen = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(seen)),
                    "bucket": seen,
                    "n": counts[seen],
                }
            )


def _fit_classifiers(sample_df: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Compute n-gram log odds for each binary split, weighting all languages equally."""
    counts_df = sample_df.mapInArrow(
        _count_ngrams, "language int, bucket long, n double"
    )
    counts_df = materialize(counts_df, "ngram-counts")
    totals = np.array(
        [n for _, n in sorted(counts_df.groupBy("language").sum("n").collect())]
    )

    def log_likelihood(mask: np.ndarray) -> Column:
        weight = F.get(F.lit((mask / mask.sum() / totals).tolist()), "language")
        return F.log(
            (1 - _SMOOTHING) * F.sum(F.col("n") * weight) + _SMOOTHING / _BUCKETS
        )

    odds = F.array(
        [log_likelihood(split > 0) - log_likelihood(split < 0) for split in codewords.T]
    )
    table = (
        counts_df.groupBy("bucket")
        .agg(odds.cast("array<float>").alias("odds"))
        .toArrow()
    )
    weights = np.zeros((codewords.shape[1], _BUCKETS), np.float32)
    values = pc.list_flatten(table["odds"]).to_numpy().reshape(-1, len(weights))
    weights[:, table["bucket"].to_numpy()] = values.T
    return weights


def _assess_classifiers(
    sample_df: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each classifier's per-language accuracy and its mean absolute margin."""

    def score_batch(texts: pa.Array) -> dict:
        return {"margins": list(_compute_margins(texts, weights)[0])}

    scored_df = annotate(
        sample_df, [F.col("text")], score_batch, "margins array<double>"
    )
    margins_df = scored_df.select(
        "language", F.posexplode("margins").alias("bit", "margin")
    )
    stats_df = margins_df.groupBy("language", "bit").agg(
        F.count("*"), F.count_if(F.col("margin") > 0), F.avg(F.abs("margin"))
    )
    accuracy = np.zeros(codewords.shape)
    magnitude = np.zeros(codewords.shape)
    for language, bit, total, positive, mean_abs in stats_df.collect():
        correct = positive if codewords[language, bit] > 0 else total - positive
        accuracy[language, bit], magnitude[language, bit] = (correct + 1) / (
            total + 2
        ), mean_abs
    return accuracy, magnitude.mean(axis=0)
