"""Named queries over the ``documents``, ``benchmark`` and ``pages`` tables in a data directory.

Each query applies one operator to a full table and returns one summary row per document or page,
with long values replaced by digests. A query ``x`` has a reference query ``X_SQL`` if DuckDB SQL
can express its full result, or ``X_BASE_SQL`` if it can express a subset of the columns.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.byte_bpe import Vocabulary, encode_texts
from orderloom.llm.capture_index import build_capture_index
from orderloom.llm.decontamination import WINDOW, find_contamination
from orderloom.llm.exact_dedup import find_exact_duplicates
from orderloom.llm.html_text import extract_main_text, train_block_labeller
from orderloom.llm.language_id import identify_languages, train_language_model
from orderloom.llm.license_scan import scan_licenses
from orderloom.llm.line_dedup import MIN_SITES, remove_boilerplate_lines
from orderloom.llm.near_dedup import find_near_duplicates
from orderloom.llm.secret_scan import (
    BASE_RULES,
    corpus_examples,
    learn_formats,
    public_format_examples,
    scan_secrets,
)
from orderloom.llm.warc import read_captures, resolve_revisits, write_archives
from orderloom.sources.parquet import load_table
from orderloom.sources.workspace import new_scratch_path

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    cleaned = remove_boilerplate_lines(load_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


LINE_DEDUP_SQL = f"""
WITH split AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM split
), marked AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= {MIN_SITES}
        AS goes
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS rest
    FROM marked GROUP BY doc_id
)
SELECT doc_id, coalesce(rest, text) AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its retained copy: the highest id with identical text."""
    return find_exact_duplicates(load_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and list each capture in its URL's history."""
    warc_dir = new_scratch_path(spark, "warc")
    archives = write_archives(load_table(spark, data_dir, "pages"), warc_dir)
    index = build_capture_index(read_captures(archives), f"{warc_dir}/index")
    return resolve_revisits(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
        "n_captures",
    )


WARC_ROUND_TRIP_BASE_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(hex, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5) & 31)
    ]), '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


DECONTAMINATION_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), {WINDOW}) AS size
    FROM benchmark WHERE size > 0
), windows AS (
    SELECT item, size, unnest(list_transform(range(len(words) - size + 1),
        lambda i: list_aggr(words[i + 1:i + size], 'string_agg', ' '))) AS phrase
    FROM items
), phrases AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
        unnest(list_transform(range(len(words) - size + 1),
            lambda i: list_aggr(words[i + 1:i + size], 'string_agg', ' '))) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM items) ON len(words) >= size
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose word-bigram Jaccard similarity is at least 0.8."""
    return find_near_duplicates(
        load_table(spark, data_dir, "documents"), shingle_words=2
    )


NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 1, 1)),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2]))) AS shingle
    FROM docs WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document, with word offsets for the three most common ones."""
    base_matches = F.filter("detections", lambda detection: detection.base)
    return scan_licenses(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


LICENSE_SCAN_BASE_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
        unnest(list_transform(range(len(words)), lambda i: CASE
            WHEN words[i + 1] IN ('mit', 'apache') AND words[i + 2] = 'license' THEN words[i + 1]
            WHEN words[i + 1] = 'general' AND words[i + 2] = 'public' AND words[i + 3] = 'license'
                THEN 'gpl' END)) AS label
    FROM docs
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id
"""


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the multilingual vocabulary, then decode it."""
    docs = load_table(spark, data_dir, "documents")
    return encode_texts(docs, Vocabulary.load(), decode_again=True).select(
        "doc_id",
        "n_tokens",
        _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = load_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_block_labeller(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document using the base rules plus public and learned formats."""
    docs = load_table(spark, data_dir, "documents")
    model = learn_formats(corpus_examples(docs).union(public_format_examples(spark)))
    base_spans = F.filter("secrets", lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return scan_secrets(docs, model).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind, *_ in BASE_RULES),
        _digest(format_spans(base_spans)).alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def _digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
