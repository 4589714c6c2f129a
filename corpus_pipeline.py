"""Pipeline that turns raw documents into token ids for training.

    python corpus_pipeline.py DATA_DIR OUT

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve their input columns, including extra columns of any name. Texts are never truncated, and
empty input produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.byte_bpe import Vocabulary, encode_texts
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.frames import sanitise_text
from orderloom.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from orderloom.llm.line_dedup import remove_boilerplate_lines
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.session import build_session
from orderloom.sources.files import HadoopFolder
from orderloom.sources.parquet import load_table
from orderloom.sources.workspace import new_scratch_path

# Marker file in each stage's output that records the input directory. Parquet readers ignore it.
_ORIGIN = "_origin"


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or can't be assigned to one language.

    The model is trained on ``lang``, but unlabelled documents can still pass. If there are no labels
    at all, the input is returned unchanged. Duplicate rows are all kept or all dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    predictions = identify_languages(_pack_rows(docs), model)
    return _unpack_rows(
        predictions.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")),
        docs,
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines common to many sources, and drop documents that this leaves blank.

    Widely mirrored articles keep their content lines; the next stage deduplicates them.
    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through, null sources
    are not counted, and duplicate rows are cleaned identically.
    """
    cleaned = remove_boilerplate_lines(
        _pack_rows(docs, "doc_id", "source"), spare_mirrors=True
    )
    is_changed = F.col("n_removed") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("doc.n_chars"))
    filtered = cleaned.where(~is_changed | F.col("text").rlike(r"\S"))
    return _unpack_rows(
        filtered.withColumn("doc", F.col("doc").withField("n_chars", n_chars)), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles; keep each cluster's lowest id.

    Rows with the same id are reduced to one. Documents with no words or no id are all kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table.

    The whole document is dropped, since the text around a question often contains its answer. Null
    and empty texts are kept, and duplicate rows are all kept or all dropped.
    """
    flagged = find_contamination(
        _pack_rows(docs), load_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(flagged.where(~F.col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``, with a ``lossless`` flag for whether it round-trips.

    A null or empty text has no tokens. Of the input columns, only id, language and source are kept.
    """
    encoded = encode_texts(docs, Vocabulary.load(), decode_again=True)
    is_lossless = (F.col("decoded") == sanitise_text("text").cast("binary")).alias(
        "lossless"
    )
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", is_lossless
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output under ``folder``.

    A stage's output is published only once complete. An interrupted run resumes at the first
    missing stage; the input must not change between runs. Existing output built from a different
    data directory raises ``FileExistsError``.
    """
    output = HadoopFolder(spark, folder or new_scratch_path(spark, "corpus"))
    origin, docs = HadoopFolder(spark, str(sf_dir)).full_path(), load_table(
        spark, sf_dir, "documents"
    )

    def write_stage(
        stage: Callable[..., DataFrame], docs: DataFrame, path: str
    ) -> None:
        stage(spark, docs, sf_dir).write.parquet(path)
        HadoopFolder(spark, path).publish_text(_ORIGIN, origin)

    for name, stage in STAGES:
        path = output.publish_folder(name, partial(write_stage, stage, docs))
        if (stored_origin := HadoopFolder(spark, path).read_text(_ORIGIN)) != origin:
            raise FileExistsError(
                f"{path} was made from {stored_origin}, not from {origin}"
            )
        docs = spark.read.parquet(path)
    return docs


def _pack_rows(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs; nest non-text columns in ``doc`` so it can't overwrite them."""
    return docs.select(
        "text", *input_columns, F.struct("*").dropFields("text").alias("doc")
    )


def _unpack_rows(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Flatten packed rows back into the columns of ``docs``."""
    doc = F.col("doc").withField("text", F.col("text"))
    return rows.select([doc[name].alias(name) for name in docs.columns])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out", help="gets the result of each stage; a stopped run resumes there"
    )
    arguments = parser.parse_args()
    session = build_session()
    tokens = run(session, arguments.data_dir, arguments.out)
    for stage_name, _ in STAGES:
        left = session.read.parquet(f"{arguments.out}/{stage_name}").count()
        print(f"{left:,} documents after {stage_name}")
    tokens.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
