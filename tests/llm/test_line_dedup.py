"""Tests for removing boilerplate lines based on their distinct site count."""

from pyspark.sql import functions as F

from orderloom.llm.line_dedup import remove_boilerplate_lines, find_frequent_lines
from tests.llm.corpus import collect_by_id, prose, add_conflicting_columns
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows, table

SCHEMA = "doc_id long, text string, source string"


def test_counts_distinct_sites_not_occurrences(spark):
    rows = [(n, "own footer\nshared\nalmost", "big") for n in range(50)]
    rows += [(50, " shared\t\r\n\nkept \nalmost\nshared", ""), (51, "shared", "third")]
    cleaned_df = remove_boilerplate_lines(table(spark, SCHEMA, rows), min_sites=3)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_lines", "n_removed")[
        49:
    ] == [
        (49, "own footer\nalmost", 3, 1),
        (50, "\nkept \nalmost", 5, 2),
        (51, "", 1, 1),
    ]
    plan = get_executed_plan(cleaned_df)
    assert "Python" not in plan and "Arrow" not in plan and "- Exchange" not in plan


def test_handles_edge_case_rows(spark, no_broadcasts):
    long_doc_lines = [f"line {n}" for n in range(100_000)]
    cases = [
        (1, "menu\na", "x", "a"),
        (1, "menu\na", "x", "a"),
        (1, "b\nmenu\n \n", "y", "b\n \n"),
        (None, "menu\nc\na", None, "c\na"),
        (None, "d\nmenu", None, "d"),
        (2, None, "x", None),
        (3, "", "y", ""),
        (4, " \n", "z", " \n"),
        (5, "\nmenu\n".join(long_doc_lines), "z", "\n".join(long_doc_lines)),
    ]
    docs_df = add_conflicting_columns(
        table(spark, SCHEMA, [case[:3] for case in cases]), "N_Removed", "site"
    )
    cleaned_df = remove_boilerplate_lines(docs_df, min_sites=2)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(
        (case[0], case[3]) for case in cases
    )
    assert set(
        collect_sorted_rows(cleaned_df, "row_key", "cuts", "parts", "`a.b`")
    ) == {("extra",) * 4}
    assert cleaned_df.agg(F.sum("n_removed")).first()[0] == 5 + 99_999


def test_spare_mirrors_preserves_articles_and_removes_footers(
    spark, draw, no_broadcasts
):
    paragraphs = [prose(draw, 40) for _ in range(10)]
    article = "\n".join(paragraphs)
    edited_article = "\n".join([prose(draw, 40), *paragraphs[1:]])
    bodies = [article] * 3 + [edited_article] + [prose(draw, 40) for _ in range(6)]
    rows = [(n, f"{body}\nfooter", f"site{n}") for n, body in enumerate(bodies)]
    rows += [
        (10, "footer", None),
        (11, None, "x"),
        (12, "", "x"),
        *[(13, "a b c\nfooter", "x")] * 9,
    ]
    docs_df = add_conflicting_columns(
        table(spark, SCHEMA, rows), "share", "bytes", "text_bytes", "mirrored"
    )

    cleaned_df = remove_boilerplate_lines(docs_df, min_sites=3, spare_mirrors=True)
    assert collect_by_id(cleaned_df, "text") == [*bodies, "", None, "", *["a b c"] * 9]
    assert (
        collect_by_id(remove_boilerplate_lines(docs_df, min_sites=3), "text")[:3]
        == [""] * 3
    )


def test_large_mirror_group_does_not_preserve_footer_in_other_documents(spark, draw):
    article = "\n".join(prose(draw, 40) for _ in range(5))
    copies = [article] * 10 + [f"{article}\ncopy {n}" for n in range(10)]
    unique_texts = [prose(draw, 40) for _ in range(40)]
    texts = [f"{body}\nfooter" for body in copies + unique_texts[:12]] + unique_texts[
        12:
    ]
    docs_df = table(
        spark, SCHEMA, [(n, text, f"site{n % 20}") for n, text in enumerate(texts)]
    )
    cleaned_texts = collect_by_id(
        remove_boilerplate_lines(docs_df, spare_mirrors=True), "text"
    )
    assert cleaned_texts[20:] == unique_texts
    assert all(text.startswith(copy) for text, copy in zip(cleaned_texts, copies))


def test_removes_line_when_only_half_of_occurrences_are_in_mirrors(spark):
    rows = [(0, "notice", "x"), (1, "a text of its own\nnotice", "y")]
    cleaned_df = remove_boilerplate_lines(
        table(spark, SCHEMA, rows), min_sites=2, spare_mirrors=True
    )
    assert collect_by_id(cleaned_df, "text") == ["", "a text of its own"]


def test_site_counts_near_threshold_are_exact_with_low_precision_sketches(spark):
    site_counts = [*range(180, 221), 20, 3000]
    lines_df = spark.range(1).select(F.explode(F.lit(site_counts)).alias("line_hash"))
    lines_df = lines_df.withColumn(
        "number", F.explode(F.sequence(F.lit(1), "line_hash"))
    )
    lines_df = lines_df.withColumn(
        "site", F.concat_ws("-", "line_hash", "number")
    ).repartition(4)
    actual = collect_sorted_rows(
        find_frequent_lines(lines_df.union(lines_df), min_sites=200, sketch_bits=7)
    )
    assert actual[:-1] == [(n_sites, n_sites, True) for n_sites in range(200, 221)]
    assert actual[-1][::2] == (3000, False)
