"""Tests for HTML block splitting, the recurrent labeller and text extraction on synthetic pages."""

import html
import re

import numpy as np
import pytest

from orderloom.llm.block_labeller import Bags, BlockLabeller, Sequences
from orderloom.llm.html_blocks import split_blocks
from orderloom.llm.html_text import extract_main_text, train_block_labeller
from orderloom.llm.page_layouts import MAIN_MARK, PageComposer
from orderloom.sources.parquet import load_table
from tests.llm.corpus import PAGES_SCHEMA, collect_by_id, prose, add_conflicting_columns
from tests.support import table


@pytest.fixture(scope="module")
def labeller(spark, data_root):
    return train_block_labeller(load_table(spark, data_root / "sf0.001", "pages"))


def extract_texts(spark, labeller, html_pages):
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, None, page) for n, page in enumerate(html_pages)]
    )
    return collect_by_id(
        extract_main_text(
            add_conflicting_columns(pages_df, "TEXT", "n_kept"), labeller
        ),
        "text",
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>a <b>b</B>c<p>d&amp;lt;&#233;&nbsp;\n e", ["a bc", "d&lt;é e"]),
        ('<script>x="</p><p>no"</script ><style>p{}</style>a<!-- <p>no -->b', ["ab"]),
        ('<div title="a > b">1 < 2</div><title>no</title>', ["1 < 2"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><th>e</table></div>f",
            [*"abcdef"],
        ),
        (
            "<p>a<span hidden>no<span>no</span>no</span><svg><text>no</text></svg><svg/>b",
            ["ab"],
        ),
        ('<div style="display: none"><p>no</div>a<a href="cut', ["a"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
    ],
    ids=range(9),
)
def test_splits_html_into_text_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def random_page_sequences(lengths, rng):
    def generate_bags():
        counts = rng.integers(0, 3, sum(lengths))
        return Bags(rng.integers(0, 5, counts.sum()), counts)

    return Sequences(
        np.array(lengths),
        generate_bags(),
        generate_bags(),
        rng.normal(size=(sum(lengths), 2)),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    pages = random_page_sequences([3, 0, 5, 1], rng)
    model = BlockLabeller(2, dtype=np.float64)
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1, 0])

    def compute_perturbed_loss(name, step):
        model.weights[name] += step
        probs = model.predict(pages)
        model.weights[name] -= step
        return -np.nansum(labels * np.log(probs) + (1 - labels) * np.log1p(-probs)) / 9

    for name, gradient in model.gradients(pages, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-5), name


def test_labeller_uses_bidirectional_context():
    rng = np.random.default_rng(0)

    def generate_dataset():
        pages = random_page_sequences([6] * 1500, rng)
        pages.measures[:] = 0
        first, last = rng.choice([-1, 1], (2, 1500))
        pages.measures[0::6, 0], pages.measures[5::6, 1] = first, last
        return pages, np.repeat((first > 0) & (last > 0), 6)

    model, (train_pages, train_labels), (test_pages, test_labels) = (
        BlockLabeller(2),
        generate_dataset(),
        generate_dataset(),
    )
    model.fit(train_pages, train_labels.astype(float), steps=200)
    assert ((model.predict(test_pages) > 0.5) == test_labels).all()


def test_extracts_exact_article_text_from_unseen_sample_pages(
    spark, sample_dir, labeller
):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        plain_texts = (
            " ".join(html.unescape(re.sub("<br?>", " ", text)).split())
            for text in blocks
        )
        return "\n\n".join(filter(None, plain_texts))

    html_pages = collect_by_id(load_table(spark, sample_dir, "pages"), "html")
    assert extract_texts(spark, labeller, html_pages) == [
        *map(extract_article, html_pages)
    ]


def test_generalizes_to_held_out_layouts_in_another_language(spark, draw, labeller):
    composer = PageComposer(
        prose(draw, 20_000, "dd").replace("ов ", "ов. ").split(), seed=1
    )
    pages = [composer.page() for _ in range(200)]
    results = extract_texts(
        spark, labeller, [page.replace(MAIN_MARK, "") for page in pages]
    )
    is_correct = [
        block.text.startswith(MAIN_MARK)
        == (block.text.lstrip(MAIN_MARK) in text.split("\n\n"))
        for page, text in zip(pages, results)
        for block in split_blocks(page)
    ]
    assert np.mean(is_correct) > 0.95


HTML_TEMPLATES = [
    """<form><div class="with-sidebar layout-sidebar"><header><h1><a>{x}</a></h1></header>
    <div id=cookieBanner><p>{y}</p><button>OK</button></div>
    <main><article class="post has-comments">
    <header><h1>{title}</h1><p class=byline>{x}</p></header><p>{a}</p><div class=ad-slot>{y}</div>
    <p>{b}</p><p>{c}</p><section id=comments><article><p>{y} {y}</p></article></section></article>
    </main><aside><p>{y}</p></aside><footer>{y}</footer></div></form>""",
    """<div class=q1><ul><li><a>{x}</a><li><a>{x}</a><li><a>{x}</a></ul></div><div class=q2>
    <h1>{title}</h1><p>{a}</p><p>{b}</p><p>{c}</p></div><div class=q3><h3>{x}</h3>
    <div><b>{x}</b><p>{y}</p></div><div><b>{x}</b><p>{y}</p></div></div><div class=q4>{y}</div>""",
]


def test_extracts_handwritten_layouts_with_and_without_semantic_markup(
    spark, draw, labeller
):
    article_fields = {name: f"{prose(draw, 50)}." for name in "abc"} | {
        "title": prose(draw, 6)
    }
    pages = [
        template.format(x=prose(draw, 2), y=f"{prose(draw, 20)}.", **article_fields)
        for template in HTML_TEMPLATES
    ]
    assert (
        extract_texts(spark, labeller, pages)
        == ["{title}\n\n{a}\n\n{b}\n\n{c}".format(**article_fields)] * 2
    )


def test_handles_edge_case_rows(spark, draw, labeller):
    paragraphs = [prose(draw, 12) for _ in range(30_000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End"
    html_pages = [
        None,
        "",
        "<script>never closed",
        "<nav>menu</nav>",
        *["<article>a"] * 2,
        long_page,
    ]
    assert extract_texts(spark, labeller, html_pages) == [
        *[""] * 4,
        "a",
        "a",
        "\n\n".join(paragraphs),
    ]
    assert extract_texts(spark, labeller, [None]) == [""]
