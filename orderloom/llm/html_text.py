"""Main text extraction from web pages with a recurrent block labeller.

The pages are unlabelled, so training data comes from two sources: sampled pages whose markup
identifies the article, and synthetic pages built from the sample's words (see ``page_layouts``).
The trained model classifies every block of every page, with or without semantic markup.
"""

import zlib
from collections.abc import Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_offsets
from orderloom.llm.block_labeller import NUM_BUCKETS, Bags, BlockLabeller, Sequences
from orderloom.llm.frames import annotate, sanitise_text
from orderloom.llm.html_blocks import ARTICLE, FURNITURE, MAIN, Block, split_blocks
from orderloom.llm.page_layouts import MAIN_MARK, PageComposer
from orderloom.llm.words import LETTERS_AND_DIGITS, split_words

SAMPLE_PAGES = 200
MAX_SAMPLE_PAGE_BYTES = 256 << 10
COMPOSED_PAGES = 1_500
TRAINING_STEPS = 500

_NUM_FEATURES = 21


def train_block_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    composed_pages: int = COMPOSED_PAGES,
    steps: int = TRAINING_STEPS,
    html_col: str = "html",
) -> BlockLabeller:
    """Train a labeller on at most ``sample_pages`` pages of up to ``MAX_SAMPLE_PAGE_BYTES`` each.

    Training is deterministic regardless of input partitioning. If no page is usable, the model is
    trained on synthetic pages only.
    """
    html_df = pages.select(sanitise_text(html_col).alias("html"))
    html_df = html_df.where(F.octet_length("html").between(1, MAX_SAMPLE_PAGE_BYTES))
    # Downsample first, otherwise every partition would return a full sample of its own.
    row_hash = F.xxhash64("html")
    stride = max(1, pages.count() // (2 * sample_pages + 1))
    sample = (
        html_df.where(row_hash % stride == 0)
        .distinct()
        .orderBy(row_hash)
        .take(sample_pages)
    )
    real = [split_blocks(row.html) for row in sample]

    texts = (block.text.replace(MAIN_MARK, "") for block in chain(*real))
    composer = PageComposer(
        [word for text in texts for word in text.split() if len(word) < 40]
    )
    synthetic = [split_blocks(composer.page()) for _ in range(composed_pages)]
    real = [page for page in real if any(map(_is_marked_article, page))]
    labels = [_label_by_markup(block) for block in chain(*real)]
    labels += [block.text.startswith(MAIN_MARK) for block in chain(*synthetic)]
    unmarked = [
        [b._replace(text=b.text.lstrip(MAIN_MARK)) for b in page] for page in synthetic
    ]

    labeller = BlockLabeller(_NUM_FEATURES)
    labeller.fit(_encode_pages(real + unmarked), np.array(labels, float), steps)
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, separated by blank lines.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments.
    ``n_blocks`` and ``n_kept`` count total and retained blocks. Same-named columns are replaced.

    Pages are never truncated, and malformed HTML is parsed best-effort. Null or empty HTML yields
    empty text. Blocks with a probability of at least 0.5 are retained. Duplicate rows get identical
    results, and empty input yields empty output. No shuffle is required.
    """

    def extract_batch(html_pages: pa.Array) -> dict:
        parsed = [split_blocks(page) for page in html_pages.to_pylist()]
        encoded = _encode_pages(parsed)
        masks = np.split(
            labeller.predict(encoded) >= 0.5, lengths_to_offsets(encoded.lengths)[1:-1]
        )
        main_texts = [
            [block.text for block in compress(*pair)] for pair in zip(parsed, masks)
        ]
        return {
            "text": ["\n\n".join(texts) for texts in main_texts],
            "n_blocks": encoded.lengths,
            "n_kept": list(map(len, main_texts)),
        }

    schema = "text string, n_blocks long, n_kept long"
    return annotate(pages, [sanitise_text(html_col)], extract_batch, schema)


def _is_marked_article(block: Block) -> bool:
    return ARTICLE in block.element.inside and FURNITURE not in block.element.inside


def _label_by_markup(block: Block) -> float:
    """Derive a weak label; NaN for link-heavy article blocks and headlines outside the article."""
    if _is_marked_article(block):
        return np.nan if 2 * block.linked > len(block.text) else 1
    return (
        np.nan
        if block.element.tag == "h1" and FURNITURE not in block.element.inside
        else 0
    )


def _encode_pages(pages: Sequence[list[Block]]) -> Sequences:
    blocks = list(chain(*pages))
    words = split_words(
        pa.array([block.text for block in blocks], pa.string()), LETTERS_AND_DIGITS
    )
    # Add the block's own tag twice more to weight it above its ancestors' tags.
    paths = [
        (block.element.tag, block.element.tag, *block.element.path) for block in blocks
    ]
    names = pa.array(chain(*paths), pa.string()).dictionary_encode()
    return Sequences(
        np.array([len(page) for page in pages]),
        Bags(
            _hash_to_buckets(names.dictionary)[names.indices],
            np.fromiter(map(len, paths), int),
        ),
        Bags(_hash_to_buckets(words.vocabulary)[words.codes], words.counts),
        np.array([*chain(*map(_extract_features, pages))], np.float32).reshape(
            -1, _NUM_FEATURES
        ),
    )


def _hash_to_buckets(tokens: pa.Array) -> np.ndarray:
    token_bytes = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(zlib.crc32, token_bytes), np.int64, len(tokens)) % NUM_BUCKETS
    )


def _extract_features(page: list[Block]) -> list[tuple]:
    """Return per-block features: length, link density, markup cues and container structure."""
    total_prose = max(1, sum(block.prose for block in page))
    has_article = any(map(_is_marked_article, page))
    has_main = any(MAIN in block.element.inside for block in page)
    elements = [block.element for block in page]
    headline_containers = {element.box for element in elements if element.tag == "h1"}
    return [
        (
            min(len(block.text), 1_000) ** 0.5 / 16,
            min(1, block.linked / max(1, len(block.text))),
            block.text.endswith((".", "!", "?")),
            FURNITURE in element.inside,
            ARTICLE in element.inside,
            MAIN in element.inside,
            has_article and ARTICLE not in element.inside,
            has_main and MAIN not in element.inside,
            element.tag == "h1",
            element.tag == "p",
            element.tag in ("div", "section", "td"),
            element.depth > 1,
            element.box.own_prose / total_prose,
            element.box.prose / total_prose,
            element.box.is_core,
            element.in_core,
            element.box in headline_containers,
            element.box.parent in headline_containers,
            element.box.n_blocks == len(page),
            previous is not None and element.box is previous.box,
            previous is not None and element.path == previous.path,
        )
        for block, element, previous in zip(page, elements, [None, *elements])
    ]
