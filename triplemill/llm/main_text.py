"""Extract the main text of web pages with a recurrent block labeller."""

import random
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from triplemill.llm.block_labeller import BlockLabeller, PageBatch
from triplemill.llm.columns import sanitize_text, with_computed_columns
from triplemill.llm.html_blocks import Block, extract_leaf_blocks
from triplemill.llm.page_layouts import generate_article, generate_labelled_page
from triplemill.llm.page_parts import BOILERPLATE_TAGS
from triplemill.llm.sampling import collect_sample, sample_by_hash

_NUM_SYNTHETIC_ARTICLES = 50


def train_labeller(
    pages: DataFrame,
    html: str = "html",
    max_examples: int = 200,
    layouts: int = 2000,
    epochs: int = 4,
) -> BlockLabeller:
    """Train a block labeller with weak supervision instead of manual labels.

    Up to ``max_examples`` pages are sampled by hash, and those with an ``article`` element are labelled from their
    markup. Their articles, along with synthetic ones, are also rendered into random ``layouts`` so that the labeller
    generalises to pages without such markup. As a result, even empty input produces a usable labeller.
    """
    sampled_df = sample_by_hash(
        pages.select(sanitize_text(html).alias("html")), max_examples
    )
    article_pages_df = sampled_df.where(col("html").contains("<article"))
    page_blocks = [
        extract_leaf_blocks(row.html)
        for row in collect_sample(article_pages_df, max_examples)
    ]
    examples = [
        (blocks, labels)
        for blocks in page_blocks
        if any(labels := _infer_labels_from_markup(blocks))
    ]

    rng = random.Random(0)
    articles = [[block.text for block in compress(*example)] for example in examples]
    articles += [generate_article(rng) for _ in range(_NUM_SYNTHETIC_ARTICLES)]
    for _ in range(layouts):
        examples.append(
            generate_labelled_page(
                rng.choice(articles), " ".join(rng.choice(articles)).split(), rng
            )
        )
    rng.shuffle(examples)
    return BlockLabeller().fit(
        [blocks for blocks, _ in examples], [labels for _, labels in examples], epochs
    )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the content blocks of each full page, in order and separated by blank lines.

    ``n_blocks`` and ``n_kept_blocks`` count the parsed and retained blocks. Malformed HTML is parsed on a best-effort
    basis. Pages that are null, empty or have no content yield an empty string, and empty input produces empty output.
    If several title candidates tie, the first is used as the page title.
    """

    def extract_batch(html_pages: pa.Array) -> dict:
        page_blocks = [
            extract_leaf_blocks(page_html) for page_html in html_pages.to_pylist()
        ]
        batch = PageBatch(page_blocks)
        content_masks = np.split(labeller.predict(batch) >= 0.5, batch.offsets[1:-1])
        page_contents = [
            [block.text for block in compress(blocks, mask)]
            for blocks, mask in zip(page_blocks, content_masks, strict=True)
        ]
        texts = ["\n\n".join(content) for content in page_contents]
        return {
            "text": texts,
            "n_blocks": np.diff(batch.offsets),
            "n_kept_blocks": [len(content) for content in page_contents],
        }

    return with_computed_columns(
        pages,
        sanitize_text(html),
        extract_batch,
        "text string, n_blocks long, n_kept_blocks long",
    )


def _infer_labels_from_markup(blocks: Sequence[Block]) -> list[bool]:
    """Label non-boilerplate blocks inside an article as content, including an ``h1`` in the article's header."""
    h1_boilerplate_tags = BOILERPLATE_TAGS - {"header", ".header"}
    paths = [block.path for block in blocks]
    return [
        "article" in path
        and not path & (h1_boilerplate_tags if "h1" in path else BOILERPLATE_TAGS)
        for path in paths
    ]
