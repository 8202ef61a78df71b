"""Main text extraction from web pages using a graphical model over the DOM tree.

Each node is classified as content or boilerplate, and an element is content if any text inside it is. Parent-child
potentials propagate evidence through the tree: a one-word paragraph is kept because its neighbours are content, and a
long user comment is dropped because its container is boilerplate.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.dom import Page
from reviewtide.llm.page_features import EDGE_KINDS, FEATURES, PageBatch
from reviewtide.llm.tasks import Batches, Columns, map_batches, slice_batches
from reviewtide.llm.tree_model import TreeModel

BLOCK_SEPARATOR = "\n\n"
_HTML_SLICE_BYTES = 1 << 20


def train_content_model(
    labelled_pages: DataFrame,
    sample_size: int = 1000,
    steps: int = 120,
    penalty: float = 1.0,
) -> TreeModel:
    """Fit a model to `labelled_pages` (html, text), where `text` is the expected output of `extract_main_text`.

    A page block is labelled as content if it matches a block of `text`. The model is fitted on the driver using at most
    `sample_size` distinct pages, sampled by content hash. Rows with a null `html` or `text` are dropped, and
    `ValueError` is raised if no rows remain.
    """
    hashed = labelled_pages.select(
        "html", "text", F.xxhash64("html", "text").alias("draw")
    ).dropna()
    hash_threshold = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    if hash_threshold is None:
        raise ValueError("there is no labelled page to learn from")
    examples = sorted(
        hashed.filter(F.col("draw") <= hash_threshold).distinct().collect()
    )

    pages = [Page(example.html) for example in examples]
    targets = [set(example.text.split(BLOCK_SEPARATOR)) for example in examples]
    batch = PageBatch(pages)
    is_content = np.zeros(len(batch.forest.parents), bool)
    is_content[batch.text_nodes] = [
        block in blocks for page, blocks in zip(pages, targets) for block in page.blocks
    ]
    node_labels = batch.forest.subtree_sums(is_content) > 0
    return TreeModel.fit(
        batch.evidence(), node_labels, FEATURES, EDGE_KINDS, steps, penalty
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its length `n_chars` for each row of `pages` (page_id, url, html).

    Blocks with a content probability of at least `min_probability` are joined in document order, separated by blank
    lines. Pages are never truncated by length or depth. Null or empty HTML and pages with no content produce empty
    text. IDs and URLs are passed through unchanged, duplicate rows are preserved, and other columns are ignored. Empty
    input returns an empty result.
    """

    def extract(batches: Batches) -> Iterator[Columns]:
        for rows in slice_batches(batches, "html", _HTML_SLICE_BYTES):
            parsed = [Page(html) for html in rows["html"].to_pylist()]
            batch = PageBatch(parsed)
            is_content = (
                model.marginals(batch.evidence())[batch.text_nodes] >= min_probability
            )
            page_masks = np.split(
                is_content, np.cumsum([len(page.blocks) for page in parsed])
            )
            texts = [
                BLOCK_SEPARATOR.join(compress(page.blocks, mask))
                for page, mask in zip(parsed, page_masks)
            ]
            yield rows["page_id"], rows["url"], texts

    extracted = map_batches(
        pages.select("page_id", "url", "html"),
        extract,
        "page_id bigint, url string, text string",
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
