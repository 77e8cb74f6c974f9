"""Extract the main text of web pages using a model of their DOM trees.

The model is defined in `tree_model`. It has only a few thousand weights, so it is serialized in the
task closure and extraction runs without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiletotals.llm.dom import parse
from tiletotals.llm.rows import map_slices, sanitize_text
from tiletotals.llm.tree_model import Forest

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_PAGE_BYTES = 64 * 1024


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> np.ndarray:
    """Fit model weights on pages with `html` and its expected main `text`, one block per line.

    Training uses a deterministic sample of up to `max_pages` pages. Rows are skipped if either
    column is null or their combined size exceeds `max_page_bytes`. With no training pages, all
    weights are zero and extraction keeps every visible block.
    """
    eligible_pages = labelled_pages.filter(
        F.octet_length("html") + F.octet_length("text") <= max_page_bytes
    )
    sample = eligible_pages.select(sanitize_text("html"), sanitize_text()).orderBy(
        F.xxhash64("html", "text")
    )
    pages, is_content = [], []
    for html, text in sample.take(max_pages):
        pages.append(parse(html))
        content_blocks = set(text.split("\n")) - {""}
        is_content += [node.text in content_blocks for node in pages[-1][0]]
    return Forest(pages).fit(is_content)


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Extract the blocks whose marginal probability of being content is at least `threshold`.

    Returns `page_id`, `url` and `text` for each input row; other columns are ignored. Blocks appear
    in document order, one per line, with character references decoded and whitespace collapsed. A
    line break element ends a block. Any string is parsed as HTML, and null yields an empty `text`.
    """

    def extract_batch(batch: pa.RecordBatch) -> list[list[str]]:
        parsed = list(map(parse, batch["html"].to_pylist()))
        texts = []
        for (nodes, _), marginals in zip(
            parsed, Forest(parsed).content_marginals(weights)
        ):
            content_blocks = (
                nodes[index].text
                for index in np.flatnonzero(marginals.round(9) >= threshold)
            )
            texts.append("\n".join(filter(None, content_blocks)))
        return [texts]

    sanitized_pages = pages.select("page_id", "url", sanitize_text("html"))
    return map_slices(
        sanitized_pages,
        "html",
        ["page_id", "url"],
        "text string",
        lambda: extract_batch,
    )
