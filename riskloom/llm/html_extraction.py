"""Extract the main text of web pages by classifying text blocks as content or boilerplate.

A decision tree classifies each block using its word count and link density, those of its two
neighbours, and hints from the surrounding markup. See Kohlschütter, Fankhauser and Nejdl,
"Boilerplate Detection using Shallow Text Features" (WSDM 2010).
"""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Mapping
from functools import partial
from importlib import resources
from itertools import groupby
from operator import itemgetter
from random import Random
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.decision_tree import Tree, fit_tree, predict
from riskloom.llm.html_blocks import (
    FEATURES,
    Block,
    compute_block_features,
    extract_text_blocks,
)
from riskloom.llm.texts import map_texts
from riskloom.operators.frames import spread

LabelledBlock = tuple[Block, bool]


def labelled_blocks() -> list[dict[str, str]]:
    """Load the bundled training set: hand-labelled blocks of synthetic pages in common layouts."""
    csv_path = resources.files(__package__).joinpath("labelled_blocks.csv")
    return list(csv.DictReader(csv_path.read_text("utf-8").splitlines()))


def _build_feature_matrix(pages: Iterable[list[Block]]) -> np.ndarray:
    rows = [row for blocks in pages for row in compute_block_features(blocks)]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _row_to_block(row: Mapping[str, Any]) -> Block:
    counts = int(row["words"]), int(row["link_words"])
    return Block(row["text"], *counts, row["tag"], row["region"], int(row["flow"]))


def _augment_page(page: list[LabelledBlock], rng: Random) -> list[LabelledBlock]:
    """Return a variant of the page with blocks randomly resized, dropped or duplicated."""
    augmented = []
    for block, is_main in page:
        for _ in range(rng.choice((0, 1, 1, 2))):
            words = math.ceil(block.words * 2 ** rng.uniform(-1, 1))
            link_words = round(words * block.link_words / block.words)
            augmented.append(
                (block._replace(words=words, link_words=link_words), is_main)
            )
    return augmented


def train_block_tree(
    training_rows: Iterable[Mapping[str, Any]], variants: int = 40, max_depth: int = 12
) -> Tree:
    """Train the block classifier on a small dataset in the ``labelled_blocks`` format.

    Each page's blocks must be contiguous and in order. Every page is augmented with ``variants``
    seeded random variants so that the tree learns its layout without overfitting to block lengths.
    """
    rng, pages = Random(0), []
    for _, rows in groupby(training_rows, itemgetter("page")):
        page = [(_row_to_block(row), bool(int(row["is_main"]))) for row in rows]
        pages += [page, *(_augment_page(page, rng) for _ in range(variants))]
    features = _build_feature_matrix([block for block, _ in page] for page in pages)
    labels = np.array([is_main for page in pages for _, is_main in page])
    return fit_tree(features, labels, max_depth, min_gain=(variants + 1) / 16)


def _extract_main_texts(tree: Tree, column: pa.Array) -> pa.Array:
    pages = [extract_text_blocks(html or "") for html in column.to_pylist()]
    is_main = iter(predict(tree, _build_feature_matrix(pages)).tolist())
    texts = [
        "\n".join([block.text for block in blocks if next(is_main)]) for blocks in pages
    ]
    return pa.array(texts, column.type)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Replace ``html`` with a ``text`` column of main content blocks, one per line in page order.

    ``tree`` defaults to a tree trained on ``labelled_blocks``. Null pages, empty pages and pages
    without main content produce an empty string. Long pages are not truncated, and malformed HTML
    is parsed on a best-effort basis. Rows are processed independently, so duplicates are preserved.
    Other columns pass through unchanged, including nulls, but an existing ``text`` column is
    overwritten. Empty input returns an empty DataFrame.
    """
    tree = train_block_tree(labelled_blocks()) if tree is None else tree
    text = map_texts(
        F.make_valid_utf8("html"), partial(_extract_main_texts, tree), "string"
    )
    return spread(pages).withColumn("text", text).drop("html")
