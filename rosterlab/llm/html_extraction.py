"""Extract the main text of web pages by classifying their text blocks.

As in Kohlschuetter et al., "Boilerplate Detection using Shallow Text Features" (2010), a page is a
flat list of blocks, and a decision tree classifies each block by its own and its neighbours' word
count and link density. These features alone cannot distinguish a short paragraph from an advert or
a long comment from the article, so the tree also uses markup features (see `html_layout`). No rule
overrides its predictions, and most training pages have uninformative or misleading markup.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    rand,
    split,
    struct,
    transform,
)

from rosterlab.llm.decision_tree import Tree, fit_tree, predict
from rosterlab.llm.html_blocks import BLOCK, extract_text_blocks
from rosterlab.llm.html_examples import generate_example_pages
from rosterlab.llm.runtime import prepare_executors

_BLOCK_SEPARATOR = "\n\n"
_MEASURES = ("n_words", "link_density")


def extract_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add a `text` column with the main text extracted from `html`, without shuffling `pages`.

    Blocks that `tree` classifies as main text are joined in page order, separated by a blank line.
    If no tree is given, one is trained on the built-in examples. Null HTML or a page without main
    text produces an empty string. Malformed markup is parsed on a best-effort basis, invalid UTF-8
    bytes become U+FFFD, and long pages are not truncated. Rows are processed independently, so ids
    and duplicates have no effect, and empty input returns no rows. Blocks can be misclassified.
    """
    spark = prepare_executors(pages.sparkSession)
    if tree is None:
        tree = train_classifier(label_blocks(examples(spark)))

    def get_text(blocks: Column) -> Column:
        main_blocks = F.filter(
            blocks, lambda _, i: predict(tree, _block_features(blocks, i))
        )
        return array_join(main_blocks["text"], _BLOCK_SEPARATOR)

    # A Python UDF cannot be called inside a Spark lambda, but its result can be passed to one.
    return pages.withColumn(
        "text", transform(array(extract_text_blocks("html")), get_text)[0]
    )


def examples(spark: SparkSession) -> DataFrame:
    """Return the built-in example pages as a DataFrame of `html` and main `text`."""
    html, text = zip(*generate_example_pages())
    return spark.createDataFrame(pa.table({"html": html, "text": text}))


def label_blocks(pages: DataFrame) -> DataFrame:
    """Return each `html` block's features, labelled `is_main` if it is in the reference `text`."""
    prepare_executors(pages.sparkSession)

    def label_block(block: Column, index: Column) -> Column:
        features = _block_features(col("blocks"), index)
        is_main = array_contains("main_blocks", block["text"]).alias("is_main")
        return struct(*(value.alias(name) for name, value in features.items()), is_main)

    main_blocks = split(coalesce("text", lit("")), _BLOCK_SEPARATOR).alias(
        "main_blocks"
    )
    parsed_pages = pages.select(
        extract_text_blocks("html").alias("blocks"), main_blocks
    )
    return parsed_pages.select(inline(transform("blocks", label_block)))


def train_classifier(
    blocks: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 12,
    min_samples_leaf: int = 15,
    min_positive_fraction: float = 0.25,
) -> Tree:
    """Fit a decision tree on a random sample of at most `max_blocks` rows from `label_blocks`.

    The root split always uses a text feature, never a markup feature. A leaf predicts main text if
    at least `min_positive_fraction` of its blocks are main text, so by default one false negative
    costs as much as three false positives.
    """
    sample = blocks.orderBy(rand(seed=0)).limit(max_blocks).toArrow()
    features = sample.drop_columns("is_main")
    labels = sample["is_main"].to_numpy()
    feature_matrix = np.column_stack([column.to_numpy() for column in features.columns])
    tree_params = max_depth, min_samples_leaf, min_positive_fraction
    return fit_tree(
        features.column_names, feature_matrix, labels, *tree_params, opening=_MEASURES
    )


def _block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Return a block's features plus each neighbour's word count and link density (0 if absent)."""
    current = {
        field.name: blocks[index][field.name] for field in BLOCK if field.name != "text"
    }
    neighbours = {
        f"{side}_{name}": coalesce(get(blocks, index + offset)[name], lit(0))
        for side, offset in (("previous", -1), ("next", 1))
        for name in _MEASURES
    }
    return {
        name: value.cast("double") for name, value in (current | neighbours).items()
    }
