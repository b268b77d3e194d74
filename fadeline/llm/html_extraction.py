"""Extract the main text of HTML pages with a recurrent block labeller.

Each page is parsed into a sequence of leaf blocks, which are vectorized by tag path and hashed
words. A bidirectional LSTM labels the sequence, so each prediction uses the surrounding context.
The design follows Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model".
"""

import random
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide

from fadeline.llm import tables
from fadeline.llm.batches import as_bytes, offsets, broadcast_with_class, sliced_udf
from fadeline.llm.bilstm import BiLstm
from fadeline.llm.html_blocks import HEADING_TAGS, Block, extract_leaf_blocks
from fadeline.llm.html_examples import (
    CONTENT_MARKERS,
    BOILERPLATE_MARKERS,
    HEADER_MARKERS,
    Example,
    LayoutGenerator,
    labels_from_markup,
)

# Common markers get a dedicated feature; all others are hashed into a few shared buckets.
_PLAIN_TAGS = tuple(
    "p div li td pre blockquote dd section table ul ol dl figure tr".split()
)
_PATH_MARKERS = (
    *_PLAIN_TAGS,
    *sorted(HEADING_TAGS),
    *CONTENT_MARKERS,
    *HEADER_MARKERS,
    *BOILERPLATE_MARKERS,
)
_LEAF_MARKERS = tuple(f">{tag}" for tag in (*_PLAIN_TAGS[:7], *sorted(HEADING_TAGS)))
_SHARED_MARKERS = tuple(f"#{bucket}" for bucket in range(8))
_MARKER_INDEX = {
    marker: index
    for index, marker in enumerate(_PATH_MARKERS + _LEAF_MARKERS + _SHARED_MARKERS)
}
_WORD_HASH_BUCKETS = 32
_N_NUMERIC_FEATURES = 4
_N_PATH_FEATURES = len(_MARKER_INDEX)
N_INPUTS = _N_PATH_FEATURES + _WORD_HASH_BUCKETS + _N_NUMERIC_FEATURES

_BLOCKS_SCHEMA = (
    "array<struct<text:string, tag:string, path:array<string>, link_share:double,"
    " follows_sibling:boolean>>"
)
_MAX_EXAMPLE_BLOCKS = 40
_MAX_EXAMPLE_BLOCK_CHARS = 2000
_BATCH_SIZE = 32


def fit_block_labeller(
    pages_df: DataFrame,
    *,
    sample_pages: int = 400,
    layouts: int = 2000,
    steps: int = 400,
    units: int = 16,
    seed: int = 0,
    html_col: str = "html",
) -> BiLstm:
    """Train on a deterministic sample of up to `sample_pages` pages and `layouts` synthetic pages.

    Executors parse the sample and return at most 40 blocks of 2,000 characters per page. Labels
    come from the markup (see `html_examples`); pages with no marked content only supply text for
    the synthetic pages. If the sample has no text, the labeller is returned untrained.
    """
    html_df = pages_df.select(col(html_col).cast("string").alias("html")).filter(
        "html <> ''"
    )
    sample_key = tables.deterministic_rand("html")
    fraction_df = html_df.agg(
        greatest(try_divide(lit(sample_pages), count("*")), F.min(sample_key))
    )
    sample_df = html_df.filter(sample_key <= (fraction_df.first()[0] or 0.0)).distinct()
    parse_udf = sliced_udf(
        lambda batch: [_sample_blocks(html) for html in _decode_html(batch)],
        _BLOCKS_SCHEMA,
    )
    blocks_df = sample_df.select(
        sample_key.alias("lot"), parse_udf("html").alias("blocks")
    ).orderBy("lot")
    parsed_pages = [
        [
            Block(text, tag, frozenset(path), *rest)
            for text, tag, path, *rest in row.blocks
        ]
        for row in blocks_df.take(sample_pages)
    ]
    examples = [(blocks, labels_from_markup(blocks)) for blocks in parsed_pages]

    labeller = BiLstm(N_INPUTS, units, seed)
    if texts := [block.text for blocks, _ in examples for block in blocks]:
        generator = LayoutGenerator(texts, seed)
        markup_examples = [
            (blocks, labels) for blocks, labels in examples if any(labels)
        ]
        synthetic_examples = [generator.page() for _ in range(layouts)]
        labeller.fit(
            _generate_training_batches(markup_examples + synthetic_examples, seed),
            steps,
        )
    return labeller


def extract_main_text(
    pages_df: DataFrame,
    labeller: BiLstm,
    *,
    threshold: float = 0.5,
    html_col: str = "html",
) -> DataFrame:
    """Add a `text` column with the blocks classified as main content, one per line.

    Scripts, styles, controls and hidden elements are always excluded. `<br>` counts as whitespace.
    A null or empty page, or one without main content, yields an empty string. Each page is parsed
    in full and independently of other rows, however long or malformed it is.
    """
    broadcast_labeller = broadcast_with_class(pages_df.sparkSession, labeller)

    def extract_batch(batch) -> list[str]:
        parsed_pages = [
            extract_leaf_blocks(html, input_mark) for html in _decode_html(batch)
        ]
        page_probs = broadcast_labeller.value.predict(vectorize_blocks(parsed_pages))
        content_blocks = (
            compress(blocks, probs > threshold)
            for blocks, probs in zip(parsed_pages, page_probs)
        )
        return ["\n".join(block.text for block in blocks) for blocks in content_blocks]

    return pages_df.withColumn(
        "text", sliced_udf(extract_batch, "string")(col(html_col).cast("string"))
    )


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
    """Return a matrix per page with one row of path, hashed word and numeric features per block."""
    blocks = list(chain.from_iterable(pages))
    path_index: dict[tuple, int] = {}
    path_ids = [
        path_index.setdefault((block.tag, block.path), len(path_index))
        for block in blocks
    ]
    path_features = np.zeros((len(path_index), _N_PATH_FEATURES), np.float32)
    for row, (tag, path) in zip(path_features, path_index):
        row[[_MARKER_INDEX[input_mark(marker)] for marker in (f">{tag}", *path)]] = 1

    words = [block.text.encode().lower().split() for block in blocks]
    n_words = np.array([len(block_words) for block_words in words], np.int64)
    buckets = (
        np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.int64)
        % _WORD_HASH_BUCKETS
    )
    buckets += np.repeat(np.arange(len(blocks)) * _WORD_HASH_BUCKETS, n_words)
    term_counts = np.bincount(
        buckets, minlength=len(blocks) * _WORD_HASH_BUCKETS
    ).reshape(-1, _WORD_HASH_BUCKETS)

    block_features = [
        (b.link_share, b.follows_sibling, b.text.endswith((".", "!", "?")))
        for b in blocks
    ]
    numeric_features = np.column_stack(
        [np.reshape(block_features, (-1, 3)), n_words / (n_words + 16)]
    )
    vectors = np.hstack(
        [
            path_features[path_ids],
            term_counts / (n_words[:, None] + 8),
            numeric_features,
        ],
        dtype=np.float32,
    )
    return np.split(vectors, offsets([len(page) for page in pages])[1:-1])


def input_mark(mark: str) -> str:
    """Return a known marker as is and hash others into shared buckets, which keeps paths small."""
    if mark in _MARKER_INDEX:
        return mark
    return _SHARED_MARKERS[zlib.crc32(mark.encode()) % len(_SHARED_MARKERS)]


def _decode_html(batch) -> Iterator[str]:
    return (html.decode(errors="replace") for html in as_bytes(batch))


def _sample_blocks(html: str) -> list[tuple]:
    """Return a bounded, evenly spaced block sample as `_BLOCKS_SCHEMA`, left-truncating long text."""
    blocks = extract_leaf_blocks(html, input_mark)
    indices = (
        np.linspace(0, len(blocks) - 1, min(len(blocks), _MAX_EXAMPLE_BLOCKS))
        .round()
        .astype(int)
    )
    return [
        (text[-_MAX_EXAMPLE_BLOCK_CHARS:], tag, sorted(path), *rest)
        for text, tag, path, *rest in map(blocks.__getitem__, indices)
    ]


def _generate_training_batches(
    examples: Sequence[Example], seed: int
) -> Iterator[list[tuple]]:
    """Yield random batches of (vectors, labels) pairs indefinitely."""
    pairs = [
        (vectorize_blocks([blocks])[0], np.array(labels)) for blocks, labels in examples
    ]
    rng = random.Random(seed)
    while True:
        yield rng.choices(pairs, k=_BATCH_SIZE)
