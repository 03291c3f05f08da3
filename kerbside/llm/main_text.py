"""Main content extraction from web pages by neural sequence labelling (Leonhardt et al., 2020).

A page is a sequence of text leaves, each encoded by its tag path and hashed words. A bidirectional
LSTM processes the sequence, so every prediction has the whole page as context. A block is kept if
its leaves, weighted by length, are more likely main content than boilerplate.

No manual labels are needed. Sampled pages are labelled from their article markup, and their
paragraphs are also inserted into random synthetic layouts whose labels are known by construction.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import arrays, lstm
from kerbside.llm.batches import make_text_udf
from kerbside.llm.html_leaves import (
    BOILERPLATE_MASK,
    PATH_FEATURES,
    Leaf,
    leaves_of,
    path_bits,
)
from kerbside.llm.page_layouts import STORY_MARK, PageGenerator
from kerbside.llm.words import split_words

_WORD_SLOTS = 32
_LEVELS = np.arange(1, 4)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the content extraction model.

    Training uses up to `sample_pages` pages of at most `page_bytes` bytes each, plus `layouts`
    synthetic pages.
    """

    sample_pages: int = 200
    page_bytes: int = 2**18
    layouts: int = 1_800
    width: int = 32
    epochs: int = 10
    rate: float = 0.02
    seed: int = 0


def train(pages: DataFrame, config: TrainingConfig = TrainingConfig()) -> lstm.BiLstm:
    """Train a model on a sample of `html`. If no pages are usable, use synthetic pages only."""
    page_hash = F.xxhash64(F.lit(config.seed), "html")
    eligible_df = pages.select("html").filter(
        F.octet_length("html") <= config.page_bytes
    )
    # Deduplicate hashes before the limit so that a heavily duplicated page is sampled only once.
    hashes = (
        eligible_df.select(page_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(config.sample_pages)
    )
    sampled_df = eligible_df.filter(
        page_hash.isin([row.draw for row in hashes.collect()])
    )
    sample = sorted(
        html
        for (html,) in sampled_df.select(F.make_valid_utf8("html")).distinct().collect()
    )
    return fit(sample, config)


def fit(
    sample: Sequence[str], config: TrainingConfig = TrainingConfig()
) -> lstm.BiLstm:
    """Train a model on in-memory HTML pages."""
    labelled = [(page, _labels_by_markup(page)) for page in map(leaves_of, sample)]
    labelled = [(page, labels) for page, labels in labelled if any(labels)]
    generator = PageGenerator(
        [text for page, labels in labelled for text in _blocks(page, labels)],
        config.seed,
    )
    for _ in range(config.layouts):
        marked_leaves = leaves_of(generator.page())
        page = [
            leaf._replace(text=leaf.text.replace(STORY_MARK, ""))
            for leaf in marked_leaves
        ]
        labelled.append((page, [STORY_MARK in leaf.text for leaf in marked_leaves]))

    examples = []
    for i in range(0, len(labelled), 64):
        pages, labels = zip(*labelled[i : i + 64], strict=True)
        batch = _LeafBatch(pages)
        examples += zip(
            np.split(batch.features(), batch.bounds[1:-1]),
            map(np.float32, labels),
            strict=True,
        )
    return lstm.fit(examples, config.width, config.epochs, config.rate, config.seed)


def extract(pages: DataFrame, model: lstm.BiLstm) -> DataFrame:
    """Add a `text` column with the main content blocks of the full `html`, in order, one per line.

    Whitespace within a block is collapsed to single spaces. Null HTML and pages without main
    content yield an empty string. Rows are processed independently, including duplicates.
    """
    spark = pages.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    extract_udf = make_text_udf(
        spark,
        lambda html: pa.array(
            extract_main_texts(html.to_pylist(), broadcast_model.value)
        ),
        "string",
        2**19,
    )
    return pages.withColumn("text", extract_udf(F.make_valid_utf8("html")))


def extract_main_texts(
    html_pages: Sequence[str | None], model: lstm.BiLstm
) -> list[str]:
    """Extract the main text from in-memory HTML pages. See `extract` for the output format."""
    pages = [leaves_of(html or "") for html in html_pages]
    batch = _LeafBatch(pages)
    is_content = (
        batch.block_sums(model.logits(batch.features(), batch.bounds) * batch.sizes) > 0
    )
    page_masks = np.split(is_content, batch.bounds[1:-1])
    return [
        "\n".join(_blocks(page, mask))
        for page, mask in zip(pages, page_masks, strict=False)
    ]


class _LeafBatch:
    """A columnar batch of text leaves from multiple pages."""

    def __init__(self, pages: Sequence[list[Leaf]]):
        leaves = [leaf for page in pages for leaf in page]
        self.bounds = arrays.lengths_to_offsets(list(map(len, pages)))
        self._page = arrays.parent_indices(self.bounds)
        self._texts = pa.array([leaf.text for leaf in leaves], pa.string())
        self.sizes = arrays.text_sizes(self._texts)
        numeric_fields = np.array([leaf[1:] for leaf in leaves], np.int64).reshape(
            -1, 4
        )
        block_ids, self._path, self._depth, self._left = numeric_fields.T
        self._begins_block = arrays.run_start_mask(self._page << 32 | block_ids)

    def block_sums(self, values: np.ndarray) -> np.ndarray:
        """Return, for each leaf, the sum of `values` over its block."""
        return _run_sums(self._begins_block, values)

    def features(self) -> np.ndarray:
        """Build per-leaf features from tag paths, words, relations to earlier paths, and sizes."""
        is_page_start = arrays.run_start_mask(self._page)
        num_opened = (
            self._depth
            - np.where(is_page_start, 0, np.roll(self._depth, 1))
            + self._left
        )
        # A run of similar blocks ends where the numbers of closed and opened elements differ.
        is_run_start = is_page_start | (self._left > 1) | (self._left != num_opened)
        non_link_sizes = self.sizes * ~self._under("a")
        block_sizes = self.block_sums(self.sizes)
        columns = [
            self._path[:, None] >> np.arange(len(PATH_FEATURES)) & 1,
            self._path & BOILERPLATE_MASK > 0,
            self._word_shares(),
            self._left[:, None] >= _LEVELS,
            num_opened[:, None] >= _LEVELS,
            *self._relation_to_title(is_page_start),
            *(
                self._beside(name, is_page_start)
                for name in ("article", "main", "story")
            ),
            np.log1p(self.sizes) / 4 - 1,
            np.log1p(block_sizes) / 4 - 1,
            self.block_sums(non_link_sizes) / np.maximum(block_sizes, 1),
            _run_sums(is_run_start, non_link_sizes)
            / (_run_sums(is_page_start, non_link_sizes) + 1),
            self._begins_block,
            np.ones(len(self.sizes)),
        ]
        return np.column_stack([column.astype(np.float32) for column in columns])

    def _under(self, name: str) -> np.ndarray:
        return self._path & path_bits(name) > 0

    def _beside(self, name: str, is_page_start: np.ndarray) -> np.ndarray:
        """Flag leaves that are outside any `name` element on a page that contains one."""
        return ~self._under(name) & (_run_sums(is_page_start, self._under(name)) > 0)

    def _relation_to_title(self, is_page_start: np.ndarray) -> list[np.ndarray]:
        """Flag whether each leaf follows an <h1>, and which of the <h1>'s ancestors have closed.

        Checks the three nearest ancestors and the common ancestor of the <h1> and the next leaf.
        """
        is_run_start = is_page_start | self._under("h1")
        run_ids = np.cumsum(is_run_start) - 1
        common_depth = np.where(is_run_start, self._depth, self._depth - self._left)
        # Shift each run below all earlier ones to reset the running minimum.
        shift = run_ids * (self._depth.max(initial=0) + 1)
        open_depth = np.minimum.accumulate(common_depth - shift) + shift
        ancestor_depths = np.column_stack(
            [self._depth[:, None] - _LEVELS, np.roll(common_depth, -1)]
        )
        has_title = self._under("h1")[is_run_start][run_ids]
        return [
            has_title,
            has_title[:, None]
            & (open_depth[:, None] < ancestor_depths[is_run_start][run_ids]),
        ]

    def _word_shares(self) -> np.ndarray:
        hashes, offsets = split_words(self._texts)
        buckets = arrays.parent_indices(offsets) * _WORD_SLOTS + (
            hashes % _WORD_SLOTS
        ).view(np.int64)
        counts = np.bincount(buckets, minlength=len(self.sizes) * _WORD_SLOTS)
        # Smooth the denominator so that a single-word leaf does not look like strong evidence.
        return counts.reshape(-1, _WORD_SLOTS) / (np.diff(offsets)[:, None] + 4)


def _run_sums(is_run_start: np.ndarray, values: np.ndarray) -> np.ndarray:
    run_ids = np.cumsum(is_run_start) - 1
    return np.bincount(run_ids, values)[run_ids]


def _labels_by_markup(page: list[Leaf]) -> list[bool]:
    """Label leaves as main content if they are inside an <article> and outside any boilerplate."""
    article_mask = path_bits("article")
    return [
        leaf.path & (article_mask | BOILERPLATE_MASK) == article_mask for leaf in page
    ]


def _blocks(page: list[Leaf], is_content: Sequence[bool]) -> list[str]:
    runs = groupby(compress(page, is_content), attrgetter("block"))
    return [
        " ".join("".join(leaf.text for leaf in leaves).split()) for _, leaves in runs
    ]
