"""Temperature-based source mixing: weight sources by token share and sample shuffled blocks.

A source's weight is its token share raised to an exponent between 1 (proportional sampling) and
0 (uniform sampling). The weight determines its token budget. Its documents are hashed into blocks,
and each epoch reads the blocks in a new shuffled order until the budget is exhausted. Only blocks
are sorted across a source, so a source can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import as_column
from dwelltrace.llm.columns import null_safe_key, pack_columns, unpack_columns, words
from dwelltrace.llm.offsets import with_offsets
from dwelltrace.plans.scratch import stored
from dwelltrace.plans.skew import Lookup

OUTPUT_COLUMNS = (
    "n_tokens",
    "weight",
    "budget",
    "epoch",
    "block",
    "token_offset",
    "progress",
)

_BLOCK_KEY = ["source_key", "block"]
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Configuration for a data mix.

    Attributes:
        entropy: Minimum entropy of the weights, as a fraction of the uniform entropy. Weights are
            flattened just enough to reach it. At 1, only `max_epochs` limits the flattening.
        max_epochs: Maximum number of epochs over any source. Takes precedence over `entropy`.
        tokens: Total tokens in the mix. Defaults to the corpus size.
        block_tokens: Average number of tokens per block.
        seed: Seed for block assignment and shuffling.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    tokens: int | None = None
    block_tokens: int = 16_384
    seed: int = 0


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Return the sampling exponent, given `source_counts[i]` sources of `sizes[i]` tokens each.

    Both the entropy and the epochs over the smallest source decrease as the exponent increases.
    """
    corpus_tokens = float(sizes @ source_counts)
    budget = corpus_tokens if target.tokens is None else target.tokens
    if budget > target.max_epochs * corpus_tokens:
        raise ValueError(
            f"{budget:.0f} tokens need more than {target.max_epochs} passes"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def is_below_min_entropy(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < target.entropy * math.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= target.max_epochs

    return max(
        _bisect_threshold(is_below_min_entropy)[0],
        _bisect_threshold(is_within_max_epochs)[1],
    )


def count_word_tokens(text: Column | str = "text") -> Column:
    """Return a document's word count plus one end-of-document token."""
    return F.size(words(text)).cast("long") + 1


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | str | None = None
) -> DataFrame:
    """Sample documents so that each `source` meets its token budget to within half a document.

    Within a source, the number of times each document is sampled differs by at most one. Null is
    treated as a separate source. A null or empty text is one token, and a token count that is null
    or below 1 counts as 1. Documents are never truncated: the last one is included if at least half
    of it fits. Sources of equal size get equal weights, and duplicate rows count as separate
    documents. All input columns are preserved, except those named like an output column. Empty
    input returns no rows.

    Args:
        docs: Rows with `doc_id` and `source`.
        target: The mix configuration.
        tokens: Token count per document. Defaults to `count_word_tokens` of `text`.

    Returns:
        One row per sample, with its `n_tokens`, its source's `weight` and `budget`, its zero-based
        `epoch`, its `block`, and its `token_offset` within the budget. Sorting by `progress`,
        `source` and `token_offset` evenly interleaves whole blocks from all sources.
    """
    token_count = F.greatest(
        count_word_tokens() if tokens is None else as_column(tokens), F.lit(1)
    )
    rows = pack_columns(
        docs, source_key=null_safe_key("source"), n_tokens=token_count.cast("long")
    )
    rows = rows.withColumn(
        "ticket", F.xxhash64(F.lit(target.seed), "row.doc_id", "n_tokens")
    )

    with stored(rows.drop("row")) as doc_sizes:
        source_budgets = _plan_source_budgets(doc_sizes, target)

        def assign_blocks(df: DataFrame) -> DataFrame:
            with_block_count = source_budgets.select("blocks").attach(df)
            return with_block_count.withColumn("block", F.pmod("ticket", "blocks"))

        blocks = (
            assign_blocks(doc_sizes)
            .groupBy(*_BLOCK_KEY)
            .agg(F.sum("n_tokens").alias("block_size"))
        )
        sampled_blocks = _sample_blocks(source_budgets.attach(blocks), target.seed)

    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("ticket")
    running_total = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled_docs = (
        assign_blocks(rows)
        .withColumn("within", running_total - F.col("n_tokens"))
        .join(sampled_blocks, _BLOCK_KEY)
        .withColumn("token_offset", F.col("offset") + F.col("within"))
        .where(2 * F.col("token_offset") + F.col("n_tokens") <= 2 * F.col("budget"))
        .withColumn("progress", F.col("offset") / F.col("budget"))
    )
    return unpack_columns(sampled_docs, *OUTPUT_COLUMNS)


def _bisect_threshold(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Return lower and upper bounds on the point in [0, 1] where `predicate` becomes true."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return low, high


def _plan_source_budgets(doc_sizes: DataFrame, target: MixTarget) -> Lookup:
    """Compute each source's `size`, `weight`, `budget` and number of `blocks`.

    Only distinct source sizes are collected to the driver; n tokens allow fewer than sqrt(2 n).
    """
    sources = doc_sizes.groupBy("source_key").agg(F.sum("n_tokens").alias("size"))
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    distinct_sizes, counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = (
        choose_exponent(distinct_sizes, counts, target) if len(distinct_sizes) else 1.0
    )
    total_budget = float(
        distinct_sizes @ counts if target.tokens is None else target.tokens
    )
    weight = F.pow("size", exponent) / float(counts @ distinct_sizes**exponent or 1)
    budget_columns = {
        "weight": weight,
        "budget": F.round(weight * total_budget).cast("long"),
        "blocks": F.ceil(F.col("size") / target.block_tokens),
    }
    return Lookup(sources.withColumns(budget_columns), "source_key")


def _sample_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled block and epoch, with its `offset` in the source's budget."""
    last_epoch = F.ceil(F.col("budget") / F.col("size")).cast("int") - 1
    epoch_blocks = (
        blocks.where(F.col("budget") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", F.xxhash64(F.lit(seed), "epoch", *_BLOCK_KEY))
    )
    block_offsets = with_offsets(
        epoch_blocks, ["epoch", "turn", "block"], "block_size", by=["source_key"]
    )
    within_budget = block_offsets.where(F.col("offset") < F.col("budget"))
    return within_budget.select(*_BLOCK_KEY, "weight", "budget", "epoch", "offset")
