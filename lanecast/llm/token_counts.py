"""Exact corpus token statistics for any context limit, computed from a histogram of document lengths.

Only the histogram is shuffled. A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanecast.llm.tokenizer import token_count
from lanecast.sources.files import checkpoint_to_shared_folder

# Suffix sums are computed per block of 2^15 lengths. Texts are under 2^31 bytes, so there are at most 2^16 blocks.
_BLOCK_BITS = 15


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count the documents (`n_docs`) for each distinct token length (`n_tokens`).

    Null and empty texts have length 0, duplicate rows are counted separately, and only the `text` column is read.
    """
    lengths = docs.select(token_count(docs, vocabulary).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums (reverse cumulative sums) to a length histogram. Empty input gives an empty result.

    Each row covers the context limits L from `lowest_limit` to `n_tokens`: truncating all documents to L tokens
    leaves `total_tokens - tokens_at_least + L * docs_at_least`. `truncated_tokens` is that total for L = `n_tokens`,
    and `quantile` is the fraction of documents with at most `n_tokens` tokens.
    """
    bins = checkpoint_to_shared_folder(
        histogram.select("n_tokens", "n_docs")
    ).withColumns(
        {
            "block": F.shiftright("n_tokens", _BLOCK_BITS),
            "tokens": F.col("n_tokens") * F.col("n_docs"),
        }
    )
    block_totals = bins.groupBy("block").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("tokens").alias("tokens"),
        F.max("n_tokens").alias("longest"),
    )
    descending_window = Window.orderBy(F.desc("block"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_totals.select(
        "block",
        (F.sum("n_docs").over(descending_window) - F.col("n_docs")).alias("docs_above"),
        (F.sum("tokens").over(descending_window) - F.col("tokens")).alias(
            "tokens_above"
        ),
        F.lead("longest", default=-1).over(descending_window).alias("longest_below"),
        F.sum("n_docs").over(unbounded_window).alias("total_docs"),
        F.sum("tokens").over(unbounded_window).alias("total_tokens"),
    )
    per_block_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    docs_at_least = F.col("docs_above") + F.sum("n_docs").over(per_block_window)
    tokens_at_least = F.col("tokens_above") + F.sum("tokens").over(per_block_window)
    return bins.join(F.broadcast(block_offsets), "block").select(
        "n_tokens",
        "n_docs",
        (
            F.coalesce(F.lead("n_tokens").over(per_block_window), "longest_below") + 1
        ).alias("lowest_limit"),
        docs_at_least.alias("docs_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        (
            F.col("total_tokens") - tokens_at_least + F.col("n_tokens") * docs_at_least
        ).alias("truncated_tokens"),
        (
            (F.col("total_docs") - docs_at_least + F.col("n_docs"))
            / F.col("total_docs")
        ).alias("quantile"),
        "total_docs",
        "total_tokens",
    )


def context_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the retained tokens, dropped tokens and truncated documents for each `context_limit`."""
    if min(limits, default=0) < 0:
        raise ValueError("A context limit cannot be negative")
    limit = F.col("context_limit")
    is_longest = F.col("docs_at_least") == F.col("n_docs")
    matching_limits = F.filter(
        F.lit(sorted(set(limits))).cast("array<long>"),
        lambda x: (x >= F.col("lowest_limit"))
        & ((x <= F.col("n_tokens")) | is_longest),
    )
    lost_tokens = F.col("tokens_at_least") - F.least(limit, "n_tokens") * F.col(
        "docs_at_least"
    )
    docs_within_limit = F.when(limit >= F.col("n_tokens"), F.col("n_docs")).otherwise(0)
    return profile.withColumn("context_limit", F.explode(matching_limits)).select(
        limit,
        (F.col("total_tokens") - lost_tokens).alias("truncated_tokens"),
        lost_tokens.alias("lost_tokens"),
        (F.col("docs_at_least") - docs_within_limit).alias("cut_docs"),
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return exact quantiles: the smallest observed `n_tokens` whose cumulative document fraction reaches `share`."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("A share lies between 0 and 1")
    n_shorter = F.col("total_docs") - F.col("docs_at_least")
    # Use decimals to avoid floating-point error, which would make 7% of 100 documents slightly more than 7.
    exact_probabilities = F.lit(
        [Decimal(str(p)) for p in sorted(set(probabilities))]
    ).cast("array<decimal(16,15)>")
    matching_probabilities = F.filter(
        exact_probabilities,
        lambda p: (
            F.greatest(F.ceil(p * F.col("total_docs")), F.lit(1)) - n_shorter
        ).between(1, F.col("n_docs")),
    )
    return profile.select(
        F.explode(matching_probabilities.cast("array<double>")).alias("share"),
        "n_tokens",
    )
