"""Mix sources according to target weights, using only built-in DataFrame functions.

Each source gets a word budget. The source is repeated for as many full epochs as fit, and the
remainder is filled from its documents in pseudo-random hash order, down to the exact word.
Ordering uses a range sort and the running word count is a distributed prefix sum, so a source of
any size is spread across all tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lapsewatch.llm.frames import checkpoint_and_release
from lapsewatch.llm.texts import WORD_PATTERN, unpack_edited
from lapsewatch.operators.ordering import with_running_totals

# Maps the source column to a weight column, on a DataFrame with one row per source.
type Weights = Callable[[Column], Column]

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name. Sources with weight 0 are excluded from the mix."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative")
    return lambda source: coalesce(
        *[when(source.eqNullSafe(name), weight) for name, weight in weights.items()],
        lit(default_weight),
    )


def cycling_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to sources sorted by code point, with nulls last."""

    def get_weight(source: Column) -> Column:
        position = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(array(*map(lit, weights)), position % len(weights))

    return get_weight


@dataclass(frozen=True)
class Mixture:
    """Settings for a mix of ``share`` times the corpus word count, up to ``max_epochs`` per source."""

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 42


def plan_mix(docs_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the number of words sampled from each input row, summed over all epochs.

    The columns are ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (the
    source's weighted word budget, after redistributing the shortfall of capped sources) and
    ``taken`` (words sampled). For each source, ``taken`` sums to the rounded target.

    Null is treated as a separate source, and null or blank text has size 0. Ids may be null.
    Duplicate rows are counted separately. Other columns are ignored.
    """
    return _allocate_word_budget(docs_df, mixture).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def mix_sources(docs_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the documents sampled by :func:`plan_mix`, with their original columns.

    A document appears once per epoch under the same id; documents with no words are dropped. The
    document that exhausts a source's budget is truncated after the last sampled word, and its
    ``n_chars`` is recomputed.
    """
    size, taken = col("size"), col("taken")
    copies_df = (
        _allocate_word_budget(docs_df, mixture, struct("*").alias("row"))
        .filter(taken > 0)
        .select(
            "row", "size", explode(sequence(taken, lit(1), -size)).alias("words_left")
        )
    )
    text = col("row.text")
    words_left = col("words_left")
    truncated_text = array_join(
        F.slice(split(text, _WORD_END_PATTERN), 1, words_left.cast("int")), ""
    )
    row = col("row").withField(
        "text", when(words_left < size, truncated_text).otherwise(text)
    )
    return unpack_edited(copies_df, row)


def compute_source_targets(source_sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` to a DataFrame of ``source`` and ``source_size`` with one row per source.

    Uses water-filling: sources reach their cap in ascending order of cap / weight. Capping any
    prefix of that order gives a candidate level (words per unit weight) for the remaining
    sources, and the correct level is the maximum candidate.
    """
    weight = col("weight")
    cap = mixture.max_epochs * col("source_size")
    global_window = Window.partitionBy()
    cap_ratio_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    capped_words = (
        F.sum(cap).over(cap_ratio_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    uncapped_weight = F.sum(weight).over(
        cap_ratio_window.rowsBetween(0, Window.unboundedFollowing)
    )
    total_budget = F.sum("source_size").over(global_window) * float(mixture.share)
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        source_sizes_df.withColumn(
            "weight", mixture.weights(col("source")).cast("double")
        )
        .withColumn("level", try_divide(total_budget - capped_words, uncapped_weight))
        .select("source", "source_size", least(cap, level * weight).alias("target"))
    )


def _allocate_word_budget(
    docs_df: DataFrame, mixture: Mixture, *passthrough_cols: Column
) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    hash_key = xxhash64(lit(mixture.seed), "doc_id", "text")
    # The serial is only a tiebreaker for duplicate rows; the checkpoint keeps it stable.
    sort_key = struct(
        hash_key.alias("key"), monotonically_increasing_id().alias("serial")
    )
    doc_sizes_df = checkpoint_and_release(
        docs_df.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            sort_key.alias("order"),
            *passthrough_cols,
        )
    )

    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = compute_source_targets(source_sizes_df, mixture).withColumnRenamed(
        "source", "name"
    )
    projected_df = doc_sizes_df.select("doc_id", "source", "size", "order")
    sort_key = col("order")
    running_totals_df = with_running_totals(
        projected_df, ["source"], sort_key, ["size"], by_hash=sort_key["key"]
    )

    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    full_epochs = call_function("div", budget, epoch_size)
    remainder = budget % epoch_size
    remaining_budget = remainder - (col("running_size") - col("size"))
    taken = full_epochs * col("size") + least(
        "size", greatest(remaining_budget, lit(0))
    )
    allocated_df = running_totals_df.join(
        targets_df, col("source").eqNullSafe(col("name"))
    )
    allocated_df = allocated_df.withColumn("taken", taken)
    return (
        allocated_df.join(doc_sizes_df.drop("doc_id", "source", "size"), "order")
        if passthrough_cols
        else allocated_df
    )
