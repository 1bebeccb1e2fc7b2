"""Mix sources to target weights using systematic sampling.

Each source's documents map to consecutive intervals whose lengths are their expected copy counts.
The intervals are shifted by a single random offset, and a document is sampled once for each integer
in its interval. Its copy count is therefore always the expected count rounded up or down.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from starkeep.llm.expressions import document_text, words
from starkeep.llm.rows import replicate_documents, text_hash, with_exclusive_running_sum
from starkeep.operators.keys import assign_keys
from starkeep.operators.relational import broadcast_if_small, lookup_join
from starkeep.session import checkpointed

# Expected copies are summed as fixed-point integers, so rounding does not depend on partitioning.
_FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    The mix targets `volume` times the corpus word count, and each source is capped at `max_epochs`
    times its own word count.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row of `docs` by its `plan_mix` copy count, leaving all columns unchanged."""
    plan_df = plan_mix(docs, weights, config).withColumn("rows", lit(1))
    return replicate_documents(docs, plan_df, ["doc_id", "source"])


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times to sample each document, given `weights` (`source`, `weight`).

    Returns, for each row of `docs`: `doc_id`, `source`, `text_hash`, `size` in words, its source's
    `source_size` and `target`, and `copies`. Documents are ordered by size, so a source's sampled
    word count differs from its target by less than the size of its longest document.

    A null source is treated as a regular source. Documents without words are never sampled. Rows
    with duplicate or null ids are counted separately. The result depends only on the rows and the
    seed, and an empty table produces an empty plan. Texts are read once, in full, and not shuffled.
    """
    size = F.size(words(document_text())).cast("long").alias("size")
    sizes_df = checkpointed(docs.select("doc_id", "source", text_hash(), size))
    targets_df = broadcast_if_small(compute_source_targets(sizes_df, weights, config))

    seed = lit(config.seed)
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    expected_df = lookup_join(
        sizes_df, targets_df, ["source"], "inner", nulls_match=True
    ).withColumns(
        {
            "expected": F.round(rate * _FIXED_POINT_SCALE).cast("long"),
            "draw": xxhash64(seed, "doc_id", "text_hash"),
        }
    )
    cumulative_df = with_exclusive_running_sum(
        expected_df, "before", "expected", ["size", "draw"], ["source"]
    )

    offset = pmod(xxhash64(seed, "source"), lit(_FIXED_POINT_SCALE))
    start = (col("before") + offset) % _FIXED_POINT_SCALE
    copies = floor((start + col("expected")) / _FIXED_POINT_SCALE)
    return cumulative_df.select(
        *sizes_df.columns, "source_size", "target", copies.alias("copies")
    )


def compute_source_targets(
    sizes_df: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Allocate the word budget by weight, capping each source at `max_epochs` times its size.

    Returns `source`, `source_size` and `target`. Any allocation above a source's cap is
    redistributed to the other sources by weight. A source without a positive weight gets nothing,
    and duplicate weights for a source are summed. If all sources reach their cap, the mix is
    smaller than requested.
    """
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = lookup_join(totals_df, weights, ["source"], nulls_match=True)
    sources_df = checkpointed(
        sources_df.withColumn("weight", greatest("weight", lit(0.0)))
    )

    weight = col("weight")
    size = col("source_size")
    cap = size * config.max_epochs
    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        num_capped, total_words, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38,18)")).cast("double"),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.select(
                "source", size, least(cap, weight * words_per_weight).alias("target")
            )
        remaining_words = config.volume * total_words - config.max_epochs * capped_words
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources, in code point order, nulls last."""
    sources_df = docs.select("source").distinct()
    ranked_df = assign_keys(
        sources_df, "rank", [asc_nulls_last("source")], after=-1
    ).rows
    cycle_index = (col("rank") % len(cycle)).cast("int")
    return ranked_df.select(
        "source", lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )
