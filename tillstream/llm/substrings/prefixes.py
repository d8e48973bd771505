"""Partition suffixes into groups that fit in memory, using the shortest prefixes that achieve this.

Tasks look up oversized prefix groups in a bounded-size Bloom filter. A false positive splits a group further than
necessary, but identical windows still stay in the same group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.bloom import BloomFilter
from tillstream.llm.frames import materialise
from tillstream.llm.words import GOLDEN_RATIO_64, mix64
from tillstream.operators.joins import join_null_safe, broadcast_if_small, union_all


def group_by_prefix(suffixes: DataFrame, levels: int, group_size: int) -> DataFrame:
    """Add a ``group`` column with the key of each suffix's shortest prefix shared by at most ``group_size`` suffixes.

    Duplicates of a hot leaf cannot be split by prefix. They are hash-partitioned by document instead, with ``source``
    set to the minimum ``doc_id`` among them.
    """
    non_hot_df, oversized_dfs, crowded = (
        suffixes.where(~F.col("is_hot")).select("prefixes", "head"),
        [],
        BloomFilter.empty(),
    )
    for level in range(levels):
        batch_counts_df = non_hot_df.mapInArrow(
            partial(_count_groups, crowded, level), "group long, size long"
        )
        group_sizes_df = batch_counts_df.groupBy("group").agg(
            F.sum("size").alias("size")
        )
        oversized_dfs.append(
            materialise(
                group_sizes_df.where(F.col("size") > group_size).select("group")
            )
        )
        if oversized_dfs[-1].isEmpty():
            break
        crowded = BloomFilter.of(union_all(*oversized_dfs))

    def compute_group_keys(prefixes: pa.Array, heads: pa.Array) -> pa.Array:
        return pa.array(_assign_prefix_groups(crowded, prefixes, heads)[0])

    hot_sources_df = materialise(
        suffixes.where("is_hot").groupBy("head").agg(F.min("doc_id").alias("source"))
    )
    joined_df = join_null_safe(
        suffixes, broadcast_if_small(hot_sources_df, hot_sources_df.count()), "head"
    )
    prefix_group_key = F.arrow_udf(compute_group_keys, "long")("prefixes", "head")
    return joined_df.withColumn(
        "group", F.nvl2("source", F.xxhash64("doc_id"), prefix_group_key)
    )


def _assign_prefix_groups(
    crowded: BloomFilter, prefixes: pa.Array, heads: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and level of each suffix's shortest prefix not in ``crowded``, falling back to its full head."""
    candidate_prefixes = np.column_stack(
        [prefixes.flatten().to_numpy().reshape(len(heads), -1), heads.to_numpy()]
    )
    keys = mix64(
        candidate_prefixes + np.arange(candidate_prefixes.shape[1]) * GOLDEN_RATIO_64
    )
    is_oversized = crowded.holds(keys.reshape(-1)).reshape(keys.shape)
    is_oversized[:, -1] = False
    levels = is_oversized.argmin(axis=1)
    return keys[np.arange(len(keys)), levels], levels


def _count_groups(
    crowded: BloomFilter, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch sizes of groups at ``level`` or deeper. Shallower groups are already within the size limit."""
    for batch in batches:
        keys, levels = _assign_prefix_groups(crowded, *batch.columns)
        yield pa.record_batch(
            list(np.unique(keys[levels >= level], return_counts=True)),
            ["group", "size"],
        )
