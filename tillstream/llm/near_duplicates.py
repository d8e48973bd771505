"""Near-duplicate detection using SuperMinHash LSH banding, exact Jaccard verification and union-find.

Document pairs are never materialised, and no task holds more than two fixed-size blocks.

1. Link documents with identical shingle sets to the one with the lowest id, and process only that one further.
2. Cluster documents that share an LSH bucket, directly or transitively. Edges never cross clusters.
3. Hash-partition each cluster into blocks, usually just one. Each task verifies and merges a block's candidates.
4. Compare the most representative member (hub) of each group across blocks, merging huge groups in a few passes.
5. Compare candidates still in different groups and blocks in tiles (block pairs), so that no edge is missed.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import (
    ColumnBatch,
    annotate,
    split_batch,
    materialise,
    sanitised_text,
    anti_join,
)
from tillstream.llm.ragged import Ragged
from tillstream.llm.superminhash import Banding
from tillstream.llm.words import mix64, build_shingle_sets
from tillstream.operators.components import connected_components
from tillstream.operators.joins import join_null_safe, semi_join, union_all

# A document occupies one slot in a block, plus one more per this many bytes of text.
_BYTES_PER_SLOT = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their word shingles' Jaccard similarity is at least ``threshold``.

    ``miss_rate`` is the LSH false negative rate for a pair exactly at the threshold. ``block_size`` limits the number
    of documents that a task compares and does not affect the resulting groups.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_size: int = 500


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document. The full text is
    tokenised on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width yields one shingle.

    Null and empty texts have no shingles and match nothing. Rows with a null id are kept, with a null component.
    Rows that share an id are treated as one document that can match on any of its texts. Other columns are ignored.
    Empty input produces empty output.
    """
    if not 0 < config.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    docs = docs.select(F.col("doc_id").cast("long"), sanitised_text().alias("text"))
    signature_fn = partial(
        _compute_signatures,
        config.shingle_words,
        Banding.for_threshold(config.threshold, config.miss_rate),
    )
    signatures = materialise(
        annotate(
            docs, signature_fn, "n_shingles long, set_key binary, buckets array<long>"
        ).drop("text")
    )

    eligible = signatures.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    set_aggs = [F.first(name).alias(name) for name in ("n_shingles", "buckets")]
    distinct_sets = materialise(
        eligible.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), *set_aggs)
    )
    exact_matches = join_null_safe(
        eligible,
        distinct_sets.select("set_key", F.col("doc_id").alias("hub")),
        "set_key",
        "inner",
    )
    edges = _find_verified_edges(_candidates(docs, distinct_sets), config).union(
        exact_matches.select("doc_id", "hub")
    )
    components = _with_component(
        signatures.select("doc_id", "n_shingles"), edges, "component_id"
    )
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with all columns, deduplicated by non-null id."""
    components = group_near_duplicates(docs, config).where(F.col("doc_id").isNotNull())
    id_counts = components.groupBy("doc_id", "kept").agg(F.count("*").alias("rows"))
    duplicate_ids = materialise(id_counts.where(~F.col("kept") | (F.col("rows") > 1)))
    unique_docs = anti_join(docs, duplicate_ids, {"doc_id": F.col("doc_id")})
    repeated_kept_ids = duplicate_ids.where("kept")
    if repeated_kept_ids.isEmpty():
        return unique_docs
    repeated_docs = semi_join(
        docs.select("doc_id", F.struct("*").alias("row")), repeated_kept_ids, "doc_id"
    )
    return unique_docs.union(
        repeated_docs.groupBy("doc_id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _compute_signatures(width: int, banding: Banding, texts: pa.Array) -> ColumnBatch:
    shingle_sets = build_shingle_sets(texts, width)
    digests = np.column_stack(
        [
            shingle_sets.sums(),
            shingle_sets.with_values(mix64(shingle_sets.values)).sums(),
        ]
    )
    return {
        "n_shingles": shingle_sets.sizes(),
        "set_key": [digest.tobytes() for digest in digests],
        "buckets": banding.buckets(shingle_sets).to_arrow(),
    }


def _with_component(df: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with the smallest id in each document's connected component."""
    roots = connected_components(edges).select(
        F.col("node").alias("doc_id"), F.col("root").alias(name)
    )
    return join_null_safe(df, roots, "doc_id").withColumn(
        name, F.coalesce(name, "doc_id")
    )


def _filter_mixed_buckets(members: DataFrame, column: str) -> DataFrame:
    """Keep the members of buckets with multiple distinct ``column`` values, adding the minimum as ``lowest``."""
    ranges = members.groupBy("bucket").agg(
        F.min(column).alias("lowest"), F.max(column).alias("highest")
    )
    return join_null_safe(
        members,
        ranges.where(F.col("lowest") < F.col("highest")).drop("highest"),
        "bucket",
        "inner",
    )


def _candidates(docs: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return documents that share buckets: ``doc_id``, ``text``, the shared ``buckets``, ``cluster`` and ``places``."""
    members = materialise(
        _filter_mixed_buckets(
            distinct_sets.select("doc_id", F.explode("buckets").alias("bucket")),
            "doc_id",
        )
    )
    doc_buckets = members.groupBy("doc_id").agg(
        F.collect_set("bucket").alias("buckets")
    )
    doc_buckets = materialise(
        _with_component(doc_buckets, members.select("doc_id", "lowest"), "cluster")
    )
    texts = semi_join(docs, doc_buckets, "doc_id", doc_buckets.count()).distinct()
    num_slots = 1 + F.octet_length("text") / _BYTES_PER_SLOT
    return materialise(
        join_null_safe(texts, doc_buckets, "doc_id", "inner").withColumn(
            "places", num_slots.cast("long")
        )
    )


def _find_verified_edges(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` to ``hub`` edges that yield the same components as verifying every candidate pair."""

    def verify_blocks(blocks: DataFrame, component_col: str = "doc_id") -> DataFrame:
        blocks = blocks.select(
            "block", "doc_id", "text", "buckets", F.col(component_col).alias("known")
        ).groupBy("block")
        return materialise(
            blocks.applyInArrow(
                lambda block: _cluster_block(config, block), "doc_id long, hub long"
            )
        )

    blocks = _assign_blocks(candidates, ["cluster"], config.block_size)
    edges_by_pass = [verify_blocks(blocks)]
    split_clusters = hubs = blocks.where("is_split").select(*candidates.columns)
    if split_clusters.isEmpty():
        return edges_by_pass[0]
    # Each pass at least halves the number of hubs. A cluster is finished once its hubs fit in one block.
    while not hubs.isEmpty():
        hubs = materialise(
            semi_join(
                hubs, edges_by_pass[-1].select(F.col("hub").alias("doc_id")), "doc_id"
            )
        )
        blocks = _assign_blocks(hubs, ["cluster"], config.block_size)
        edges_by_pass.append(verify_blocks(blocks))
        hubs = blocks.where("is_split").select(*candidates.columns)
    components = materialise(
        _with_component(split_clusters, union_all(*edges_by_pass), "component")
    )
    tiled = join_null_safe(
        _assign_tiles(components, config.block_size), components, "doc_id", "inner"
    )
    return union_all(*edges_by_pass, verify_blocks(tiled, component_col="component"))


def _assign_blocks(df: DataFrame, group_keys: list[str], block_size: int) -> DataFrame:
    """Hash-partition each group into blocks of about ``block_size`` slots, adding ``block`` and ``is_split``."""
    block_counts = df.groupBy(*group_keys).agg(
        F.ceil(F.sum("places") / block_size).alias("pieces")
    )
    with_counts = join_null_safe(
        df, block_counts.where(F.col("pieces") > 1), group_keys
    )
    block = F.xxhash64(*group_keys, F.pmod(F.xxhash64("doc_id"), F.col("pieces")))
    return with_counts.withColumns(
        {"block": block, "is_split": F.col("pieces").isNotNull()}
    )


def _assign_tiles(components: DataFrame, block_size: int) -> DataFrame:
    """Assign each ``doc_id`` to the tiles (column ``block``) that contain its candidates from other components.

    A large component gets dedicated blocks, which need not be compared with each other. The remaining cost scales with
    the bucket size times the number of its members that are similar to the others but not connected to them.
    """
    sizes = components.groupBy("component").agg(F.sum("places").alias("size"))
    large_components = sizes.where(F.col("size") > block_size).select(
        "component", F.col("component").alias("family")
    )
    blocks = _assign_blocks(
        join_null_safe(components.drop("text"), large_components, "component"),
        ["cluster", "family"],
        block_size,
    )
    members = materialise(
        blocks.select(
            "doc_id",
            "component",
            "family",
            "block",
            F.explode("buckets").alias("bucket"),
        )
    )
    bucket_blocks = _filter_mixed_buckets(members, "component").groupBy(
        "bucket", "family", "block"
    )
    bucket_blocks = bucket_blocks.agg(F.collect_set("doc_id").alias("ids"))
    other_blocks = bucket_blocks.select(
        "bucket", F.struct("family", "block", "ids").alias("other")
    )
    same_large_component = F.coalesce(
        F.col("family") == F.col("other.family"), F.lit(False)
    )
    block_pairs = join_null_safe(bucket_blocks, other_blocks, "bucket", "inner").where(
        (F.col("block") <= F.col("other.block")) & ~same_large_component
    )
    tiles = block_pairs.groupBy(F.xxhash64("block", "other.block").alias("block"))
    tile_doc_ids = F.array_distinct(
        F.flatten(F.collect_list(F.concat("ids", "other.ids")))
    )
    return tiles.agg(tile_doc_ids.alias("ids")).select(
        "block", F.explode("ids").alias("doc_id")
    )


class _EncodedSets:
    """Sets with dictionary-encoded elements, for vectorised one-to-many comparisons."""

    def __init__(self, sets: Ragged):
        _, codes, self._uses = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self._sets = sets.with_values(codes)
        self.sizes = sets.sizes()

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``index`` with each set in ``other_indices``."""
        is_member = np.zeros(len(self._uses), bool)
        is_member[self._sets[index]] = True
        other_sets = self._sets.take(other_indices)
        return other_sets.with_values(is_member[other_sets.values]).sums()

    def most_typical_first(self) -> np.ndarray:
        """Return the set indices in descending order of mean element frequency."""
        return np.argsort(
            -self._sets.with_values(self._uses[self._sets.values]).sums()
            / np.maximum(self.sizes, 1)
        )


def _cluster_block(config: SimilarityConfig, block: pa.Table) -> pa.Table:
    """Run union-find on a block's candidates, verified by exact Jaccard. Rows with equal ``known`` start merged."""
    batch = block.sort_by("doc_id").combine_chunks().to_batches()[0]
    shingle_chunks = [
        build_shingle_sets(chunk["text"], config.shingle_words).to_arrow()
        for chunk in split_batch(batch)
    ]
    shingles = _EncodedSets(Ragged.from_arrow(pa.concat_arrays(shingle_chunks)))
    buckets = _EncodedSets(Ragged.from_arrow(batch["buckets"]))
    threshold = Fraction(config.threshold).limit_denominator(10_000)
    components = batch["known"].to_numpy().copy()
    order = shingles.most_typical_first()
    for offset, index in enumerate(order[:-1], start=1):
        candidates = order[offset:][components[order[offset:]] != components[index]]
        candidates = candidates[buckets.overlaps(index, candidates) > 0]
        intersection = shingles.overlaps(index, candidates)
        union = shingles.sizes[index] + shingles.sizes[candidates] - intersection
        matches = candidates[
            (intersection > 0)
            & (intersection * threshold.denominator >= union * threshold.numerator)
        ]
        components[np.isin(components, components[matches])] = components[index]
    ids = batch["doc_id"].to_numpy()[order]
    _, first_indices, component_indices = np.unique(
        components[order], return_index=True, return_inverse=True
    )
    hubs = ids[first_indices][component_indices]
    return pa.table({"doc_id": ids[ids != hubs], "hub": hubs[ids != hubs]})
