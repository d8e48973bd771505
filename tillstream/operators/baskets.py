"""Exact co-occurrence metrics that avoid enumerating all item pairs in a large basket.

Input must be distinct rows of ``basket`` and ``item``, both bigint. Either can be heavily skewed: one basket may
contain the whole catalogue, and one item may appear in a third of all baskets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import zero_if_null
from tillstream.operators.joins import join_null_safe, union_all
from tillstream.session import checkpoint, materialize

# Target number of items per salt bucket when joining within a basket.
_SLICE_ITEMS = 256

_ITERATIONS_PER_CHECKPOINT = 5


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets, with the count as ``together``.

    Uses prefix filtering from set-similarity joins. Each item's ``min_support - 1`` largest baskets form its suffix,
    and the rest form its prefix. The smallest of ``min_support`` shared baskets is in both items' prefixes, so joining
    the prefixes finds every frequent pair and prunes infrequent items entirely. The suffixes are then probed only for
    these candidate pairs.
    """
    sized_items = _with_basket_size(basket_items)
    largest_baskets = _get_largest_baskets(sized_items, min_support - 1)
    suffixes = materialize(
        largest_baskets.groupBy("item").agg(F.collect_list("rank").alias("aside"))
    )
    in_prefix = F.coalesce(F.col("rank") < F.array_min("aside"), F.lit(True))
    prefixes = materialize(
        join_null_safe(sized_items, suffixes, "item")
        .where(in_prefix)
        .select("basket", "size", "item")
    )

    pairs = _join_within_baskets(
        prefixes, prefixes.withColumnRenamed("item", "item_b")
    ).withColumnRenamed("item", "item_a")
    candidates = (
        pairs.where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("together"))
    )
    return _add_suffix_basket_counts(candidates, suffixes, basket_items).where(
        F.col("together") >= min_support
    )


def count_neighbours(basket_items: DataFrame) -> DataFrame:
    """For each ``item``, count the distinct other items that share a basket with it, as ``neighbours``.

    The count for an item's largest basket comes directly from the basket size. Its other baskets are combined as
    bitmaps with 64 items per word, excluding the bits already set in the largest basket.
    """
    sized_items = materialize(_with_basket_size(basket_items))
    word_index = F.shiftright("item", 6).alias("word")
    bit_mask = F.expr("shiftleft(1L, cast(item & 63 as int))")
    bitmaps = sized_items.groupBy("basket", word_index).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    largest = _get_largest_baskets(sized_items, 1).withColumnRenamed(
        "basket", "largest"
    )
    largest_counts = largest.select("item", (F.col("size") - 1).alias("neighbours"))

    other_baskets = join_null_safe(
        sized_items, largest.select("item", "largest"), "item", "inner"
    ).where("basket != largest")
    other_bitmaps = _join_within_baskets(other_baskets, bitmaps)
    merged = other_bitmaps.groupBy("item", "largest", "word").agg(
        F.bit_or("bits").alias("bits")
    )
    largest_bitmaps = bitmaps.withColumnsRenamed({"basket": "largest", "bits": "known"})
    new_bit_count = F.bit_count(
        F.col("bits").bitwiseAND(F.bitwise_not(zero_if_null("known")))
    )
    other_counts = join_null_safe(merged, largest_bitmaps, ["largest", "word"]).select(
        "item", new_bit_count.alias("neighbours")
    )
    return (
        union_all(largest_counts, other_counts)
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def compute_page_rank(
    basket_items: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` that has a neighbour, weighting edges by shared basket count.

    Edges are never materialized. Each basket sums ``score / weight`` over its items, and each item receives its
    baskets' totals minus its own contributions, so an iteration is linear in the total size of all baskets.
    """
    flows = materialize(_compute_flow_weights(basket_items))
    items = flows.where("private").select("item")
    item_count = max(items.count(), 1)
    contribution_sum = F.sum(F.col("score") / F.col("weight")).alias("pot")
    new_score = (1 - damping) / item_count + damping * F.sum(
        F.col("pot") * F.col("takes")
    )

    scores = items.withColumn("score", F.lit(1 / item_count))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        basket_totals = (
            join_null_safe(flows, scores, "item")
            .groupBy("basket", "private")
            .agg(contribution_sum)
        )
        scores = (
            join_null_safe(flows, basket_totals, ["basket", "private"])
            .groupBy("item")
            .agg(new_score.alias("score"))
        )
    return scores


def _compute_flow_weights(basket_items: DataFrame) -> DataFrame:
    """Return each item's shared baskets, with its total edge ``weight`` and ``takes``, the basket total's coefficient.

    Real baskets have a coefficient of 1. Each item also gets a synthetic ``private`` basket that cancels its own
    contribution by subtracting it once per real basket.
    """
    shared_baskets = _with_basket_size(basket_items).where(F.col("size") > 1)
    item_weights = shared_baskets.groupBy("item").agg(
        F.sum(F.col("size") - 1).alias("weight"), F.count("*").alias("baskets")
    )
    flows = join_null_safe(shared_baskets, item_weights, "item").withColumns(
        {"private": F.lit(False), "takes": F.lit(1)}
    )
    corrections = item_weights.withColumns(
        {"basket": F.col("item"), "private": F.lit(True), "takes": -F.col("baskets")}
    )
    return union_all(
        *[
            df.select("item", "basket", "private", "weight", "takes")
            for df in (flows, corrections)
        ]
    )


def _add_suffix_basket_counts(
    candidates: DataFrame, suffixes: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Add co-occurrences in suffix baskets to each candidate pair's count.

    Every shared basket not yet counted is in whichever of the two suffixes starts at the lower rank,
    so only that suffix needs to be probed for the other item.
    """
    pairs = candidates
    for side in "ab":
        pairs = join_null_safe(
            pairs, suffixes.toDF(f"item_{side}", f"aside_{side}"), f"item_{side}"
        )
    use_suffix_a = F.array_min("aside_a") <= F.array_min("aside_b")
    other_item = F.when(use_suffix_a, F.col("item_b")).otherwise(F.col("item_a"))
    suffix_baskets = F.when(use_suffix_a, F.col("aside_a.basket")).otherwise(
        F.col("aside_b.basket")
    )
    probes = pairs.select(
        *candidates.columns,
        other_item.alias("item"),
        F.explode_outer(suffix_baskets).alias("basket"),
    )
    joined = join_null_safe(
        probes, basket_items.withColumn("holds", F.lit(True)), ["basket", "item"]
    )
    return joined.groupBy("item_a", "item_b").agg(
        (F.max("together") + F.count("holds")).alias("together")
    )


def _with_basket_size(basket_items: DataFrame) -> DataFrame:
    """Add each basket's ``size`` and ``rank``, a sort key that orders baskets from smallest to largest."""
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    return join_null_safe(basket_items, sizes, "basket", "inner").withColumn(
        "rank", F.struct("size", "basket")
    )


def _get_largest_baskets(sized_items: DataFrame, limit: int) -> DataFrame:
    """Return each item's ``limit`` largest baskets. Spark applies the limit in every task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), F.desc("basket"))
    )
    return (
        sized_items.withColumn("place", row_number)
        .where(F.col("place") <= limit)
        .drop("place")
    )


def _join_within_baskets(items: DataFrame, other: DataFrame) -> DataFrame:
    """Join ``items`` to ``other`` on basket, salting the join key to spread large baskets across tasks."""
    num_salts = F.ceil(F.col("size") / _SLICE_ITEMS)
    salted_items = items.withColumn("slice", F.pmod(F.xxhash64("item"), num_salts))
    salted_keys = salted_items.select("basket", "slice").distinct()
    replicated = join_null_safe(other.drop("size"), salted_keys, "basket", "inner")
    return salted_items.join(replicated, ["basket", "slice"])
