"""SKU recommendations based on clusters of buyers with similar purchases.

Buyers are clustered by label propagation on the user-SKU graph and recommended their cluster's most popular SKUs.
Every step is linear in the number of purchases: there is no pairwise buyer comparison or full-catalogue scoring.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import parse_date_parameter
from tillstream.model.sales import join_lines_to_orders
from tillstream.model.shop import Shop
from tillstream.operators.joins import join_null_safe, union_all, anti_join
from tillstream.operators.scan import GroupScan, total
from tillstream.session import materialize, new_workspace
from tillstream.sources.tables import TableSpec

RECOMMENDATIONS = TableSpec(
    "recommendations", "user_id bigint, place int, sku_id bigint, score double"
)

# Smoothing prior: adding this many average buyers to each cluster shrinks small clusters towards global popularity.
_AVERAGE_BUYERS = 10

# Wholesale buyers need many candidate ranks. Spread them across tasks in blocks of this size to avoid skew.
_RANK_BLOCK = 4096


def sku_recommendations(
    spark: SparkSession,
    location: str,
    cut: str = "2024-03-04",
    places: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Train on purchases before ``cut`` and write each buyer's top-ranked unpurchased SKUs."""
    shop = Shop(spark, location)
    table = RECOMMENDATIONS.at(spark, output or new_workspace(spark, "recommendations"))
    past_orders = shop.buyer_orders().where(F.col("dt") < parse_date_parameter(cut))
    sales = join_lines_to_orders(
        shop.lines().where(F.col("sku_id").isNotNull()), past_orders
    )
    purchases = sales.groupBy("user_id", "sku_id").agg(
        F.count_distinct("order_id").alias("orders")
    )
    return table.replace(recommend(purchases, places)).read()


def recommend(purchases: DataFrame, places: int, iterations: int = 4) -> DataFrame:
    """Return each user's top ``places`` unpurchased SKUs, given the ``orders`` count per ``user_id`` and ``sku_id``.

    ``score`` estimates the share of the user's cluster that buys the SKU. The result is exact: for a user with n
    purchased SKUs, the best candidates are within the top n + ``places`` of the cluster and global rankings.
    """
    edges = materialize(_with_degrees(materialize(purchases)))
    user_labels = materialize(_propagate_taste_labels(edges, iterations))
    users = (
        edges.select("user_id", "skus_bought").distinct().join(user_labels, "user_id")
    )
    users_with_cluster_size = join_null_safe(
        users,
        user_labels.groupBy("taste").agg(F.count("*").alias("group_size")),
        "taste",
    )

    ranks = _explode_ranks(users_with_cluster_size, below=F.col("skus_bought") + places)
    cluster_and_global_ranks = ranks.withColumn(
        "taste", F.explode(F.array("taste", F.lit(None)))
    )
    candidates = join_null_safe(
        cluster_and_global_ranks,
        _rank_skus_by_taste(edges, user_labels),
        ["taste", "rank"],
        "inner",
    )
    score = F.max(F.col("votes") / (F.col("group_size") + _AVERAGE_BUYERS)).alias(
        "score"
    )
    scored_candidates = (
        anti_join(candidates, edges, ["user_id", "sku_id"])
        .groupBy("user_id", "sku_id")
        .agg(score)
    )
    score_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id")
    )
    return scored_candidates.withColumn("place", score_rank).where(
        F.col("place") <= places
    )


def _with_degrees(purchases: DataFrame) -> DataFrame:
    """Add the user degree (``skus_bought``), SKU degree (``buyers``) and SKU share of all buyers (``reach``)."""
    user_degrees = purchases.groupBy("user_id").agg(F.count("*").alias("skus_bought"))
    sku_degrees = purchases.groupBy("sku_id").agg(F.count("*").alias("buyers"))
    edges = join_null_safe(
        join_null_safe(purchases, user_degrees, "user_id"), sku_degrees, "sku_id"
    )
    return edges.withColumn("reach", F.col("buyers") / user_degrees.count())


def _propagate_taste_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each user a cluster label (``taste``), seeded with their most informative SKU: neither rare nor universal.

    Each iteration gives SKUs the majority label of their buyers, then users the majority label of their SKUs. User
    votes are normalised by degree, and SKU votes are weighted by purity to discount SKUs popular across clusters.
    """
    informativeness = F.col("orders") * F.log("buyers") * -F.log("reach")
    user_labels = edges.groupBy("user_id").agg(
        F.max_by("sku_id", F.struct(informativeness, "sku_id")).alias("taste")
    )
    for _ in range(iterations):
        sku_labels = _weighted_majority_vote(
            join_null_safe(edges, user_labels, "user_id"),
            "sku_id",
            F.col("orders") / F.col("skus_bought"),
        )
        updated_user_labels = _weighted_majority_vote(
            join_null_safe(edges, sku_labels, "sku_id"),
            "user_id",
            F.col("orders") * F.col("purity"),
        )
        user_labels = updated_user_labels.drop("purity")
    return user_labels


def _weighted_majority_vote(
    labelled_edges: DataFrame, group_key: str, weight: Column
) -> DataFrame:
    """Return each key's top ``taste`` by weight and its share. Rounding stops floating-point error breaking ties."""
    votes = labelled_edges.groupBy(group_key, "taste").agg(
        F.sum(F.ceil(weight * 1e6)).alias("votes")
    )
    return votes.groupBy(group_key).agg(
        F.max_by("taste", F.struct("votes", "taste")).alias("taste"),
        (F.max("votes") / F.sum("votes")).alias("purity"),
    )


def _rank_skus_by_taste(edges: DataFrame, user_labels: DataFrame) -> DataFrame:
    """Assign SKUs a 0-based ``rank`` per cluster by descending ``votes``. The global ranking has a null ``taste``."""
    cluster_skus = (
        join_null_safe(edges, user_labels, "user_id")
        .groupBy("taste", "sku_id", "reach")
        .agg(F.count("*").alias("fans"))
    )
    global_skus = (
        edges.select("sku_id", "reach")
        .distinct()
        .withColumns({"taste": F.lit(None), "fans": F.lit(0)})
    )
    sku_votes = union_all(cluster_skus, global_skus).withColumn(
        "votes", F.col("fans") + _AVERAGE_BUYERS * F.col("reach")
    )
    scan = GroupScan(
        materialize(sku_votes).withColumn("falling", -F.col("votes")),
        ["taste"],
        ["falling", "sku_id"],
    )
    return scan.earlier(scan.rows, rank=total(F.lit(1))).select(
        "taste", "rank", "sku_id", "votes"
    )


def _explode_ranks(users: DataFrame, below: Column) -> DataFrame:
    """Generate one row per user and ``rank``, from 0 up to but excluding ``below``."""
    blocks = users.withColumn(
        "block", F.explode(F.sequence(F.lit(0), below - 1, F.lit(_RANK_BLOCK)))
    )
    block_end = F.least(F.col("block") + _RANK_BLOCK, below) - 1
    return blocks.repartition("user_id", "block").withColumn(
        "rank", F.explode(F.sequence("block", block_end))
    )
