"""Menu analytics: food extraction, frequent itemsets, similarity and clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import normalize_text
from tablewright.operators.grouping import count_by
from tablewright.operators.itemsets import frequent_itemsets
from tablewright.operators.routing import explode_delimited
from tablewright.operators.similar_sets import similar_sets
from tablewright.scratch import materialize
from tablewright.sources.dataset import Dataset

FOOD_TABLE = "restaurant_food"
FOOD_SCHEMA = "id bigint, food string"


def explode_menus(restaurants: DataFrame) -> DataFrame:
    """Explode each comma-separated menu into (id, food) rows without normalizing the values."""
    return explode_delimited(restaurants.select("id", "serves"), "serves", ",", "food")


def store_foods(restaurants: DataFrame, dataset: Dataset) -> DataFrame:
    """Overwrite the ``restaurant_food`` table with the exploded menu items and return it."""
    return dataset.create().overwrite_table(
        FOOD_TABLE, explode_menus(restaurants), FOOD_SCHEMA
    )


def extract_foods_served(restaurants: DataFrame) -> DataFrame:
    """Return distinct (id, food) pairs across each restaurant's listings, with foods lowercased and trimmed."""
    menu_items = explode_menus(restaurants.where(F.isnotnull("id")))
    return (
        menu_items.where(F.trim("food") != "")
        .withColumn("food", normalize_text("food"))
        .distinct()
    )


def find_frequent_food_sets(
    restaurants: DataFrame,
    min_support: float = 0.01,
    min_restaurants: int = 3,
    max_foods: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more foods, treating each restaurant's menu as a basket."""
    foods_served = materialize(extract_foods_served(restaurants))
    itemsets = frequent_itemsets(
        foods_served,
        "id",
        "food",
        min_share=min_support,
        min_baskets=min_restaurants,
        max_size=max_foods,
    )
    return itemsets.where(F.size("items") > 1).select(
        F.array_join("items", ",").alias("foods"),
        F.size("items").alias("food_count"),
        F.col("baskets").alias("restaurants"),
    )


def find_similar_menus(
    restaurants: DataFrame, min_similarity: float = 0.8, min_foods: int = 5
) -> DataFrame:
    """Find all restaurant pairs whose menus have a Jaccard similarity of at least ``min_similarity``."""
    foods_served = materialize(extract_foods_served(restaurants))
    return similar_sets(foods_served, "id", "food", min_similarity, min_foods).toDF(
        "id_a", "id_b", "similarity"
    )


def cluster_menus(
    restaurants: DataFrame,
    num_clusters: int = 8,
    seed: int = 0,
    num_hash_buckets: int = 1 << 18,
    num_features: int = 1 << 13,
) -> DataFrame:
    """Cluster menus with k-means and return each restaurant's ``foods`` count and ``cluster_id``.

    Identical menus, such as those of a chain, are deduplicated and weighted by frequency for fitting. Foods are hashed
    into ``num_hash_buckets`` buckets and then into ``num_features`` features, which bounds menu and centroid sizes.
    Foods whose hashes collide count as one food when computing distances.
    """
    food_hashes = F.sort_array(
        F.collect_set(F.pmod(F.hash("food"), F.lit(num_hash_buckets)))
    )
    menus = materialize(
        extract_foods_served(restaurants)
        .groupBy("id")
        .agg(F.count("*").alias("foods"), food_hashes.alias("menu"))
    )
    distinct_menus = materialize(count_by(menus, ["menu"], "restaurants"))
    num_clusters = min(num_clusters, distinct_menus.count())
    if num_clusters < 2:
        return menus.select("id", "foods", F.lit(0).alias("cluster_id"))
    vectorize = HashingTF(
        inputCol="menu", outputCol="features", numFeatures=num_features, binary=True
    ).transform
    # Use cosine distance: with Euclidean distance, a centroid initialized on an outlier stays a singleton cluster.
    k_means = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        tol=0.01,
        seed=seed,
        weightCol="restaurants",
    )
    predictions = k_means.fit(vectorize(distinct_menus)).transform(vectorize(menus))
    return predictions.select("id", "foods", F.col("prediction").alias("cluster_id"))
