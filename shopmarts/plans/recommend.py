"""Product recommendations from what customers with similar purchases bought.

Customers are grouped by the mix of categories in their purchases. Within a group, products
are ranked by the share of its customers who bought them, drawn towards the share among all
customers where the group is small. A customer with n products needs the first n + 10 places of
that ranking at most, so the work grows with the purchases and not with customers times products.

Tables with a row per customer, or several, are joined by sorting. Their files are small for their rows, so
Spark would take them for small tables and gather them in the driver to broadcast them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.ranking import global_row_number, top_k_per_group
from shopmarts.session import fresh_dir

RESULT = "customer_id long, rank int, product_id long, score double"


def _groups(bought: DataFrame, groups: int, width: int) -> DataFrame:
    """(customer_id, products, segment): similar customers have the same segment."""
    slots = (bought.groupBy("customer_id", F.pmod(F.xxhash64("category"), F.lit(width)).cast("int").alias("slot"))
             .agg(F.count("*").alias("n")))
    mix = slots.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("n"),
                                           F.sum("n").alias("products"))
    shares = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                         lambda i: F.coalesce(F.col("n")[i], F.lit(0)) / F.col("products"))
    path = fresh_dir(bought.sparkSession, "purchase-mix")
    mix.select("customer_id", "products", shares.alias("shares")).write.parquet(path)
    points = bought.sparkSession.read.parquet(path).withColumn("features", array_to_vector("shares"))
    model = KMeans(k=groups, seed=1, maxIter=10, predictionCol="segment").fit(points)
    return model.transform(points).select("customer_id", "products", "segment")


def recommend_products(lines: DataFrame, before: dt.date, count: int = 10, groups: int = 32, width: int = 32,
                       prior: float = 100.0) -> DataFrame:
    """(customer_id, rank, product_id, score): ``count`` products that the customer hasn't bought.

    Learned from completed enriched ``lines`` dated earlier than ``before``. ``groups`` similar
    groups of customers are told apart by ``width`` hashed categories. ``score`` is the estimated
    share of buyers in the customer's group; ``prior`` is the number of average customers added to
    each group. There are fewer than ``count`` rows only where no other product is left.
    """
    spark = lines.sparkSession
    path = fresh_dir(spark, "purchases")
    (lines.where((F.col("order_status") == "completed") & F.col("customer_id").isNotNull()
                 & F.col("product_id").isNotNull() & (F.col("order_date") < F.lit(before)))
     .groupBy("customer_id", "product_id").agg(F.min("category").alias("category")).write.parquet(path))
    bought = spark.read.parquet(path)
    products, customers = bought.agg(F.count_distinct("product_id"), F.count_distinct("customer_id")).first()
    if not customers:
        return spark.createDataFrame([], RESULT)
    groups_path = fresh_dir(spark, "customer-groups")
    _groups(bought, groups, width).write.parquet(groups_path)
    members = spark.read.parquet(groups_path)
    sizes = members.groupBy("segment").agg(F.count("*").alias("members"))
    buyers = (bought.join(members.hint("merge"), "customer_id").groupBy("segment", "product_id").agg(F.count("*").alias("buyers")))
    overall = buyers.groupBy("product_id").agg((F.sum("buyers") / F.lit(customers)).alias("share"))
    # Every group ranks every product, so a place in the order of all groups gives that in one.
    grid = overall.select("product_id", "share", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("segment"))
    score = ((F.coalesce("buyers", F.lit(0)) + F.lit(prior) * F.col("share")) / (F.coalesce("members", F.lit(0)) + F.lit(prior)))
    scored = (grid.join(buyers, ["segment", "product_id"], "left").join(sizes, "segment", "left")
              .select("segment", "product_id", score.alias("score")))
    ranked = global_row_number(scored, [F.col("segment"), F.col("score").desc(), F.col("product_id")], "place")
    ranked = ranked.withColumn("place", F.pmod(F.col("place") - 1, F.lit(products)) + 1)
    wanted = members.select("customer_id", "segment", F.explode(F.sequence(F.lit(1).cast("long"), F.col("products") + count)).alias("place"))
    offered = wanted.hint("merge").join(ranked, ["segment", "place"]).join(bought.hint("merge"), ["customer_id", "product_id"], "left_anti")
    return (top_k_per_group(offered, ["customer_id"], [F.col("place")], count)
            .select("customer_id", "rank", "product_id", "score"))
