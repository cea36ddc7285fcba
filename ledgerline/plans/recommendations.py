"""Products for the shop's users to buy next, learned from what all of them have bought."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dedupe import drop_copies
from ledgerline.operators.ranking import with_global_position
from ledgerline.session import require_checkpoint_dir
from ledgerline.sources.tables import read_table


def purchases(items: DataFrame) -> DataFrame:
    """How often each user bought each product. Cancelled items and those without a user or product don't count."""
    kept = items.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                       & (F.coalesce(F.lower(F.trim("status")), F.lit("")) != "cancelled"))
    return kept.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("times"))


def _with_ints(bought: DataFrame) -> DataFrame:
    """``bought`` with ``user`` and ``product``: its ids as ints, as the model needs them.

    Ids in the range of an int stand for themselves; where some are not, they are numbered in order.
    """
    names = {"user_id": "user", "product_id": "product"}
    ends = bought.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.min, F.max))).first()
    for column, name in names.items():
        if ends[f"min_{column}"] >= -2 ** 31 and ends[f"max_{column}"] < 2 ** 31:
            bought = bought.withColumn(name, F.col(column).cast("int"))
        else:
            numbers = with_global_position(bought.select(column).distinct(), [F.col(column)], name=name)
            bought = bought.join(numbers.withColumn(name, F.col(name).cast("int")), column)
    return bought


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of numbers, one row each."""
    return np.vstack([part.flatten().to_numpy().reshape(len(part), -1) for part in column.chunks if len(part)]).astype(np.float64)


def _best_of(users: pa.Table, products: pa.Table, k: int) -> pa.Table:
    """For each of ``users`` the ``k`` of ``products`` with the highest scores, without those in the user's ``had``."""
    found = []
    if users.num_rows and products.num_rows:
        products = products.sort_by("product_id")
        ids, goods = products["product_id"].to_numpy(), _matrix(products["features"])
        longest, across = np.linalg.norm(goods, axis=1).max(), np.ascontiguousarray(goods.T, dtype=np.float32)
        parts = len(ids) // 64
        for some in users.to_batches(max_chunksize=max(1, 1_000_000 // len(ids))):
            tastes, had = _matrix(pa.chunked_array([some["features"]])), some["had"]
            rough = tastes.astype(np.float32) @ across
            rough[np.repeat(np.arange(len(had)), had.value_lengths()), np.searchsorted(ids, had.flatten())] = -np.inf
            # The k-th highest of the maxima of separate parts is no higher than the k-th highest score.
            most = rough[:, :64 * parts].reshape(len(had), 64, parts).max(axis=1) if parts > k else rough
            least = np.partition(most, -k, axis=1)[:, -k] if most.shape[1] > k else np.full(len(had), -np.inf)
            least = np.maximum(least - 1e-5 * longest * np.linalg.norm(tastes, axis=1), np.finfo(np.float32).min)
            user, at = np.divmod(np.flatnonzero(rough >= least.astype(np.float32)[:, None]), len(ids))
            # Exact sums, then single precision: products that were bought alike tie.
            scores = np.einsum("ij,ij->i", tastes[user], goods[at]).astype(np.float32)
            order = np.lexsort((-at, -scores, user))
            order = order[np.arange(len(user)) - np.searchsorted(user, user) < k]
            best = pa.StructArray.from_arrays([pa.array(scores[order]), pa.array(ids[at[order]])], ["score", "product_id"])
            ends = pa.array(np.searchsorted(user[order], np.arange(len(had) + 1)).astype(np.int32))
            found.append(pa.table({"user_id": some["user_id"], "best": pa.ListArray.from_arrays(ends, best)}))
    return pa.concat_tables(found) if found else pa.table({
        "user_id": pa.array([], pa.int64()),
        "best": pa.array([], pa.list_(pa.struct([("score", pa.float32()), ("product_id", pa.int64())])))})


def _best_per_user(model: ALSModel, bought: DataFrame, k: int, group: int = 65536, slice_size: int = 65536) -> DataFrame:
    """The model's ``k`` best products for each user among those not in ``bought``: ``user_id`` and ``products``.

    Groups of up to about ``group`` users meet slices of about ``slice_size`` products. What a user has is left out
    before the best are chosen, so each slice passes on ``k`` products per user, however many the user bought.
    """
    slices = -(-model.itemFactors.count() // slice_size)
    partitions = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(-(-model.userFactors.count() // group), partitions // slices)

    def slice_of(product: Column) -> Column:
        return F.pmod(F.hash(product), F.lit(slices))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    users = (bought.groupBy("user_id").agg(F.first("user").alias("id"), F.collect_list("product_id").alias("had"))
             .join(model.userFactors, "id").withColumn("slice", every(slices))
             .select(F.pmod(F.hash("user_id"), F.lit(groups)).alias("group"), "slice", "user_id", "features",
                     F.filter("had", lambda p: slice_of(p) == F.col("slice")).alias("had")))
    products = (bought.select(F.col("product").alias("id"), "product_id").distinct().join(model.itemFactors, "id")
                .select(every(groups).alias("group"), slice_of(F.col("product_id")).alias("slice"), "product_id", "features"))
    best = users.groupBy("group", "slice").cogroup(products.groupBy("group", "slice")).applyInArrow(
        lambda some, goods: _best_of(some, goods, k), "user_id long, best array<struct<score: float, product_id: long>>")
    merged = best.groupBy("user_id").agg(F.sort_array(F.flatten(F.collect_list("best")), asc=False).alias("best"))
    return merged.select("user_id", F.slice("best.product_id", 1, k).alias("products"))


def recommend(bought: DataFrame, users: DataFrame, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """``k`` products for each of ``users`` (``user_id``) that they have not bought, best first.

    ``bought`` has ``user_id``, ``product_id`` and ``times``, one row per pair.
    Users and products are described by ``rank`` numbers each, fitted to who bought what by
    alternating least squares. Users who bought nothing get the products most users bought.
    Returns ``user_id``, ``rank`` (from 1) and ``product_id``; fewer rows for a user where
    fewer products were sold that they lack, none where nothing was sold at all.
    """
    require_checkpoint_dir(bought.sparkSession)
    bought = bought.checkpoint()
    if bought.isEmpty():
        return users.sparkSession.createDataFrame([], "user_id long, rank int, product_id long")
    blocks = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bought = _with_ints(bought)
    # A checkpoint lets go of the shuffle files of the steps before it.
    model = ALS(userCol="user", itemCol="product", ratingCol="times", implicitPrefs=True, numUserBlocks=blocks,
                rank=rank, regParam=0.1, alpha=10.0, seed=seed, checkpointInterval=2).fit(bought)
    popular = (bought.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(k)
               .agg(F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("n"), "product_id"))).alias("top"))
               .select(F.col("top.product_id")).scalar())
    chosen = users.join(_best_per_user(model, bought, k), "user_id", "left").select(
        "user_id", F.posexplode(F.coalesce("products", popular)).alias("at", "product_id"))
    return chosen.select("user_id", (F.col("at") + 1).alias("rank"), "product_id")


def product_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """``k`` products to offer each user with an order or item, with what the catalogue says of them."""
    items = drop_copies(read_table(spark, base, "shop_order_items").select("id", "user_id", "product_id", "status"), "id")
    products = read_table(spark, base, "shop_products").select(F.col("id").alias("product_id"), "name", "category", "brand", "retail_price")
    # Only products still in the catalogue can be offered.
    bought = purchases(items).join(products.select("product_id"), "product_id", "left_semi")
    users = read_table(spark, base, "shop_orders").select("user_id").unionByName(items.select("user_id"))
    users = users.where(F.col("user_id").isNotNull()).distinct()
    return recommend(bought, users, k).join(products, "product_id").select(
        "user_id", "rank", "product_id", "name", "category", "brand", "retail_price")
