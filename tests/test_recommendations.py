"""Product recommendations: taste groups are found, nothing bought is offered again, everybody gets enough."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from ledgerline.plans.recommendations import _best_per_user, product_recommendations, purchases, recommend
from tests.conftest import data_dir


def test_users_get_what_their_group_buys(spark):
    # Made-up purchases: user u and product p belong to group u % 3 and p % 3. User 300 bought nearly everything
    # of the first group, user 400 nothing.
    rng = random.Random(3)
    pairs = {(u, p) for u in range(90) for p in rng.sample(range(u % 3, 60, 3), 9)} | {(300, p) for p in range(0, 57, 3)}
    bought = spark.createDataFrame([(u, p, 1) for u, p in sorted(pairs)], "user_id long, product_id long, times long")
    users = spark.createDataFrame([(u,) for u in [*range(90), 300, 400]], "user_id long")
    found: dict[int, list[tuple[int, int]]] = {}
    for row in recommend(bought, users, k=5).collect():
        found.setdefault(row["user_id"], []).append((row["rank"], row["product_id"]))
    assert set(found) == {*range(90), 300, 400}
    assert all([rank for rank, _ in sorted(rows)] == [1, 2, 3, 4, 5] for rows in found.values())
    assert not pairs & {(u, p) for u, rows in found.items() for _, p in rows}
    in_group = [p % 3 == u % 3 for u in range(90) for _, p in found[u]]
    assert sum(in_group) >= 0.95 * len(in_group)
    assert min(found[300])[1] == 57
    sold = {p: sum(q == p for _, q in pairs) for p in range(60)}
    assert [p for _, p in sorted(found[400])] == sorted(sold, key=lambda p: (-sold[p], p))[:5]


def test_ids_beyond_an_int(spark):
    # Made-up purchases in two groups; the ids of users and products are too large for an int.
    far = 10 ** 12
    pairs = {(far + u, 5 * far + p) for u in range(20) for p in range(u % 2, 12, 2) if (u // 2 + p // 2) % 6}
    bought = spark.createDataFrame([(u, p, 1) for u, p in sorted(pairs)], "user_id long, product_id long, times long")
    found = recommend(bought, bought.select("user_id").distinct(), k=1).collect()
    assert {(r["user_id"], r["product_id"]) for r in found} == {
        (far + u, 5 * far + p) for u in range(20) for p in range(u % 2, 12, 2) if (far + u, 5 * far + p) not in pairs}


def test_best_products_are_found_across_slices(spark):
    # Made-up factors; products 0 and 1 are alike, user 0 has bought nearly everything and user 1 all.
    rng = np.random.default_rng(5)
    users, products = rng.normal(size=(30, 4)), rng.normal(size=(40, 4))
    products[1] = products[0]
    had = {u: {int(p) for p in rng.choice(40, 5, replace=False)} for u in range(30)} | {0: set(range(38)), 1: set(range(40))}

    def factors(rows):
        return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id int, features array<float>")

    bought = spark.createDataFrame([(u, p) for u in had for p in had[u]], "user_id long, product_id long").selectExpr(
        "*", "int(user_id) AS user", "int(product_id) AS product")
    model = SimpleNamespace(userFactors=factors(users), itemFactors=factors(products))
    scores = users.astype("f4").astype(float) @ products.astype("f4").astype(float).T
    best = {u: sorted(set(range(40)) - had[u], key=lambda p: (-np.float32(scores[u, p]), -p))[:6] for u in range(30)}
    for sizes in ({}, {"group": 7, "slice_size": 9}):
        found = _best_per_user(model, bought, 6, **sizes).collect()
        assert len(found) == 30 and {r["user_id"]: r["products"] for r in found} == best


def test_what_counts_as_bought(spark):
    # Made-up items: bought twice, cancelled in two spellings, without a status, a user or a product.
    rows = [(1, 7, "Complete"), (1, 7, "Returned"), (1, 8, "Cancelled"), (1, 9, "cancelled "), (2, 7, None), (None, 7, "Complete"), (2, None, "Complete")]
    items = spark.createDataFrame(rows, "user_id long, product_id long, status string")
    assert {tuple(r) for r in purchases(items).collect()} == {(1, 7, 2), (2, 7, 1)}
    users = items.select("user_id").where("user_id is not null").distinct()
    assert recommend(purchases(items.limit(0)), users).collect() == []
    assert recommend(purchases(items), users).collect() == []  # the only product was bought by both


def test_recommendations_over_the_tables(spark):
    base = data_dir("sf0.01")
    found = product_recommendations(spark, base).cache()
    items = spark.read.parquet(f"{base}/shop_order_items.parquet")
    users = items.select("user_id").union(spark.read.parquet(f"{base}/shop_orders.parquet").select("user_id")).dropna().distinct()
    per_user = found.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("product_id").alias("products"))
    assert per_user.where("n <> 10 or products <> 10").count() == 0 and per_user.count() == users.count()
    assert found.join(items.where("status <> 'Cancelled'"), ["user_id", "product_id"]).count() == 0
