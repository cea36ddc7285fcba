"""Models over the retail tables, trained and applied with Spark ML or closed-form
aggregates: customer clustering, item return propensity and a category revenue forecast."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_number, month_text
from ledgerline.functions.numbers import MONEY
from ledgerline.operators.dedupe import drop_copies
from ledgerline.plans.shop_reports import monthly_category_kpis
from ledgerline.plans.store_rfm import AS_OF, rfm_metrics
from ledgerline.sources.tables import read_table


# ---------------------------------------------------------------- RFM clustering

def kmeans_segments(metrics: DataFrame, k: int = 4, seed: int = 7, key: str = "customer_id") -> DataFrame:
    """Clusters customers by standardised recency, frequency and spend with k-means.

    Returns ``key, r, f, m, cluster`` (0..k-1), ``distance`` (Euclidean distance to the
    cluster centre in standardised units) and the cluster's size and mean recency, frequency
    and spend, so clusters read like segments. Customers without a spend total use 0.
    """
    feats = metrics.select(
        key, "r", "f", "m",
        F.col("r").cast("double").alias("_r"), F.col("f").cast("double").alias("_f"),
        F.coalesce(F.col("m").cast("double"), F.lit(0.0)).alias("_m"),
    )
    assembler = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    # Every step of the fit reads the metrics, so they are kept while it runs.
    feats.persist()
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    feats.unpersist()
    centres = model.stages[-1].clusterCenters()
    centre = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    scored = model.transform(feats).withColumn("_xa", vector_to_array("_x"))
    chosen = F.element_at(centre, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(
        F.zip_with(F.col("_xa"), chosen, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
    ))
    members = scored.select(key, "r", "f", "m", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))
    profile = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.avg("r").alias("cluster_avg_r"),
        F.avg("f").alias("cluster_avg_f"), F.avg(F.col("m").cast("double")).alias("cluster_avg_m"),
    )
    # One row per cluster: k rows.
    return members.join(F.broadcast(profile), "cluster").select(
        key, "r", "f", "m", "cluster", "distance", "cluster_size", "cluster_avg_r", "cluster_avg_f", "cluster_avg_m"
    )


def rfm_kmeans_segments(spark: SparkSession, base: str, k: int = 4, as_of: str = AS_OF, seed: int = 7) -> DataFrame:
    """Store customers clustered into ``k`` groups by scaled recency, frequency and spend."""
    return kmeans_segments(rfm_metrics(spark, base, as_of), k, seed)


# ---------------------------------------------------------------- return propensity

CATEGORICAL = ["category", "department", "gender", "traffic_source"]
NUMERIC = ["sale_price", "cost", "retail_price", "discount", "num_of_item", "age"]


def item_features(items: DataFrame, products: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """One row per item with its features and ``returned_at``. Inputs must hold one row per key."""
    dims = products.select(F.col("id").alias("product_id"), "category", "department", "cost", "retail_price")
    facts = orders.select("order_id", "num_of_item")
    people = users.select(F.col("id").alias("user_id"), "age", F.col("gender"), "traffic_source")
    joined = items.join(dims, "product_id", "left").join(facts, "order_id", "left").join(people, "user_id", "left")
    return joined.select(
        "id", "order_id", "product_id", "created_at", "returned_at",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.col("sale_price").cast("double").alias("sale_price"),
        F.col("cost").cast("double").alias("cost"),
        F.col("retail_price").cast("double").alias("retail_price"),
        F.try_divide(F.col("sale_price"), F.col("retail_price")).cast("double").alias("discount"),
        F.col("num_of_item").cast("double").alias("num_of_item"),
        F.col("age").cast("double").alias("age"),
    ).fillna(0.0, subset=NUMERIC)


def return_model() -> Pipeline:
    """Logistic regression on one-hot categories and standardised numbers."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    numbers = VectorAssembler(inputCols=NUMERIC, outputCol="_num")
    scaler = StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["_num_s"] + [f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="returned", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, numbers, scaler, features, lr])


def known_returns(features: DataFrame, cutoff: str) -> DataFrame:
    """Items created before ``cutoff`` with the label ``returned``: 1.0 if they had come back by then.

    A later return, or one without a time, was not known at the cutoff and counts as none.
    """
    ts = F.lit(cutoff).cast("date").cast("timestamp_ntz")
    returned = F.coalesce(F.col("returned_at") < ts, F.lit(False))
    return features.where(F.col("created_at") < ts).withColumn("returned", returned.cast("double"))


def score_returns(features: DataFrame, cutoff: str) -> DataFrame:
    """Trains on what was known at ``cutoff`` and scores the items created from then on."""
    ts = F.lit(cutoff).cast("date").cast("timestamp_ntz")
    past = known_returns(features, cutoff).persist()
    model = return_model().fit(past)
    past.unpersist()
    scored = model.transform(features.where(F.col("created_at") >= ts))
    return scored.select(
        "id", "order_id", "product_id", "created_at",
        vector_to_array("probability")[1].alias("return_probability"),
    )


def item_return_propensity(spark: SparkSession, base: str, cutoff: str | None = None,
                           recent_days: int = 90) -> DataFrame:
    """Chance of return of every item created on or after ``cutoff``, from a classifier trained
    on the items created before it and the returns known by then.

    Without a ``cutoff`` the recent items are those of the last ``recent_days`` days before the
    latest item (one aggregate finds that day), so the split follows the data.
    """
    raw_items = read_table(spark, base, "shop_order_items")
    items = drop_copies(raw_items, "id")
    if cutoff is None:
        # Copies do not change the latest time, so the raw scan answers it without a shuffle.
        latest = raw_items.agg(F.max("created_at")).first()[0]
        cutoff = (latest - timedelta(days=recent_days)).date().isoformat()
    orders = drop_copies(read_table(spark, base, "shop_orders"), "order_id")
    feats = item_features(items, read_table(spark, base, "shop_products"), orders, read_table(spark, base, "shop_users"))
    return score_returns(feats, cutoff)


# ---------------------------------------------------------------- revenue forecast

def linear_trend_forecast(kpis: DataFrame, horizon: int = 3, value: str = "tpv", group: str = "product_category") -> DataFrame:
    """Least-squares line of ``value`` against the calendar month per group, extended
    ``horizon`` months past the last month that any group has.

    The fit is closed form from per-group sums (n, sum x, sum y, sum xx, sum xy), so it is one
    aggregate over the KPI table. A group with a single month forecasts that month's value.
    """
    x = month_number(F.to_date(F.concat(F.col("month"), F.lit("-01")))).cast("double")
    y = F.col(value).cast("double")
    pts = kpis.select(group, x.alias("x"), y.alias("y")).where(F.col("y").isNotNull())
    sums = pts.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("x").alias("last_x"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.coalesce(F.try_divide(F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"), denom), F.lit(0.0))
    fitted = sums.select(group, "n", "last_x", slope.alias("slope"), "sx", "sy").withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")
    )
    # One row per group is left here, so one task can compare them all.
    fitted = fitted.withColumn("last_x", F.max("last_x").over(Window.partitionBy(F.lit(0))))
    ahead = fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target_x = F.col("last_x") + F.col("horizon")
    target_month = F.make_date(F.floor(target_x / 12).cast("int"), (target_x % 12 + 1).cast("int"), F.lit(1))
    return ahead.select(
        group,
        month_text(target_month).alias("month"),
        F.col("horizon").cast("int").alias("horizon"),
        F.round(F.col("intercept") + F.col("slope") * target_x, 2).cast(MONEY).alias(f"forecast_{value}"),
        F.col("slope").alias("monthly_trend"),
        F.col("n").alias("months_fitted"),
    )


def monthly_category_revenue_forecast(spark: SparkSession, base: str, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months' revenue per product category from a linear trend of the
    monthly category KPIs."""
    return linear_trend_forecast(monthly_category_kpis(spark, base), horizon)
