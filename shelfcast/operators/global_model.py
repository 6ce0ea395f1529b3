"""One demand model for all series, with a learned embedding for each store and each product.

A prediction is the product of the product's embedding with the row's inputs and the store's embedding, so each
product learns how it reacts to promotions, weekdays, seasons and recent sales, and how it sells in stores of each kind.
The two sides are trained in turn by least squares (alternating ridge regressions). Each regression needs only sums of
products over its rows, which Spark merges from all tasks; the small system of each store or product is then solved by
itself. So no task holds all rows of a product, however common it is.

A store or product with few rows stays near the solution that all of them share. Rows of a store or product that
training never saw use that shared solution too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import pi

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import ensure_checkpoint_dir

#: Length of a store's embedding.
STORE_SIZE = 3
#: Times that products and stores are trained in turn.
PASSES = 3
#: Rows that the shared solution counts as, in each store's and product's own regression.
PRIOR_ROWS = 20.0


@dataclass
class DemandModel:
    """Embeddings by ``product_id`` and by ``store_id``; the row with a null id has what all share."""

    products: DataFrame
    stores: DataFrame

    def save(self, folder: str) -> None:
        """Write the model into a new ``folder``."""
        self.products.write.parquet(f"{folder}/products")
        self.stores.write.parquet(f"{folder}/stores")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DemandModel:
        return cls(spark.read.parquet(f"{folder}/products"), spark.read.parquet(f"{folder}/stores"))


def _inputs() -> Column:
    """A constant, the eight features, and how promotions, weekdays and months scale recent sales."""
    recent = F.col("roll_14_mean")
    week, year = F.col("dow") * (2 * pi / 7), F.col("month") * (2 * pi / 12)
    plain = [F.lit(1.0), *(F.col(name).cast("double") for name in ("on_promotion", "is_weekend", "lag_7", "lag_14", "roll_7_mean", "roll_14_mean"))]
    scaled = [recent * by for by in (F.col("on_promotion"), F.col("is_weekend"), F.sin(week), F.cos(week), F.sin(year), F.cos(year))]
    return F.array(*plain, *scaled)


N_INPUTS = 13


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _with_embedding(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Add the embedding of each row's store or product, or what all share where it has none."""
    shared = F.lit(side.where(F.col(key).isNull()).first()["embedding"])
    joined = rows.join(side.where(F.col(key).isNotNull()), key, "left")
    return joined.withColumn("embedding", F.coalesce("embedding", shared))


def _products(rows: DataFrame, key: str) -> DataFrame:
    """Sums over rows of the products that least squares of y on the array x needs: several partial sums for each ``key``."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x, y = np.stack(batch["x"].to_list()), batch["y"].to_numpy()
            of, keys = pd.factorize(batch[key], use_na_sentinel=False)
            counts = np.bincount(of)
            parts = np.split(np.argsort(of, kind="stable"), np.cumsum(counts)[:-1])
            sums = [np.concatenate([(x[part].T @ x[part]).ravel(), y[part] @ x[part]]) for part in parts]
            yield pd.DataFrame({key: keys, "sums": sums, "n": counts})

    return rows.select(key, "x", "y").mapInPandas(add, f"{key} string, sums array<double>, n long")


def _regress(rows: DataFrame, key: str) -> DataFrame:
    """Least squares of y on the array x for each ``key``, drawn towards the solution over all rows."""
    sums = _products(rows, key).groupBy(key).agg(Summarizer.sum(array_to_vector("sums")).alias("sums"), F.sum("n").alias("n")).checkpoint()
    total, n = sums.agg(Summarizer.sum(F.col("sums")), F.sum("n")).first()
    total = total.toArray()
    size = int((len(total) + 0.25) ** 0.5)
    squares = total[: size * size].reshape(size, size)
    prior = np.diag(squares) / n * PRIOR_ROWS + 1e-9
    shared = np.linalg.solve(squares + np.diag(prior), total[size * size :])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.stack(batch["sums"].to_list())
            matrix = own[:, : size * size].reshape(-1, size, size)
            rest = own[:, size * size :] - matrix @ shared
            found = shared + np.linalg.solve(matrix + np.diag(prior), rest[:, :, None])[:, :, 0]
            yield pd.DataFrame({key: batch[key], "embedding": list(found)})

    solved = sums.where(F.col(key).isNotNull()).select(key, vector_to_array("sums").alias("sums"))
    schema = f"{key} string, embedding array<double>"
    everyone = rows.sparkSession.createDataFrame([(None, shared.tolist())], schema)
    return solved.mapInPandas(solve, schema).union(everyone).checkpoint()


def fit_demand_model(training: DataFrame) -> DemandModel:
    """Train on rows with ``store_id``, ``product_id``, the eight features and ``units``, none of them null.

    Without any rows, every prediction of the model is 0.
    """
    spark = training.sparkSession
    ensure_checkpoint_dir(spark)
    rows = training.select("store_id", "product_id", _inputs().alias("inputs"), F.col("units").cast("double").alias("units")).checkpoint()
    overall = rows.agg(F.avg("units")).first()[0]
    if overall is None:
        empty = lambda key, size: spark.createDataFrame([(None, [0.0] * size)], f"{key} string, embedding array<double>")
        return DemandModel(empty("product_id", N_INPUTS + STORE_SIZE), empty("store_id", STORE_SIZE))
    # Stores start from their size and from numbers that tell them apart.
    places = [F.pmod(F.xxhash64("store_id", F.lit(i)), F.lit(1000)) / 1000 - 0.5 for i in range(1, STORE_SIZE)]
    start = F.array(F.col("mean") / (abs(overall) + 1e-9), *places)
    stores = rows.groupBy("store_id").agg(F.avg("units").alias("mean")).where("store_id is not null").select("store_id", start.alias("embedding"))
    stores = stores.union(spark.createDataFrame([(None, [1.0] + [0.0] * (STORE_SIZE - 1))], stores.schema)).checkpoint()
    for turn in range(PASSES):
        if turn:
            known = _with_embedding(rows, products, "product_id")
            own = F.slice("embedding", 1, N_INPUTS)
            stores = _regress(
                known.select("store_id", F.slice("embedding", N_INPUTS + 1, STORE_SIZE).alias("x"), (F.col("units") - _dot(own, F.col("inputs"))).alias("y")),
                "store_id",
            )
        known = _with_embedding(rows, stores, "store_id")
        products = _regress(known.select("product_id", F.concat("inputs", "embedding").alias("x"), F.col("units").alias("y")), "product_id")
    return DemandModel(products, stores)


def predict_demand(rows: DataFrame, model: DemandModel) -> DataFrame:
    """Add ``predicted``, the expected units, to feature rows; it can fall below 0."""
    known = _with_embedding(rows, model.stores, "store_id").withColumn("_x", F.concat(_inputs(), "embedding")).drop("embedding")
    known = _with_embedding(known, model.products, "product_id")
    return known.withColumn("predicted", _dot(F.col("_x"), F.col("embedding"))).select(*rows.columns, "predicted")
