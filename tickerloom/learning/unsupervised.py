"""Unsupervised learning: k-means clustering, truncated SVD and topic modelling."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    nullifzero,
    posexplode,
    struct,
    transform,
)

from tickerloom.execution import materialize
from tickerloom.functions.text import words
from tickerloom.learning.supervised import build_bucket_vectorizer, term_bucket

_SEED = 7
_BLOCK_COLUMNS = 64
_TERMS_PER_TOPIC = 8


def with_clusters(
    df: DataFrame, columns: Sequence[str], num_clusters: int
) -> DataFrame:
    """Run k-means and add `cluster`, `cluster_size` and the `distance` to the centroid.

    Columns are standardised first so that their scales do not affect the result.
    """
    # Rounding error can give a constant column a tiny nonzero stddev, so compare min and max.
    moments = (
        f"array(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 0))" for c in columns
    )
    row_count, *stats = df.selectExpr("count(*)", *moments).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, stats, strict=True)
    ]
    points = df.withColumn("point", array(*z_scores))
    points = points.withColumn("features", array_to_vector("point"))
    if row_count:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=num_clusters, seed=_SEED, maxIter=100, tol=0.01, solver="row")
        points = kmeans.setPredictionCol("cluster").fit(points).transform(points)
    else:
        points = points.withColumn("cluster", lit(0))

    dims = range(len(columns))
    centroids = points.groupBy("cluster").agg(
        count("*").alias("cluster_size"),
        *(expr(f"avg(point[{i}]) AS mean_{i}") for i in dims),
    )
    squared_distance = " + ".join(f"pow(point[{i}] - mean_{i}, 2)" for i in dims)
    # Safe to broadcast: there is only one row per cluster.
    return points.join(broadcast(centroids), "cluster").selectExpr(
        *df.columns, "cluster", "cluster_size", f"sqrt({squared_distance}) AS distance"
    )


def compute_truncated_svd(
    df: DataFrame, num_cols: int, k: int, tolerance: float = 1e-9
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` squared singular values and right singular vectors of a tall matrix X.

    `df` has a single column holding arrays of `num_cols` doubles. Each block Lanczos iteration
    multiplies a block of vectors by X'X and extends the basis with the products, until the Ritz
    vectors converge to within `tolerance`. The Gram matrix X'X is never materialized.
    """
    df = materialize(df)
    basis, products = np.zeros((2, num_cols, 0))
    block = np.random.default_rng(_SEED).normal(size=(num_cols, max(k, _BLOCK_COLUMNS)))
    while True:
        new_vectors = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        block = _gram_product(df, new_vectors)
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, block])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        eigvals = eigvals[::-1][:k].clip(0)
        eigvecs = eigvecs[:, ::-1][:, :k]
        residuals = np.linalg.norm(
            products @ eigvecs - basis @ eigvecs * eigvals, axis=0
        )
        if basis.shape[1] == num_cols or residuals.max() <= tolerance * eigvals[0]:
            return eigvals, (basis @ eigvecs).T


def with_topics(
    df: DataFrame,
    text_col: str,
    num_topics: int,
    max_doc_fraction: float,
    max_iter: int = 20,
) -> DataFrame:
    """Replace `text_col` with one row per `topic`, including its `weight` and `topic_terms`.

    Fits latent Dirichlet allocation (LDA) on hashed words, using all rows in every iteration.
    Words found in more than `max_doc_fraction` of the rows are ignored as boilerplate. Rows with no
    remaining words get uniform weights.
    """
    remover = StopWordsRemover(inputCol="_words", outputCol="_terms", locale="en_US")
    df = remover.transform(df.withColumn("_words", words(text_col))).drop(
        text_col, "_words"
    )
    terms = materialize(df.withColumn("_buckets", transform("_terms", term_bucket)))
    vectorizer = build_bucket_vectorizer(
        maxDF=max(1.0, max_doc_fraction * terms.count())
    ).fit(terms)
    buckets = vectorizer.vocabulary
    df = materialize(vectorizer.transform(terms).drop("_terms", "_buckets"))

    weights = lit([0.0] * num_topics)
    topic_terms = [""] * num_topics
    if buckets:
        lda = LDA(
            k=num_topics,
            seed=_SEED,
            maxIter=max_iter,
            subsamplingRate=1,
            learningOffset=1,
        )
        model = lda.fit(df)
        topics = model.describeTopics(_TERMS_PER_TOPIC).orderBy("topic").collect()
        topics = [[buckets[i] for i in topic.termIndices] for topic in topics]
        term_by_bucket = _most_frequent_terms(terms, set().union(*topics))
        topic_terms = [" ".join(map(term_by_bucket.get, topic)) for topic in topics]
        df = model.transform(df)
        weights = vector_to_array("topicDistribution")
    return (
        df.select("*", posexplode(weights).alias("topic", "weight"))
        .withColumn("weight", coalesce(nullifzero("weight"), lit(1 / num_topics)))
        .withColumn("topic_terms", get(lit(topic_terms), "topic"))
        .drop("features", "topicDistribution")
    )


def _gram_product(df: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Compute X'X @ `vectors` from per-partition sums, collecting only the total."""
    vectors_bc, (dim, num_vectors) = (
        df.sparkSession.sparkContext.broadcast(vectors),
        vectors.shape,
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, num_vectors))
        for batch in batches:
            matrix = batch[0].flatten().to_numpy().reshape(-1, dim)
            total += matrix.T @ (matrix @ vectors_bc.value)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = df.mapInArrow(multiply_partition, "cell long, value double")
    cells, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    return np.bincount(cells.to_numpy(), values.to_numpy(), vectors.size).reshape(
        dim, num_vectors
    )


def _most_frequent_terms(df: DataFrame, buckets: set[str]) -> dict[str, str]:
    """Map each of a small set of hash buckets to its most frequent term in `_terms`."""
    terms = df.select(explode("_terms").alias("term"))
    terms = terms.withColumn("bucket", term_bucket(terms.term)).filter(
        col("bucket").isin(buckets)
    )
    counts = terms.groupBy("bucket", "term").count()
    return dict(
        counts.groupBy("bucket").agg(max_by("term", struct("count", "term"))).collect()
    )
