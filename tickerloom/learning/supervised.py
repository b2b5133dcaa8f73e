"""Supervised models that fit on rows where `split` is 'train' and score all rows."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    transform,
    when,
    xxhash64,
)

from tickerloom.execution import new_scratch_path
from tickerloom.functions.numbers import finite_or_null
from tickerloom.store.files import hadoop_path

# Number of hash buckets for terms. Feature hashing caps the size of a text model, which is copied
# to every task, without dropping any terms.
TERM_BUCKETS = 1 << 18

_IS_TRAIN = "split = 'train'"


def is_held_out(key_col: str) -> Column:
    """Flag about 20% of keys as holdout: those whose UTF-8 bytes sum to a multiple of five."""
    key_bytes = f"regexp_extract_all(hex({key_col}), '..', 0)"
    return expr(
        f"aggregate({key_bytes}, 0, (total, b) -> total + int(conv(b, 16, 10))) % 5 = 0"
    )


def with_split(df: DataFrame, label_col: str, held_out: Column) -> DataFrame:
    """Add `split`: 'unlabelled' if the label is null, else 'test' if held out, else 'train'."""
    split = (
        when(isnull(label_col), "unlabelled").when(held_out, "test").otherwise("train")
    )
    return df.withColumn("split", split)


def term_bucket(term: Column) -> Column:
    return pmod(xxhash64(term), lit(TERM_BUCKETS)).cast("string")


def build_bucket_vectorizer(**params: float) -> CountVectorizer:
    """Build a vectorizer from `_buckets` to `features`. Unused buckets add no model size."""
    vectorizer = CountVectorizer(vocabSize=TERM_BUCKETS + 1, **params)
    return vectorizer.setInputCol("_buckets").setOutputCol("features")


def with_term_features(
    df: DataFrame, terms: Column, min_doc_freq: int = 1
) -> DataFrame:
    """Add binary `features` for hashed terms found in at least `min_doc_freq` training rows."""
    # Add a sentinel bucket to every row so the vocabulary is not empty when all terms are rare.
    df = df.withColumn("_buckets", array_append(transform(terms, term_bucket), ""))
    vectorizer = build_bucket_vectorizer(minDF=min_doc_freq, binary=True)
    return vectorizer.fit(df.filter(_IS_TRAIN)).transform(df).drop("_buckets")


def with_scaled_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `features` by scaling each column with its training median and interquartile range.

    Scaled values are clipped to [-3, 3] so that a single outlier cannot dominate the fit. Null and
    non-finite values are imputed with the median.
    """
    values = [finite_or_null(name) for name in columns]
    quartiles = [percentile_approx(value, [0.25, 0.5, 0.75]) for value in values]
    features = []
    for value, stats in zip(
        values, df.filter(_IS_TRAIN).agg(*quartiles).first(), strict=True
    ):
        q1, median, q3 = stats or (0.0, 0.0, 0.0)
        scaled = coalesce((value - median) / (q3 - q1 or 1.0), lit(0.0))
        features.append(greatest(least(scaled, lit(3.0)), lit(-3.0)))
    return df.withColumn("features", array_to_vector(array(*features)))


def with_probability(
    df: DataFrame, label_col: str, output_col: str, penalty: float
) -> DataFrame:
    """Add the probability that `label_col` is true, using logistic regression on `features`.

    Falls back to the smoothed positive rate if there are no features or the training set does not
    contain both classes.
    """
    train_df = df.filter(_IS_TRAIN).select(
        "features", col(label_col).cast("double").alias("label")
    )
    total, positives = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if positives in (0, total) or not train_df.first().features.size:
        return df.withColumn(output_col, lit((positives + 1) / (total + 2)))
    model = LogisticRegression(regParam=penalty, maxIter=30, tol=1e-4).fit(train_df)
    scored_df = _without_summary(model, df.sparkSession).transform(df)
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def with_predicted_class(df: DataFrame, label_col: str, output_col: str) -> DataFrame:
    """Add the class predicted by naive Bayes on `features`, or null without training rows."""
    train_df = df.filter(_IS_TRAIN)
    if train_df.isEmpty():
        return df.withColumn(output_col, lit(None).cast("string"))
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train_df)
    model = NaiveBayes(smoothing=0.2).fit(indexer.transform(train_df))
    predicted = get(lit(list(indexer.labels)), col("prediction").cast("int"))
    return model.transform(df).select(*df.columns, predicted.alias(output_col))


def with_linear_estimate(
    df: DataFrame, features: Sequence[Column], target: Column, output_col: str
) -> DataFrame:
    """Add a least-squares estimate of `target`, or null if there are too few training rows."""
    features_df = df.withColumn("features", array_to_vector(array(*features)))
    train_df = features_df.filter(_IS_TRAIN).select("features", target.alias("label"))
    if train_df.count() <= 2 * len(features):
        return df.withColumn(output_col, lit(None).cast("double"))
    model = LinearRegression(
        solver="normal", regParam=0.001, predictionCol=output_col
    ).fit(train_df)
    return model.transform(features_df).drop("features")


def _without_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Strip the training summary from a model by saving and reloading it.

    The summary references the session and would be serialized to tasks with the model. A session
    that has ever observed metrics is not serializable, so earlier jobs could make scoring fail.
    """
    model_dir = new_scratch_path(spark, "model")
    file_system, model_path = hadoop_path(spark, model_dir)
    try:
        model.write().session(spark).save(model_dir)
        return LogisticRegressionModel.read().session(spark).load(model_dir)
    finally:
        file_system.delete(model_path, True)
