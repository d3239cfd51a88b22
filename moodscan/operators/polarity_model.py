"""A text classifier that learns from scored posts and judges posts in which the lexicon finds nothing."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscan.functions.text import token_array

FEATURES = 1 << 18
REGULARISATION = 0.001


def post_words(posts: DataFrame) -> DataFrame:
    """``(post_id, created_at, words)`` of posts with a token."""
    words = posts.select("post_id", "created_at", token_array(F.col("content")).alias("words"))
    return words.filter(F.size("words") > 0)


def fit_polarity_model(training: DataFrame) -> PipelineModel:
    """Logistic regression over hashed words, from ``words`` and ``label`` (1 positive, 0 negative).

    The number of features is fixed, so the model's size doesn't grow with the posts.
    """
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES)
    regression = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=60)
    return PipelineModel([hashing, regression.fit(hashing.transform(training))])


def positive_probability(words: DataFrame, model: PipelineModel) -> DataFrame:
    """``words`` with ``p_positive``, from the words alone."""
    probability = vector_to_array("probability")[1]
    return model.transform(words).withColumn("p_positive", probability).select(*words.columns, "p_positive")
