"""Test the batched LDA implementation against Spark ML's LDA on synthetic documents."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF

from reviewtide.operators import lda
from reviewtide.operators.topics import complaint_topics
from reviewtide.schemas import literal_table
from reviewtide.session import settings
from reviewtide.sources.scratch import materialize
from tests.support import make_df

TOPICS, FEATURES, PASSES = 3, 64, 4


@pytest.mark.parametrize(("count", "seed"), [(1, 1), (200, -7)])
def test_topics_and_weights_match_spark_ml(spark, monkeypatch, count, seed):
    rng = random.Random(6)
    lengths = [300, *(rng.randint(1, 12) for _ in range(count - 1))]
    texts = [
        " ".join(str(rng.randrange(40) + key % 3 * 30) for _ in range(size))
        for key, size in enumerate(lengths)
    ]
    tokens_df = literal_table(
        spark, "key int, text string", enumerate(texts)
    ).selectExpr("key", "split(text, ' ') AS words")
    documents = HashingTF(
        inputCol="words", outputCol="features", numFeatures=FEATURES
    ).transform(materialize(tokens_df))
    reference_model = LDA(
        k=TOPICS,
        maxIter=PASSES,
        subsamplingRate=1.0,
        learningOffset=1e-6,
        topicConcentration=1 / FEATURES,
        optimizeDocConcentration=False,
        seed=seed,
    ).fit(documents)

    monkeypatch.setattr(lda, "_CHUNK_BYTES", 2000)
    monkeypatch.setattr(lda, "_BLOCK_CELLS", 100)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        model = lda.fit_topics(documents, TOPICS, FEATURES, PASSES, seed)
        weights = [
            row.weights
            for row in sorted(lda.with_topic_weights(documents, model).collect())
        ]
    np.testing.assert_allclose(
        model, reference_model.topicsMatrix().toArray().T, rtol=1e-9
    )
    expected_weights = [
        row.topicDistribution.toArray()
        for row in sorted(reference_model.transform(documents).collect())
    ]
    np.testing.assert_allclose(weights, expected_weights, rtol=1e-9)


def test_complaint_topics_avoids_spark_ml_per_document_inference(spark):
    reviews = make_df(
        spark,
        "reviews",
        [{"review_id": str(key), "sentiment": "negative"} for key in range(12)],
    )
    keywords = make_df(
        spark,
        "keywords",
        [(key, str(key), ["소음", "배송", "파손"][key % 3], 1) for key in range(12)],
    )
    with patch.object(
        LDA, "fit", side_effect=AssertionError("Spark ML solves one document at a time")
    ):
        topics = complaint_topics(keywords, reviews, topics=2, passes=2).collect()
    assert sum(row.review_cnt for row in topics if row.topic) == 12
