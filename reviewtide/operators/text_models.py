"""Models that predict a review's sentiment, rating or category from its text alone."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.defaults import BLOG_BRAND, LABELS, NEUTRAL
from reviewtide.functions.korean import compose_hangul
from reviewtide.functions.measures import valid_rating
from reviewtide.operators.joins import lookup, with_product
from reviewtide.sizing import fits_broadcast, choose_static_partition_count
from reviewtide.sources.scratch import materialize

FEATURE_BUCKETS = 1 << 14

# Capture a word's first three letters, which strips most suffixes, and any following negation: 후회 없네요, 추천 못 해요.
_STEM = r"([가-힣a-z]{1,3})[가-힣a-z]*+(?: (없|못|않))?"
_SMOOTHING = 0.3
_RATINGS = range(1, 6)
_MIDDLE_RATING = 3


class TextClassifier:
    """Naive Bayes over the hashed word stems of `review_text`, for a small set of `classes` in the column `known`.

    Training is a single counting pass, the model size is bounded, and prediction needs no shuffle. Counts do not depend
    on row order, so training is deterministic. With no training examples, the only class is `fallback`.
    """

    def __init__(self, examples: DataFrame, classes: Sequence, fallback: object):
        examples = examples.filter(F.col("known").isin(*classes))
        class_sizes = (
            examples.groupBy("known").count().orderBy(F.desc("count"), "known")
        )
        self.class_sizes = dict(class_sizes.take(len(classes))) or {fallback: 1}
        self._classes = F.array(
            *(
                F.lit(name).cast(examples.schema["known"].dataType)
                for name in self.class_sizes
            )
        )
        self._model = None
        if len(self.class_sizes) > 1:
            indexed = examples.withColumn(
                "label", F.array_position(self._classes, F.col("known")) - 1
            )
            self._model = NaiveBayes(smoothing=_SMOOTHING).fit(_with_features(indexed))

    @property
    def commonest(self) -> Column:
        return self._classes[0]

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add the `predicted` class and the class probabilities (`chances`), in the order of `class_sizes`."""
        if self._model is None:
            return reviews.withColumns(
                {"predicted": self.commonest, "chances": F.lit([1.0])}
            )
        return self._model.transform(_with_features(reviews)).select(
            *reviews.columns,
            F.get(self._classes, F.col("prediction").cast("int")).alias("predicted"),
            vector_to_array("probability").alias("chances"),
        )


def classify_by_join(examples: DataFrame, reviews: DataFrame) -> DataFrame:
    """Classify reviews with complement naive Bayes (Rennie et al., 2003), storing the model as a table.

    Supports any number of classes, including imbalanced ones. Trains on the `known` class of the examples and returns
    the `predicted` class per `review_id`. Only classes that share a word stem with a review are candidates, and
    reviews with no candidate are omitted.
    """
    occurrences = examples.select("known", F.explode(_stems()).alias("stem"))
    counts = materialize(
        occurrences.groupBy("known", "stem").agg(F.count("*").alias("uses"))
    )
    stem_totals = counts.groupBy("stem").agg(F.sum("uses").alias("stem_uses"))
    class_totals = counts.groupBy("known").agg(F.sum("uses").alias("class_uses"))
    smoothed_total = stem_totals.agg(
        F.sum("stem_uses") + _SMOOTHING * F.count("*")
    ).scalar()
    smoothed_stem_count = F.col("stem_uses") + _SMOOTHING
    model = lookup(lookup(counts, stem_totals, "stem"), class_totals, "known").select(
        "stem",
        "known",
        _fixed_point_log(
            smoothed_stem_count / (smoothed_stem_count - F.col("uses"))
        ).alias("gain"),
        _fixed_point_log(smoothed_total - F.col("class_uses")).alias("base"),
    )
    model = materialize(model)
    if fits_broadcast(model):
        # Score each review within its partition to avoid shuffling one row per review and class.
        reviews = reviews.repartition(
            choose_static_partition_count(reviews), "review_id"
        )
        model = F.broadcast(model)
    stemmed = reviews.select("review_id", _stems().alias("stems"))
    stems = stemmed.select(
        "review_id",
        F.size("stems").alias("length"),
        F.explode_outer("stems").alias("stem"),
    )
    matches = lookup(stems, model, "stem").groupBy("review_id", "known")
    scores = matches.agg(F.expr("sum(gain) + max(length * base) AS score"))
    return scores.groupBy("review_id").agg(
        F.max(F.struct("score", "known"))["known"].alias("predicted")
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural logarithm as a fixed-point integer.

    Integer sums do not depend on order, so identical texts get identical predictions.
    """
    return F.round(F.ln(value) * 2**30).cast("bigint")


def _stems() -> Column:
    text = F.lower(compose_hangul(F.coalesce("review_text", F.lit(""))))
    return F.array_distinct(
        F.regexp_extract_all(
            F.regexp_replace(text, _STEM, "$1$2 "), F.lit("[가-힣a-z]+"), 0
        )
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="stems", outputCol="features", numFeatures=FEATURE_BUCKETS, binary=True
    )
    return hashing_tf.transform(reviews.withColumn("stems", _stems()))


@dataclass(frozen=True)
class FitResult:
    """One prediction per review, and one row of holdout metrics for the model and the best constant baseline."""

    predictions: DataFrame
    evaluation: DataFrame


def is_held_out() -> Column:
    """Return whether a review is in the holdout set. Ids are hex digests, so this is a deterministic 3/16 split."""
    return F.substring("review_id", -1, 1).isin("0", "1", "2")


def sentiment_model(reviews: DataFrame) -> FitResult:
    """Train on the stored labels and return a `predicted` label and its `confidence` for every review."""
    labelled = reviews.withColumn(
        "known", F.when(F.col("sentiment").isin(*LABELS), F.col("sentiment"))
    )
    classifier = TextClassifier(
        labelled.filter(~is_held_out()), LABELS, fallback=NEUTRAL
    )
    output_exprs = ["sentiment", "predicted", "array_max(chances) AS confidence"]
    return _build_fit_result(
        classifier.predict(labelled),
        output_exprs,
        _accuracy_metrics(classifier.commonest),
    )


def category_model(reviews: DataFrame, products: DataFrame) -> FitResult:
    """Train on shop reviews and predict an appliance category for every review.

    Blog posts are excluded from training because their category comes from the search query and is unreliable.
    """
    shop_products = products.filter(
        ~F.col("brand").eqNullSafe(BLOG_BRAND)
    ).withColumnRenamed("category", "known")
    examples = with_product(
        reviews.filter(~is_held_out()).select("product_id", "review_text"),
        shop_products,
        "known",
    )
    labels = materialize(
        with_product(
            reviews.select("review_id", "product_id"), shop_products, "known"
        ).dropna()
    )
    class_sizes = (
        labels.filter(~is_held_out())
        .groupBy("known")
        .count()
        .orderBy(F.desc("count"), "known")
    )
    majority_class = F.lit(next((row.known for row in class_sizes.take(1)), None)).cast(
        "string"
    )
    predictions = classify_by_join(examples.filter("known IS NOT NULL"), reviews)
    scored = (
        reviews.select("review_id")
        .join(predictions, "review_id", "left")
        .join(labels, "review_id", "left")
    )
    scored = materialize(
        scored.withColumn("predicted", F.coalesce("predicted", majority_class))
    )
    return _build_fit_result(
        scored,
        ["known AS known_category", "predicted AS predicted_category"],
        _accuracy_metrics(majority_class),
    )


def star_rating_model(reviews: DataFrame) -> FitResult:
    """Train on valid ratings and predict the expected star rating of every review, including blog posts."""
    rated = reviews.withColumn("known", valid_rating())
    classifier = TextClassifier(
        rated.filter(~is_held_out()), _RATINGS, fallback=_MIDDLE_RATING
    )
    class_sizes = classifier.class_sizes
    expected = sum(
        F.col("chances")[index] * stars for index, stars in enumerate(class_sizes)
    )
    scored = classifier.predict(rated).withColumn(
        "predicted_star", F.least(F.greatest(expected, F.lit(1)), F.lit(5))
    )
    training_mean = sum(stars * count for stars, count in class_sizes.items()) / sum(
        class_sizes.values()
    )
    predictions = {
        "rmse": F.col("predicted_star"),
        "baseline_rmse": F.lit(training_mean),
    }
    metrics = [
        F.sqrt(F.avg((pred - F.col("known")) ** 2)).alias(name)
        for name, pred in predictions.items()
    ]
    return _build_fit_result(scored, ["star_rating", "predicted_star"], metrics)


def _accuracy_metrics(majority_class: Column) -> list[Column]:
    predictions = {"accuracy": F.col("predicted"), "baseline_accuracy": majority_class}
    return [
        F.avg(F.col("known").eqNullSafe(pred).cast("int")).alias(name)
        for name, pred in predictions.items()
    ]


def _build_fit_result(
    scored: DataFrame, output_exprs: list[str], metrics: list[Column]
) -> FitResult:
    flagged = scored.withColumn("held_out", is_held_out())
    evaluation = flagged.filter("held_out AND known IS NOT NULL").agg(
        F.count("*").alias("held_out_cnt"), *metrics
    )
    return FitResult(
        flagged.selectExpr("review_id", "held_out", *output_exprs), evaluation
    )
