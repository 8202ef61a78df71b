"""Count, mean and ratio expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName, as_column


def has_sentiment(label: str) -> Column:
    return F.col("sentiment") == label


def label_count(label: str) -> Column:
    """Count the rows with the given sentiment label, aliased as `<label>_cnt`."""
    return F.count_if(has_sentiment(label)).alias(f"{label}_cnt")


def is_rated() -> Column:
    """Check whether the rating is between 1 and 5 stars. Blog posts are stored with the placeholder 0."""
    return F.col("star_rating").between(1, 5)


def valid_rating() -> Column:
    return F.when(is_rated(), F.col("star_rating"))


def to_wide_decimal(value: ColumnOrName) -> Column:
    """A whole number as a decimal, whose sums and products stay exact beyond 64 bits."""
    return as_column(value).cast("decimal(19, 0)")


def star_totals() -> list[Column]:
    """Return `star_sum` and `star_cnt` over all stored ratings, as additive partial aggregates for the mean."""
    return [
        F.sum(to_wide_decimal("star_rating")).alias("star_sum"),
        F.count("star_rating").alias("star_cnt"),
    ]


def mean_star() -> Column:
    """Compute `avg_star` from the `star_totals` columns, rounded to two decimal places."""
    return rounded_quotient("star_sum", "star_cnt", 2).alias("avg_star")


def rounded_quotient(
    dividend: ColumnOrName, count: ColumnOrName, digits: int
) -> Column:
    """Divide an integer by a count, rounding half away from zero. Return null if the count is 0.

    Rounding uses integer arithmetic, because 41 / 40 is an exact tie but its nearest double is not.
    """
    dividend = as_column(dividend).cast("decimal(30, 0)")
    count = to_wide_decimal(count)
    scale = 10**digits
    numerator = F.abs(dividend) * (2 * scale) + count
    denominator = count * 2
    scaled_quotient = F.try_divide(
        numerator - F.try_mod(numerator, denominator), denominator
    )
    return (
        F.when(dividend < 0, -scaled_quotient).otherwise(scaled_quotient) / scale
    ).cast("double")
