"""Diffs between two versions of the review export, for consumers that merge incrementally instead of reloading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.operators.joins import with_product


def excluded_review_ids(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return review ids excluded from the export because no product matches. Empty ids become null, as in a CSV read."""
    orphans = with_product(
        reviews.select("review_id", "product_id"), products, how="anti"
    )
    return orphans.select(F.nullif("review_id", F.lit("")).alias("review_id"))


def diff_export_versions(
    previous: DataFrame, current: DataFrame, excluded_ids: DataFrame
) -> DataFrame:
    """Return the changes that turn the `previous` export into the `current` one when merged on `review_id`.

    `change_type` is `updated`, with the differing columns in `changed_columns`; `adopted` for a review in the previous
    export's `excluded_ids`; `new` for any other addition; or `removed`, with null values. Comparisons are null-safe.
    """
    value_cols = [name for name in current.columns if name != "review_id"]

    def to_keyed_struct(df: DataFrame, *columns: str, name: str) -> DataFrame:
        return df.select(
            F.coalesce("review_id", F.lit("")).alias("key"),
            F.struct("review_id", *columns).alias(name),
        )

    joined = to_keyed_struct(current, *value_cols, name="now").join(
        to_keyed_struct(previous, *value_cols, name="before"), "key", "full"
    )
    changed = joined.filter("NOT now <=> before").join(
        to_keyed_struct(excluded_ids, name="withheld"), "key", "left"
    )
    change_type = (
        F.when(F.isnull("now"), "removed")
        .when(F.isnotnull("before"), "updated")
        .when(F.isnotnull("withheld"), "adopted")
        .otherwise("new")
    )
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(~F.equal_null(f"now.{name}", f"before.{name}"), name)
            for name in value_cols
        ),
    )
    return changed.select(
        F.coalesce("now.review_id", "before.review_id").alias("review_id"),
        change_type.alias("change_type"),
        F.when(change_type == "updated", changed_cols)
        .otherwise("")
        .alias("changed_columns"),
        *(f"now.{name}" for name in value_cols),
    )
