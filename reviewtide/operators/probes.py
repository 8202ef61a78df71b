"""Filter a large table by a batch's keys, using predicate pushdown where possible to minimize the scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.operators.joins import lookup

# With more keys, the filter's generated code would exceed the JVM method size limit.
MAX_PUSHDOWN_KEYS = 600
_SAMPLE_ROWS = 4 * MAX_PUSHDOWN_KEYS
_MAX_PUSHDOWN_BYTES = 256


class KeyProbe:
    """A filter built from the distinct non-null string or integer keys of a single-column DataFrame.

    Small key sets are pushed down as literals, enabling bucket pruning and Parquet page skipping in sorted files.
    Larger sets use a semi join, which scans the entire key column. Both strategies return the same rows, and a
    bounded sample of the keys determines which is used.
    """

    def __init__(self, keys: DataFrame):
        [(self._name, dtype)] = keys.dtypes
        self._keys = keys.dropna()
        key_str = F.col(self._name).cast("string")
        is_pushable = F.is_valid_utf8(key_str) & (
            F.octet_length(key_str) <= _MAX_PUSHDOWN_BYTES
        )
        sample = self._keys.select(F.when(is_pushable, key_str)).take(_SAMPLE_ROWS)
        unique_keys = {row[0] for row in sample}
        can_push_down = (
            len(sample) < _SAMPLE_ROWS
            and len(unique_keys) <= MAX_PUSHDOWN_KEYS
            and None not in unique_keys
        )
        self._literals = (
            [_to_sql_literal(key, dtype) for key in sorted(unique_keys)]
            if can_push_down
            else None
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter `df` to rows matching one of the keys. Its key column must have the same name as the probe's."""
        if self._literals is None:
            return lookup(df, self._keys.distinct(), self._name, how="semi").select(
                *df.columns
            )
        if not self._literals:
            return df.filter("false")
        # IN is fast to evaluate per row, but Parquet needs explicit equality predicates to prune by individual values.
        or_predicate = " OR ".join(f"{self._name} = {key}" for key in self._literals)
        return df.filter(
            f"{self._name} IN ({', '.join(self._literals)}) AND ({or_predicate})"
        )


def narrow(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter `df` to rows whose `key` appears in `batch`, using a one-off `KeyProbe`."""
    return KeyProbe(batch.select(key)).narrow(df)


def _to_sql_literal(key: str, dtype: str) -> str:
    if dtype != "string":
        return str(int(key))
    return f"'{key}'" if key.isalnum() else f"string(X'{key.encode().hex()}')"
