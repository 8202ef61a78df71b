"""Log job metrics to the `reviewtide` logger, or to stderr if logging is not configured."""

import logging
import sys

from pyspark.sql import DataFrame

_log = logging.getLogger("reviewtide")
if _log.level == logging.NOTSET:
    _log.setLevel(logging.INFO)


def log_info(message: str) -> None:
    if _log.hasHandlers():
        _log.info(message)
    elif _log.isEnabledFor(logging.INFO):
        print(message, file=sys.stderr)


def log_metrics(title: str, metrics: DataFrame) -> None:
    """Log one line per row of `metrics`. The DataFrame is not evaluated if the log level is above INFO."""
    if _log.isEnabledFor(logging.INFO):
        for row in metrics.toLocalIterator(prefetchPartitions=True):
            log_info(
                f"{title}: "
                + ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            )


def log_row_count(title: str, df: DataFrame) -> None:
    log_metrics(title, df.selectExpr("count(*) AS rows"))
