"""Exposes every report and job as a function of (spark, data_dir), where `data_dir` is a `Snapshot` folder.

Jobs that write data run on a working copy in scratch space and return their output, so the snapshot is never modified.
"""

from datetime import date

# The date the snapshot was taken, used as the default run date for queries that need one.
SNAPSHOT_DAY = date(2025, 1, 27)
