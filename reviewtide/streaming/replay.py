"""Backfill a streaming job by replaying static tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.calendar import time_bucket
from reviewtide.session import settings
from reviewtide.sources import landing
from reviewtide.sources.scratch import ScratchFolder
from reviewtide.streaming.job import StreamJob


class ReplayFeed:
    """Replays a table as a file stream, in batches called waves. By default, rows are hash-partitioned into waves."""

    file_format = "parquet"
    write_options: dict[str, str] = {}

    def __init__(
        self, df: DataFrame, num_waves: int = 2, wave_expr: Column | None = None
    ):
        self.waves = num_waves
        self.rows = df
        self._folder = ScratchFolder(df.sparkSession)
        wave = (
            F.pmod(F.xxhash64(df.columns[0]), num_waves)
            if wave_expr is None
            else wave_expr
        )
        writer = (
            df.withColumn("wave", wave)
            .write.format(self.file_format)
            .options(**self.write_options)
        )
        # Allow a concurrent file writer per wave, so that tasks do not have to sort their rows by wave.
        with settings(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(num_waves + 1)},
        ):
            writer.partitionBy("wave").save(self._folder / "staged")
        self._folder.create("released")

    def release(self, wave: int) -> None:
        """Move a wave's staged files into the stream's source folder."""
        if self._folder.has(f"staged/wave={wave}"):
            self._folder.move(f"staged/wave={wave}", f"released/{wave}")

    def stream(self) -> DataFrame:
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._folder / "released")


class ResponseFeed(ReplayFeed):
    """Replays search responses as raw JSON Lines, in waves ordered by fetch time. Equal timestamps share a wave."""

    file_format = "json"
    write_options = landing.WRITE_OPTIONS

    def __init__(self, responses: DataFrame, num_waves: int = 3):
        minute = time_bucket("fetched_at", 1)
        start = responses.agg(F.min(minute)).scalar()
        end = responses.agg(F.max(minute) + 1).scalar()
        super().__init__(
            responses, num_waves, F.floor((minute - start) * num_waves / (end - start))
        )

    def stream(self) -> DataFrame:
        return landing.stream_lines(self.rows.sparkSession, self._folder / "released")


def replay(job: StreamJob, *feeds: ReplayFeed) -> DataFrame:
    """Run a job over its feeds and return its result. The job stops after each wave and resumes from its checkpoint."""
    for wave in range(max(feed.waves for feed in feeds)):
        for feed in feeds:
            feed.release(wave)
        job.start(*(feed.stream() for feed in feeds)).awaitTermination()
    return job.result()
