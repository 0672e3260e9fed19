"""Streaming ingestion of the text log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelkin.sources.parquet import read_parquet
from reelkin.sources.text_log import PAIRS_SCHEMA, QUARANTINE_SCHEMA, classify_lines
from reelkin.streaming.job import StreamJob

_SCHEMA = f"line_id bigint, {PAIRS_SCHEMA}, {QUARANTINE_SCHEMA}, outcome string"


class LogIngestion(StreamJob):
    """Append each ``(line_id, file_name, line)`` to either the parsed pairs or the quarantine.

    Both are partitions of one file sink, so a batch is written to them atomically and exactly once.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            classify_lines(stream_df)
            .writeStream.format("parquet")
            .partitionBy("outcome")
        )
        return writer.option("path", f"{self.folder}/lines")

    def result(self) -> DataFrame:
        return self._read("pairs").select("line_id", "user_id", "movie_id")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine").select("line_id", "file_name", "line", "reason")

    def _read(self, outcome: str) -> DataFrame:
        lines_df = read_parquet(self.spark, f"{self.folder}/lines", _SCHEMA)
        return lines_df.filter(F.col("outcome") == outcome)
