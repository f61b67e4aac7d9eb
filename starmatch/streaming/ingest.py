"""Streaming ingestion of rating CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.plans.staging import concurrently, stage
from starmatch.sources.archive import FIRST_LINE_KEY
from starmatch.sources.csv_lines import parse_ratings
from starmatch.sources.lines import ParsedLines, parse_scan, scan_text
from starmatch.sources.tables import FILES_PER_BATCH
from starmatch.streaming.job import StreamJob


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Return a stream of the lines of all text files that land in ``folder`` or its subfolders."""
    return scan_text(
        spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        ),
        folder,
    )


class RatingFileIngestJob(StreamJob):
    """Append valid lines from :func:`read_landing_stream` to ``ratings`` and invalid lines to ``rejected``.

    If a file's path contains ``first_line=N``, its lines are numbered from N regardless of arrival time or batch.
    Otherwise, numbering continues sequentially in arrival order. In both cases ``line_no`` can be used as a
    ``rating_id``, and the ``files`` table records each file's first line number. If ``numbers`` is given, it is a
    lookup table from ``position`` to ``line_no``, and each line is stored with the ``line_no`` mapped to its position.
    """

    def __init__(
        self, spark: SparkSession, folder: str, numbers: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.numbers = numbers
        self.ratings = self.table(
            "ratings",
            "line_no BIGINT, user_id STRING, business_id STRING, stars DOUBLE",
        )
        self.rejected = self.table(
            "rejected",
            "source_file STRING, line_no BIGINT, status STRING, line_text STRING",
        )
        self.files = self.table(
            "files",
            "source_file STRING, first_line_no BIGINT, line_count BIGINT",
            ["source_file"],
        )

    def receive(self, batch_df: DataFrame) -> DataFrame:
        return parse_scan(self.spark, batch_df, parse_ratings).lines

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        line_offset = (
            self.files.read(before_batch=batch_id).agg(F.sum("line_count")).first()[0]
            or 0
        )
        first_line_from_path = F.regexp_extract(
            "source_file", f".*{FIRST_LINE_KEY}=([0-9]+)", 1
        ).try_cast("bigint")
        file_stats = stage(
            batch_df.groupBy("source_file")
            .agg(
                F.min("line_no").alias("first_in_batch"),
                F.count("*").alias("line_count"),
            )
            .withColumn(
                "first_line_no",
                F.coalesce(first_line_from_path, F.col("first_in_batch") + line_offset),
            )
        )
        line_no = F.expr("line_no - first_in_batch + first_line_no")
        lines = batch_df.join(file_stats, "source_file").withColumn("line_no", line_no)
        if self.numbers is not None:
            lines = stage(
                lines.withColumnRenamed("line_no", "position").join(
                    self.numbers, "position"
                )
            )
        concurrently(
            self.spark,
            lambda: self.ratings.append(ParsedLines(lines).accepted, batch_id),
            lambda: self.rejected.append(ParsedLines(lines).rejected, batch_id),
            lambda: self.files.merge(file_stats, batch=batch_id),
        )

    def result(self) -> DataFrame:
        return self.ratings.read()
