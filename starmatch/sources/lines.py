"""Parallel reader for raw text files that preserves line numbers.

Line numbers are needed to let later ratings and profiles override earlier ones, to write predictions in request
order, and to trace rejected lines back to their source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmatch.plans.ordering import index_rows_by_run
from starmatch.plans.staging import stage

STATUS_OK = "ok"
STATUS_HEADER = "header"

# Takes rows with ``line_text`` and adds ``status`` and the typed fields, which are null unless the status is STATUS_OK.
LineParser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ParsedLines:
    """Parse results for all input lines: ``line_no``, ``status``, the typed fields, ``source_file`` and ``line_text``.

    ``line_text`` is null for accepted lines.
    """

    lines: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.lines.filter(F.col("status") == STATUS_OK).drop(
            "status", "source_file", "line_text"
        )

    @property
    def rejected(self) -> DataFrame:
        rejected = self.lines.filter(~F.col("status").isin(STATUS_OK, STATUS_HEADER))
        return rejected.select("source_file", "line_no", "status", "line_text")

    @property
    def verdicts(self) -> DataFrame:
        """The parse status and typed fields of each non-header line."""
        return self.lines.filter(F.col("status") != STATUS_HEADER).drop(
            "source_file", "line_text"
        )


def read_lines(spark: SparkSession, path: str, parser: LineParser) -> ParsedLines:
    """Parse a file, folder or glob pattern, numbering lines from 1 across all files in file name order."""
    return parse_scan(spark, scan_text(spark.read, path), parser)


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines with their source file and input split offset, stripping the trailing LF or CRLF."""
    return reader.text(str(path), lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
        ).alias("line_text"),
    )


def parse_scan(
    spark: SparkSession, raw_lines: DataFrame, parser: LineParser
) -> ParsedLines:
    """Parse and number the rows from :func:`scan_text`, reading the text once and without shuffling it."""
    parsed = parser(raw_lines.withColumn("serial", F.monotonically_increasing_id()))
    parsed_cols = [
        name for name in parsed.columns if name not in (*raw_lines.columns, "serial")
    ]
    staged = stage(
        parsed.withColumn(
            "line_text", F.when(F.col("status") != STATUS_OK, F.col("line_text"))
        ),
        spark,
    )
    indexed = index_rows_by_run(
        staged, ["source_file", "split_start"], "serial", "position", _file_sort_key()
    )
    return ParsedLines(
        indexed.select(
            (F.col("position") + 1).alias("line_no"),
            *parsed_cols,
            "source_file",
            "line_text",
        )
    )


def _file_sort_key() -> Column:
    """Build a natural sort key by zero-padding numbers in file paths, so that part 9 sorts before part 10."""
    padded = F.regexp_replace("source_file", "[0-9]+", "0" * 20 + "$0")
    return F.regexp_replace(padded, "0*([0-9]{20,})", "$1")
