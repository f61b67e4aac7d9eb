"""Text files archived as tables with ``line_no`` and ``line_text`` columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmatch.filesystem import StoragePath
from starmatch.plans.ordering import with_row_index
from starmatch.plans.staging import literal_table
from starmatch.sources.store import StoredTable

# Landing files are partitioned by ``first_line=N``, where N is the 1-based position of the file's first line.
FIRST_LINE_KEY = "first_line"
LINES_PER_FILE = 2_000_000


@dataclass(frozen=True)
class ArchivedFile:
    """Adapter that exposes an archived file to jobs that read text files."""

    lines: DataFrame

    def restore(self, path: str) -> str:
        """Write the lines verbatim and in order as text files in the new folder ``path``, and return the path."""
        self.lines.orderBy("line_no").select("line_text").write.text(
            path, lineSep="\r\n"
        )
        return path

    def land(
        self, landing_dir: str, ledger: str, lines_per_file: int = LINES_PER_FILE
    ) -> DataFrame:
        """Write any lines missing from ``landing_dir`` and return every line's ``position`` and ``line_no``.

        Line-to-file assignments are recorded in the manifest table at ``ledger`` before any file is written, so a retry
        completes an interrupted call without writing any line twice.
        """
        spark = self.lines.sparkSession
        manifest = StoredTable(
            spark,
            ledger,
            schema=f"line_no BIGINT, position BIGINT, {FIRST_LINE_KEY} BIGINT",
        )
        new_lines = with_row_index(
            self.lines.select("line_no").join(manifest.read(), "line_no", "anti"),
            ["line_no"],
            "index",
        )
        if not new_lines.isEmpty():
            position = F.col("index") + manifest.read().count() + 1
            first_line = position - F.col("index") % lines_per_file
            manifest.append(
                new_lines.withColumns(
                    {"position": position, FIRST_LINE_KEY: first_line}
                )
            )

        existing_partitions = [
            (int(name.split("=")[1]),)
            for name in StoragePath(spark, landing_dir).names()
            if name.startswith(FIRST_LINE_KEY)
        ]
        pending = manifest.read().join(
            literal_table(spark, existing_partitions, f"{FIRST_LINE_KEY} BIGINT"),
            FIRST_LINE_KEY,
            "anti",
        )
        output_df = (
            pending.join(self.lines, "line_no")
            .repartition(FIRST_LINE_KEY)
            .sortWithinPartitions(FIRST_LINE_KEY, "position")
        )
        output_df.select(FIRST_LINE_KEY, "line_text").write.mode("append").partitionBy(
            FIRST_LINE_KEY
        ).text(landing_dir, lineSep="\r\n")
        return manifest.read().select("position", "line_no")

    def renumber(self, df: DataFrame) -> DataFrame:
        """Map ``line_no`` from positions in the restored text to the archive's line numbers, which may have gaps."""
        min_line_no, max_line_no, line_count = self.lines.agg(
            F.min("line_no"), F.max("line_no"), F.count("*")
        ).first()
        if (min_line_no, max_line_no) == (1, line_count):
            return df
        line_numbers = with_row_index(
            self.lines.select("line_no"), ["line_no"], "position"
        )
        indexed_df = df.withColumn("position", F.col("line_no") - 1).drop("line_no")
        return indexed_df.join(line_numbers, "position").select(*df.columns)
