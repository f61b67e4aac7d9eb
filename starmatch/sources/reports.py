"""The two CSV reports: similar businesses and predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.sources.store import VersionedFolder

PAIR_COLUMNS = ("business_id_1", "business_id_2", "similarity")
PREDICTION_COLUMNS = ("user_id", "business_id", "prediction")

# Lines are preformatted, so the CSV writer must only add the header, without splitting, trimming or quoting.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\x1f",
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Report:
    """A CSV report whose part files each have a header and are globally sorted when read in file name order.

    Writing to the same ``path`` again replaces the report atomically; see :mod:`starmatch.sources.store`.
    ``single_file`` coalesces the output to one partition, so use it only for small reports.
    """

    path: str
    single_file: bool = False

    def write_similar_pairs(self, pairs: DataFrame) -> None:
        """Write pairs sorted by both business ids."""
        self._write(pairs.orderBy(*PAIR_COLUMNS[:2]), PAIR_COLUMNS)

    def write_predictions(
        self, predictions: DataFrame, order: Sequence[str] = PREDICTION_COLUMNS[:2]
    ) -> None:
        """Write unrounded predictions sorted by ``order``."""
        # Salt the sort key with a row hash so that a heavily repeated request does not skew a single partition.
        self._write(
            predictions.orderBy(*order, F.xxhash64(*predictions.columns)),
            PREDICTION_COLUMNS,
        )

    def current_folder(self, spark: SparkSession) -> str:
        """Return the folder containing the latest version of the report."""
        return VersionedFolder(spark, self.path).current()

    def _write(self, sorted_df: DataFrame, columns: Sequence[str]) -> None:
        # The header has a space after each comma; data rows do not.
        lines = sorted_df.select(
            F.concat_ws(",", *map(_format_csv_field, columns)).alias(", ".join(columns))
        )
        writer = (lines.coalesce(1) if self.single_file else lines).write.options(
            header=True, **_VERBATIM_CSV_OPTIONS
        )
        VersionedFolder(sorted_df.sparkSession, self.path).commit(
            lambda folder, _: writer.csv(folder)
        )


def _format_csv_field(name: str) -> Column:
    """Format a value verbatim, quoting and escaping it only if it contains a comma (values from CSV input never do)."""
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.contains(","), quoted).otherwise(text)
