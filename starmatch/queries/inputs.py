"""Input table access and output path resolution for queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starmatch.jobs.ingest import (
    BUSINESSES,
    RATINGS,
    REQUESTS,
    USERS,
    FileKind,
    FileNames,
)
from starmatch.operators.features import Profiles, get_latest_profiles
from starmatch.operators.matrix import RatingMatrix
from starmatch.plans.staging import concurrently, new_scratch_path
from starmatch.sources.archive import ArchivedFile
from starmatch.sources.reports import Report
from starmatch.sources.store import StoredTable
from starmatch.sources.tables import Tables

_ARCHIVE_TABLES = {
    RATINGS: "rating_lines",
    REQUESTS: "request_lines",
    USERS: "user_lines",
    BUSINESSES: "business_lines",
}


class Inputs(Tables):
    """Accessors for the input tables and commonly used derived datasets."""

    @property
    def ratings(self) -> DataFrame:
        return self["ratings"]

    @property
    def pairs(self) -> DataFrame:
        """The rating requests without the held-out ``stars`` label."""
        return self["rating_requests"].drop("stars")

    def matrix(self) -> RatingMatrix:
        return RatingMatrix.build(self.ratings)

    def profiles(self) -> Profiles:
        return Profiles.build(self["user_profiles"], self["business_profiles"])

    def places(self) -> DataFrame:
        """Return the latest ``latitude`` and ``longitude`` for each business."""
        locations = self["business_profiles"].select(
            "line_no", "business_id", "latitude", "longitude"
        )
        return get_latest_profiles(locations, "business_id")

    def archive(self, kind: FileKind) -> ArchivedFile:
        return ArchivedFile(self[_ARCHIVE_TABLES[kind]])

    def restore_file(self, kind: FileKind) -> str:
        """Restore an archived text file to the scratch folder and return its path."""
        return self.archive(kind).restore(new_scratch_path(self.spark, kind.name))

    def restore_folder(self, *kinds: FileKind) -> tuple[str, dict[FileKind, str]]:
        """Restore archived files to a new folder under their default names, returning the folder and file paths."""
        folder = new_scratch_path(self.spark, "input")
        paths = FileNames().paths(folder, *kinds)
        concurrently(
            self.spark,
            *(
                partial(self.archive(kind).restore, path)
                for kind, path in paths.items()
            ),
        )
        return folder, paths

    def output_path(self, output: str | None) -> str:
        return (
            str(output)
            if output
            else new_scratch_path(self.spark, "output", lasting=True)
        )

    def report(self, output: str | None) -> Report:
        return Report(self.output_path(output))

    def store(self, df: DataFrame, output: str | None) -> DataFrame:
        """Overwrite the table at ``output`` with ``df`` and return the stored copy."""
        return StoredTable(self.spark, self.output_path(output)).replace(df)
