"""Base classes that give jobs a layout-independent interface to raw datasets."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fadeline import workspace
from fadeline.datasets.profile import Profile
from fadeline.operators import nested
from fadeline.schema import CELL_NAMES, COMMON_COLUMNS


class Dataset(ABC):
    """Raw data for any number of cells in one laboratory's layout."""

    name: ClassVar[str]
    # Optional columns of the unified schema that this layout populates.
    extra_columns: ClassVar[tuple[str, ...]] = ()
    # Key columns in `samples` that distinguish cycles with the same cycle number.
    key: ClassVar[Sequence[str]]
    # Whether `convert` keeps a cell in one partition or in ascending ones, as the store requires.
    keeps_cells_together: ClassVar[bool] = True
    # Columns that identify a cell in the output.
    labels: Sequence[str]
    profile: Profile

    @abstractmethod
    def cells(self) -> DataFrame:
        """Return the labels of all cells to convert, including those that yield no samples."""

    @abstractmethod
    def only(self, cells: DataFrame) -> Self:
        """Return a copy of this dataset filtered to the given cells."""

    @abstractmethod
    def samples(self) -> DataFrame:
        """Return one row per raw sample of the cells to convert, in the profile's input schema."""

    @abstractmethod
    def census(self) -> DataFrame:
        """Return counts of all raw samples (`n_raw`) by their `covered` and `usable` flags."""

    def faults(self) -> DataFrame | None:
        """Return each `record` that cannot be flattened and its `fault`; None if not applicable."""
        return None

    def verdicts(self) -> DataFrame:
        """Return one row per non-empty cycle with its metrics and quality check results."""
        return self.profile.verdicts(self.samples(), self.key, self.labels)

    def convert(self) -> DataFrame:
        """Return the samples of cycles that pass the quality checks, in the unified schema."""
        converted_df = self.profile.convert(self.samples(), self.key)
        return converted_df.select(*self.labels, *COMMON_COLUMNS, *self.extra_columns)


@dataclass(frozen=True)
class FilePerCellDataset(Dataset):
    """A dataset with one file per cell.

    Attributes:
        content: The decoded files, keyed by `file_id`.
        files: The files to convert: `file_id`, `file_path` and the `labels` columns.
    """

    key = ("file_id",)

    content: DataFrame
    files: DataFrame
    labels: Sequence[str] = CELL_NAMES

    def cells(self) -> DataFrame:
        return self.files.select(*self.labels)

    def only(self, cells: DataFrame) -> Self:
        files = self.files.join(cells, list(self.labels), "semi")
        return replace(self, content=self._content_of(files), files=files)

    def _content_of(self, files: DataFrame) -> DataFrame:
        return self.content.join(files, "file_id", "semi")

    def _census_of(self, records: DataFrame) -> DataFrame:
        sample_counts = records.groupBy("file_id", "usable").agg(
            F.sum("longest").alias("n_raw")
        )
        covered_files = self.files.select("file_id", lit(True).alias("covered"))
        return sample_counts.join(covered_files, "file_id", "left").fillna(
            {"covered": False}
        )


class RowPerFileDataset(FilePerCellDataset):
    """A dataset that stores each file as one row of nested records (cycles or operations)."""

    # Sort columns for the records within a file.
    record_order: ClassVar[Sequence[str]] = ("record_pos",)
    # Record-level columns copied to each exploded sample.
    inherited: ClassVar[Sequence[str]] = ("cycle_number",)

    @staticmethod
    @abstractmethod
    def records(content: DataFrame) -> DataFrame:
        """Return one row per record, with the columns documented in `operators.nested`."""

    def samples(self) -> DataFrame:
        # Shuffle once, before exploding: the join, sample indexing, cycle windows and store all
        # reuse this partitioning. Each cell arrives as one row, so it is known to fit in a task.
        labels = self.files.select("file_id", *self.labels)
        labelled_df = workspace.repartition_by_keys(self.content, "file_id").join(
            labels, "file_id"
        )
        indexed_df = nested.with_first_sample_idx(
            self.records(labelled_df), self.record_order
        )
        return nested.explode_samples(indexed_df, [*labels.columns, *self.inherited])

    def census(self) -> DataFrame:
        return self._census_of(self.records(self.content))

    def faults(self) -> DataFrame | None:
        records = self.records(self.content)
        return (
            records.filter("fault IS NOT NULL") if "fault" in records.columns else None
        )
