"""Parquet store for cell samples, partitioned into one directory per cell."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    lit,
    replace,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fadeline import files, folders, session, workspace
from fadeline.schema import CELL_NAME_COLUMNS, SAMPLE_COLUMNS, conform_to_schema, to_ddl
from fadeline.sinks import small_files

logger = logging.getLogger(__name__)

# Allowed characters and maximum length for a directory name that is safe on any file system.
_SAFE_PATH_CHARACTERS = "A-Za-z0-9 ._+()#-"
_MAX_LABEL_LENGTH = 60

_EMPTY_FILE_NAME = "empty.parquet"
_NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"


def folder_label(column: str) -> Column:
    """Return a short ASCII directory name: the value if path-safe, else a sanitized prefix and hash."""
    value_sql = f"string(`{column}`)"
    return expr(rf"""
        CASE WHEN {value_sql} RLIKE r'\A[{_SAFE_PATH_CHARACTERS}]{{1,{_MAX_LABEL_LENGTH}}}\z' THEN {value_sql}
             ELSE left(regexp_replace({value_sql}, '[^{_SAFE_PATH_CHARACTERS}]', '_'), {_MAX_LABEL_LENGTH})
                  || '~' || hex(xxhash64({value_sql})) END
    """)


@dataclass(frozen=True)
class CellStore:
    """Samples partitioned by `key`, by default `<root>/dataset_dir=.../batch_dir=.../cell_name_dir=...`.

    The original key values are stored as data columns, so path escaping and partition type inference
    cannot alter them. Each cell is one file sorted by `sample_idx`. A large cell is split into
    several files so that no single task has to write all of it; their names sort in sample order.
    """

    spark: SparkSession
    root: str
    key: Mapping[str, str] = field(default_factory=CELL_NAME_COLUMNS.copy)
    columns: Mapping[str, str] = field(default_factory=SAMPLE_COLUMNS.copy)
    samples_per_file: int = 1 << 19

    def write(self, samples: DataFrame, cells: DataFrame | None = None) -> None:
        """Overwrite the cells present in `samples` and leave all others untouched.

        `cells` lists the cells processed by the run. Any of them that are already stored but
        no longer have samples are truncated.
        """
        self.write_gathered(self.gather(samples), cells)

    def gather(self, samples: DataFrame) -> DataFrame:
        """Repartition so that all samples for an output file are in the same partition.

        File names include the partition ID, so range partitioning keeps a cell's files in order.
        """
        chunk_index = floor(col("sample_idx") / self.samples_per_file)
        num_partitions = session.shuffle_partitions(self.spark)
        return samples.repartitionByRange(
            num_partitions, xxhash64(*self.key), chunk_index
        )

    def write_gathered(
        self, samples: DataFrame, cells: DataFrame | None = None
    ) -> None:
        """Like `write`, but skip the shuffle for samples already partitioned by `gather` or by cell."""
        if not folders.exists(self.spark, self.root):
            self._create(samples)
        elif cells is None:
            self._save(samples, "overwrite")
        else:
            cell_keys = workspace.repartition_by_keys(
                cells.select(*self.key), *self.key
            ).distinct()
            cell_files = cell_keys.withColumn(
                "earlier", files.list_folder_entries(self._location())
            )
            existing_cells = workspace.materialize_table(
                cell_files.where("size(earlier) > 0")
            )
            self._save(samples, "overwrite")
            if not existing_cells.isEmpty():
                is_stale = arrays_overlap(
                    "earlier", files.list_folder_entries(self._location())
                )
                self._empty(workspace.materialize_table(existing_cells.where(is_stale)))
        logger.info("wrote cells to %s", self.root)

    def read(self, *key_values: str | int) -> DataFrame:
        """Read the whole store, or the dataset, batch or cell matching a key prefix.

        Only the matching directory is listed and scanned.
        """
        path = self.folder(*key_values)
        if folders.exists(self.spark, path):
            df = folders.read_tree(
                self.spark, path, "parquet", schema=to_ddl(self._schema)
            )
        else:
            df = conform_to_schema(self.spark.range(0), self._schema)
        return df.where("sample_idx IS NOT NULL")

    def folder(self, *key_values: str | int) -> str:
        """Return the directory of the dataset, batch or cell matching a key prefix."""
        if len(key_values) > len(self.key):
            raise ValueError(f"a cell is named by {', '.join(self.key)}")
        if not key_values:
            return self.root
        literals = dict(zip(self.key, map(lit, key_values)))
        labels = (
            self.spark.sql("VALUES (0)")
            .withColumns(literals)
            .select([*map(folder_label, literals)])
        )
        segments = [
            f"{column}={quote(label, safe=' +()')}"
            for column, label in zip(self._folder_columns, labels.first())
        ]
        return "/".join([self.root, *segments])

    @property
    def _schema(self) -> dict[str, str]:
        return {**self.key, **self.columns}

    @property
    def _folder_columns(self) -> list[str]:
        return [f"{name}_dir" for name in self.key]

    def _with_labels(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            dict(zip(self._folder_columns, map(folder_label, self.key)))
        )

    def _create(self, df: DataFrame) -> None:
        if small_files.can_write_with_arrow(self.spark, self.root):
            conformed_df = conform_to_schema(df, self._schema)
            partition_path = self._relative_folder()
            small_files.write_partitioned(
                conformed_df, self.root, [*self.key], "sample_idx", partition_path
            )
        else:
            self._save(df, "append")

    def _save(self, df: DataFrame, mode: str) -> None:
        (
            self._with_labels(conform_to_schema(df, self._schema))
            .sortWithinPartitions(*self._folder_columns, "sample_idx")
            .write.partitionBy(*self._folder_columns)
            .options(
                partitionOverwriteMode="dynamic",
                **folders.get_small_file_options(self.spark),
            )
            .parquet(self.root, mode=mode)
        )

    def _relative_folder(self) -> Column:
        """Return each row's relative partition path. `#` is the only label character Spark escapes."""
        labels = [
            replace(folder_label(name), lit("#"), lit("%23")) for name in self.key
        ]
        segments = [
            concat(lit(f"{column}="), coalesce(label, lit(_NULL_LABEL)))
            for column, label in zip(self._folder_columns, labels)
        ]
        return concat_ws("/", *segments)

    def _location(self) -> Column:
        root = lit(folders.qualify_path(self.spark, self.root))
        return concat_ws("/", root, self._relative_folder())

    def _empty(self, cells: DataFrame) -> None:
        """Truncate each cell's partition to a single empty Parquet file.

        Dynamic partition overwrite only replaces partitions that receive rows. Each cell is first
        overwritten with a placeholder row, which `read` filters out, and that file is then replaced.
        """
        if cells.isEmpty():
            return
        self._save(cells.select(*self.key), "overwrite")
        empty_table = to_arrow_schema(
            StructType.fromDDL(to_ddl(self._schema))
        ).empty_table()

        def replace_placeholders(cell: dict) -> list:
            file_system, folder = files.resolve(cell["location"])
            placeholders = [
                e
                for e in files.entries(cell["location"])
                if e.base_name != _EMPTY_FILE_NAME
            ]
            pq.write_table(
                empty_table, f"{folder}/{_EMPTY_FILE_NAME}", filesystem=file_system
            )
            for placeholder in placeholders:
                file_system.delete_file(placeholder.path)
            return []

        locations = workspace.repartition_by_keys(
            cells.select(self._location().alias("location")), "location"
        )
        files.flat_map_rows(
            locations, replace_placeholders, {"location": "string"}
        ).count()
