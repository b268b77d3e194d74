"""Select the cell files to convert from a listing of the raw data directory.

Expected directory layout:

    control|clock|operation/<batch>/<cell>.<extension>
    status/<cell>.pkl
    batch/<name>.mat
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    get,
    lit,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from fadeline.functions import paths
from fadeline.schema import CELL_NAMES

# Expected number of path segments for each dataset's cell files.
PATH_DEPTHS = {"control": 3, "clock": 3, "status": 2, "operation": 3, "batch": 2}

# Datasets whose directories also contain notes, so only MAT files are candidates.
MAT_ONLY_DATASETS = ("operation", "batch")

# Start dates of the known multi-cell batches, as they appear in file names.
BATCH_DATES = ("2017-05-12", "2017-06-30", "2018-04-12")

# Default batch name for datasets that have no batches.
SINGLE_BATCH = "all"


def batch_of_file(path: Column) -> Column:
    """Return a multi-cell file's batch name: the known date in its file name, or else its stem."""
    batch_date = paths.first_matching_label(
        paths.file_name(path), {date: date for date in BATCH_DATES}
    )
    return coalesce(batch_date, paths.file_stem(path))


def with_cell_names(listing: DataFrame) -> DataFrame:
    """Add the cell name columns parsed from `file_path`, and flag `candidate` files for conversion."""
    path = col("file_path")
    segments = split(path, "/")
    depth = size(segments)
    top_level_dir = get(segments, 0)
    dataset = when(top_level_dir.isin(*PATH_DEPTHS) & (depth > 1), top_level_dir)
    batch = (
        when(dataset == "status", SINGLE_BATCH)
        .when(dataset == "batch", batch_of_file(path))
        .when(dataset.isNotNull(), get(segments, depth - 2))
    )
    expected_depths = create_map(
        *[lit(item) for entry in PATH_DEPTHS.items() for item in entry]
    )
    is_candidate = (depth == try_element_at(expected_depths, dataset)) & (
        ~dataset.isin(*MAT_ONLY_DATASETS) | path.endswith(".mat")
    )
    return listing.withColumns(
        {
            "dataset": dataset,
            "batch": batch,
            "cell_name": when(dataset != "batch", paths.file_stem(path)),
            "candidate": coalesce(is_candidate, lit(False)),
        }
    )


def select_latest_files(listing: DataFrame) -> DataFrame:
    """Return the latest candidate file for each cell, breaking ties by highest `file_id`."""
    latest_file = F.max(struct("modified_at", "file_id", "file_path"))
    return (
        with_cell_names(listing)
        .filter("candidate")
        .groupBy(*CELL_NAMES)
        .agg(latest_file.alias("newest"))
        .select("newest.file_id", "newest.file_path", *CELL_NAMES)
    )


def work_list(listing: DataFrame) -> DataFrame:
    """Return every listed file with its cell names and whether it is `selected` for conversion."""
    selected_files = select_latest_files(listing).select(
        "file_id", lit(True).alias("selected")
    )
    return (
        with_cell_names(listing)
        .join(selected_files, "file_id", "left")
        .select(
            "file_id", *CELL_NAMES, coalesce("selected", lit(False)).alias("selected")
        )
    )
