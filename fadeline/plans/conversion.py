"""Jobs that convert raw laboratory data and write it to the unified cell store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fadeline import folders
from fadeline.analytics import curves, holdings, stores
from fadeline.conversion.archiving import write_archive
from fadeline.conversion.ingest import ingest_folders
from fadeline.conversion.publish import publish, publish_uploads, get_cell_store
from fadeline.conversion.reexports import ReexportStore, publish_first_and_last_versions
from fadeline.conversion.resume import ResumableConversion
from fadeline.datasets import fleet, live
from fadeline.datasets.selection import Choice, Selection
from fadeline.operators.deliveries import split_by_arrival
from fadeline.operators.lookups import join_cell_attributes
from fadeline.schema import CELL_NAMES, COMMON_COLUMNS
from fadeline.sinks.cell_store import CellStore
from fadeline.sources.tables import TABLE_COLUMNS, Tables, unify_archive
from fadeline.sources.uploads import read_uploads
from fadeline.workspace import resolve_output_dir

# Selections for a trial run covering every layout: whole batches first, then individual cells.
PILOT_SELECTIONS = (
    (
        "control/Dataset_1_NCA_battery",
        "clock/Batch-2",
        "operation/Group_2",
        "batch/2018-04-12",
    ),
    (
        "control/Dataset_1_NCA_battery/1.5C_unit-1",
        "status/all/1.5C_unit-1",
        "batch/2017-05-12/#1",
        "batch/2017-05-12/#9",
    ),
)

# Cells to spot-check after a conversion: one that uses the drift rule and one that was stitched.
SPOT_CHECKS = ("control/Dataset_3_NCM_NCA_battery/T25-07_1-#0", "batch/2017-05-12/#1")


def convert_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    datasets: Sequence[str] = fleet.DATASETS,
) -> DataFrame:
    """Convert every batch of the chosen datasets into one store and return its manifest.

    The store is written to `<output>/samples`. The manifest has one row per stored cell with counts
    of samples, discharge samples, temperature readings and cycles, plus its cycle range and maximum
    capacity. A rerun overwrites the cells that it processes.
    """
    raw_datasets = fleet.from_tables(Tables(spark, data_dir), datasets)
    return holdings.build_store_manifest(
        publish(spark, raw_datasets, resolve_output_dir(spark, output)).read()
    )


def convert_raw_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    datasets: Sequence[str] = fleet.DATASETS,
    roots: Sequence[str] = (),
    only: Sequence[Choice] = (),
) -> DataFrame:
    """Convert folders of CSV, pickle and MAT files into one store and return its manifest.

    Equivalent to `convert_all_datasets`, but reads the laboratories' original files. Each dataset
    is read from `<data_dir>/<name>` unless `roots` overrides its path, e.g. `clock=/data/lab-2`.
    `only` restricts the run to specific batches or cells, e.g. `clock/Batch-1`. The files are first
    ingested into `<output>/tables`, which the audit jobs can also read.
    """
    root_overrides = dict(root.split("=", 1) for root in roots)
    if unexpected := set(root_overrides) - set(datasets):
        raise ValueError(
            f"roots are given for datasets that are not run: {sorted(unexpected)}"
        )
    for folder in root_overrides.values() or [data_dir]:
        if not folders.exists(spark, folder):
            raise FileNotFoundError(folder)
    output = resolve_output_dir(spark, output)
    selection = Selection(only or datasets)
    dataset_paths = {
        name: root_overrides.get(name, f"{data_dir}/{name}")
        for name in selection.among(datasets)
    }
    if dataset_paths:
        tables = ingest_folders(
            spark, dataset_paths, output, selection if only else None
        )
        raw_datasets = fleet.from_tables(tables, dataset_paths)
        publish(
            spark,
            fleet.select(raw_datasets, selection) if only else raw_datasets,
            output,
        )
    return holdings.build_store_manifest(get_cell_store(spark, output).read())


def convert_selected_cells(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only: Sequence[Choice] = (),
) -> DataFrame:
    """Convert selected batches or cells into a store, leaving its other cells unchanged.

    `only` takes selectors such as `clock/Batch-2` or `batch/2017-05-12/#1`. If it is empty, the
    `PILOT_SELECTIONS` are converted sequentially. A continued cell includes its later cycles from
    any batch; an excluded or unknown cell yields no rows. Returns the manifest of the whole store.
    """
    output = resolve_output_dir(spark, output)
    tables = Tables(spark, data_dir)
    for selection in map(Selection, [only] if only else PILOT_SELECTIONS):
        if raw_datasets := fleet.from_tables(tables, selection.among(fleet.DATASETS)):
            publish(spark, fleet.select(raw_datasets, selection), output)
    return holdings.build_store_manifest(get_cell_store(spark, output).read())


def inspect_stored_cells(
    spark: SparkSession,
    data_dir: str,
    cells: Sequence[Choice] = SPOT_CHECKS,
    cycle_number: int = 2,
) -> DataFrame:
    """Return one cycle and the capacity fade of selected cells, read directly from the store.

    If `data_dir` is a conversion output, only the selected cells are read. If it contains raw
    tables instead, those cells are first converted into a separate store. Emits a warning naming
    each cell that is missing the cycle.
    """
    selection = Selection(cells)
    store = get_cell_store(spark, data_dir)
    tables = Tables(spark, data_dir)
    if not folders.exists(spark, store.root):
        if raw_datasets := fleet.from_tables(tables, selection.among(fleet.DATASETS)):
            store = publish(
                spark, fleet.select(raw_datasets, selection), resolve_output_dir(spark)
            )
    return stores.inspect_cells(store, selection, cycle_number)


def compare_cell_stores(
    spark: SparkSession,
    data_dir: str,
    against: str = "",
    key: Sequence[str] = CELL_NAMES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Report which cycles were added, removed or changed between two conversions.

    `data_dir` is the newer conversion output and `against` is the older one; `key` lists the string
    columns that identify a cell. If `against` is empty, `data_dir` is read as an inbox, and the
    first and last readable versions of each file are compared.
    """
    if against:
        key_schema = dict.fromkeys(key, "string")
        old_store, new_store = (
            get_cell_store(spark, output, key_schema) for output in (against, data_dir)
        )
        for store in (old_store, new_store):
            if not folders.exists(spark, store.root):
                raise FileNotFoundError(store.root)
    else:
        old_store, new_store = publish_first_and_last_versions(
            read_uploads(spark, data_dir), resolve_output_dir(spark)
        )
    return stores.compare_stores(old_store, new_store, tolerance)


def convert_control_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert set-point cycler logs, labelling four stages and dropping abnormal cycles.

    Returns the stored samples of the cycles that pass `control_cycle_verdicts`. `sample_idx` is
    the line number, time is relative to the cycle's first non-null time, and capacity is the sum of
    the two capacity counters.
    """
    return _convert_dataset(spark, data_dir, output, "control")


def convert_clock_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert nested cycles with wall-clock timestamps, using four stages and no quality gates.

    Returns the stored samples. Time is relative to the cycle's first timestamp, ignoring daylight
    saving. A cycle with mismatched array lengths or a malformed timestamp is quarantined, leaving a
    gap in the cycle numbers.
    """
    return _convert_dataset(spark, data_dir, output, "clock")


def convert_status_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert maps of cycle tables with status text, dropping interrupted cycles.

    Returns the stored samples. Any status that does not mention 'discharge' is labelled as charge,
    including rests. A valid cycle has at least one time step and no gap of 600 s or more.
    """
    return _convert_dataset(spark, data_dir, output, "status")


def convert_operation_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert sequences of operations into cycles, integrating current to compute capacity.

    Returns the stored samples of the cycles that have a charge, a discharge and no gap of 600 s or
    more. Time resets for each operation. Operations with mismatched array lengths are quarantined.
    """
    return _convert_dataset(spark, data_dir, output, "operation")


def convert_batch_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert multi-cell batches, stitching continued cells and excluding known-bad ones.

    Returns the stored samples of the cycles that have a charge, a discharge and no gap of an hour
    or more. Capacity resets to zero in each stage. Cycles with mismatched array lengths are
    quarantined.
    """
    return _convert_dataset(spark, data_dir, output, "batch")


def convert_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert uploaded CSV logs from an inbox table or a folder of files.

    Each upload is one cell, converted as a control log and keyed by `upload_id`. An invalid
    encoding, header, line or number causes the entire file to be quarantined.
    """
    return _convert_files(spark, data_dir, output, ["control"])


def convert_pickle_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert uploaded pickles from an inbox table or a folder without executing their code.

    Each upload is one cell of the `status` dataset, keyed by `upload_id`. The entire file is
    quarantined if it is truncated, has an unexpected layout or references a disallowed class.
    """
    return _convert_files(spark, data_dir, output, ["status"])


def convert_mat_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert uploaded MAT files in either per-cell layout from an inbox table or a folder.

    Each upload under `clock/` or `operation/` is one cell of that dataset, keyed by `upload_id`.
    Unreadable files and invalid records are quarantined.
    """
    return _convert_files(
        spark, data_dir, output, ["clock", "operation"], ["temperature", "type"]
    )


def convert_custom_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert live cycler messages, a dataset defined entirely by a conversion profile.

    Each channel is one cell. Returns the stored samples of its complete, uninterrupted cycles.
    """
    feed = Tables(spark, data_dir).read("live_feed")
    store = get_cell_store(spark, resolve_output_dir(spark, output), live.CHANNEL_KEY)
    store.write(
        live.PROFILE.convert(feed, [*live.CHANNEL_KEY]),
        feed.select(*live.CHANNEL_KEY).distinct(),
    )
    return store.read().select(*live.CHANNEL_KEY, *COMMON_COLUMNS, "temperature")


def resume_conversion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_batches: str = "Dataset_1_NCA_battery",
    datasets: Sequence[str] = ("control",),
    cells_per_wave: int = 10_000,
) -> DataFrame:
    """Convert datasets in two runs: batches matching `first_batches`, then the remaining cells.

    The second run relies only on the progress saved in `<output>/finished`, as in crash recovery.
    Cells are committed in chunks of `cells_per_wave`, so an interruption loses at most one chunk.
    Returns each cell with the run that completed it and its stored sample and cycle counts. The
    `dataset` column is included only when multiple datasets are converted.
    """
    raw_datasets = fleet.from_tables(Tables(spark, data_dir), datasets)
    conversion = ResumableConversion(spark, resolve_output_dir(spark, output))
    conversion.run(raw_datasets, col("batch").contains(first_batches), cells_per_wave)
    conversion.run(raw_datasets, cells_per_wave=cells_per_wave)
    return (
        conversion.report()
        if len(raw_datasets) > 1
        else conversion.report().drop("dataset")
    )


def replace_reexported_cells(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Upsert inbox files into a store incrementally, keeping each cell's latest version.

    Cells are keyed by file path. Returns each cell's final stored upload, its number of readable
    versions, and its stored sample and cycle counts.
    """
    store = ReexportStore(spark, resolve_output_dir(spark, output))
    for delivery in split_by_arrival(
        read_uploads(spark, data_dir), "upload_id", deliveries
    ):
        store.apply(delivery)
    return store.report()


def write_cell_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive unchanged to a per-cell store and return its control totals.

    The totals, one row per cell, are computed by reading the store back. Samples with no matching
    catalogue entry have no cell name and are dropped.
    """
    tables = Tables(spark, data_dir)
    cell_names = tables.read("archive_cells").select("cell_id", *CELL_NAMES)
    root = f"{resolve_output_dir(spark, output)}/archive"
    store = CellStore(spark, root, columns=TABLE_COLUMNS["archive_samples"])
    store.write(
        join_cell_attributes(tables.read("archive_samples"), cell_names), cell_names
    )
    return holdings.compute_store_checksums(unify_archive(store.read()))


def build_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an archive of converted cells for use as input to any analysis job.

    `data_dir` is either a conversion output or a folder of raw tables to convert first.
    A rerun appends new cells. Returns the catalogue, including each cell's `cell_id`.
    """
    store = get_cell_store(spark, data_dir)
    if folders.exists(spark, store.root):
        samples = store.read()
    else:
        samples = fleet.convert(fleet.from_tables(Tables(spark, data_dir)))
    catalogue = write_archive(samples, resolve_output_dir(spark, output)).catalogue()
    return catalogue.select("cell_id", *CELL_NAMES, "nominal_ah", "holdout")


def raw_to_capacity_fade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's capacity fade directly from the raw records of all datasets.

    Writes no output. Returns the discharge capacity of every cycle that passes its dataset's
    quality gates.
    """
    samples = fleet.convert(fleet.from_tables(Tables(spark, data_dir)))
    return curves.capacity_fade(samples, CELL_NAMES, {"n_discharge": count("*")})


def _convert_dataset(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    [dataset] = fleet.from_tables(Tables(spark, data_dir), [name])
    stored_samples = publish(spark, [dataset], resolve_output_dir(spark, output)).read(
        name
    )
    return stored_samples.select(
        "batch", "cell_name", *COMMON_COLUMNS, *dataset.extra_columns
    )


def _convert_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    layouts: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    store = publish_uploads(
        read_uploads(spark, data_dir), layouts, resolve_output_dir(spark, output)
    )
    return store.read().select("upload_id", *COMMON_COLUMNS, *extra_columns)
