"""Resolve continuation chains: tests that were interrupted and resumed as new records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from fadeline import workspace
from fadeline.analytics.curves import capacity_fade
from fadeline.operators.lookups import look_up


def resolve_continuation_chains(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find each record's root cell and its cycle number offset within the chain.

    Uses pointer jumping: each iteration replaces a record's ancestor pointer with that ancestor's
    pointer, so a chain of n records takes about log2(n) joins. Depths within a chain are
    contiguous, so once an iteration resolves no new records, the remaining ones must belong to or
    descend from a circular reference. Their results are null.
    """
    records = workspace.materialize(_init_ancestor_pointers(samples, catalogue))
    is_unresolved = col("root_cell_id").isNull()
    prev_n_unresolved = None
    n_unresolved = records.filter(is_unresolved).count()
    while n_unresolved not in (0, prev_n_unresolved):
        records = workspace.materialize(_jump_pointers(records))
        prev_n_unresolved = n_unresolved
        n_unresolved = records.filter(is_unresolved).count()

    offset = when(~is_unresolved, col("cycles") - col("length"))
    return records.select(
        "cell_id",
        "root_cell_id",
        when(~is_unresolved, col("depth")).cast("int").alias("depth"),
        offset.alias("cycle_offset"),
        (offset + col("length")).alias("last_cycle"),
    )


def compute_chained_capacity_fade(
    samples: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute each physical cell's capacity fade across all records in its chain.

    `age_cycles` is the cumulative cycle number across records. If a chain branches, only the path
    with the highest final cycle is `on_main_path`, so ages on that path are unique. Root and age
    are null for records that have circular ancestry or are missing from the catalogue.
    """
    chains = _flag_main_path(resolve_continuation_chains(samples, catalogue), catalogue)
    age = (col("cycle_offset") + col("cycle_number")).alias("age_cycles")
    fade = look_up(capacity_fade(samples), chains, "left").fillna(
        {"on_main_path": False}
    )
    return fade.select(
        "root_cell_id", "cell_id", "cycle_number", age, "capacity", "on_main_path"
    )


def _flag_main_path(chains: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Flag the record with the highest `last_cycle` per root, along with its ancestors.

    Ties go to the higher `cell_id`. Flags propagate by pointer jumping, which doubles the distance
    covered in each iteration.
    """
    resolved = chains.filter("root_cell_id IS NOT NULL")
    path_end_id = F.max(struct("last_cycle", "cell_id"))["cell_id"].alias("cell_id")
    main_path = resolved.groupBy("root_cell_id").agg(path_end_id).select("cell_id")
    pointers = catalogue.join(resolved.filter("depth > 0"), "cell_id", "semi")
    pointers = pointers.selectExpr("cell_id", "continues_cell_id AS ancestor")
    for _ in range((resolved.agg(F.max("depth")).first()[0] or 0).bit_length()):
        ancestors = pointers.join(main_path, "cell_id", "semi").select("ancestor")
        main_path = workspace.materialize(main_path.union(ancestors))
        next_hops = pointers.toDF("ancestor", "beyond")
        pointers = pointers.join(next_hops, "ancestor").selectExpr(
            "cell_id", "beyond AS ancestor"
        )
        pointers = workspace.materialize(pointers)
    flagged = chains.join(
        main_path.withColumn("on_main_path", lit(True)), "cell_id", "left"
    )
    return workspace.materialize_table(flagged)


def _init_ancestor_pointers(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Set `root_cell_id` for root records, and point `ancestor` to the parent for all others.

    `depth` is the number of links to the ancestor. `cycles` is the sum of record lengths along
    that path, excluding the ancestor.
    """
    lengths = samples.groupBy("cell_id").agg(
        F.max("cycle_number").cast("bigint").alias("length")
    )
    catalogue_ids = catalogue.select(col("cell_id").alias("ancestor"))
    # Records without a parent join to themselves to avoid skew from null join keys.
    join_key = coalesce("continues_cell_id", "cell_id")
    is_root = col("continues_cell_id").isNull() | col("ancestor").isNull()
    return (
        catalogue.select("cell_id", "continues_cell_id")
        .join(catalogue_ids, join_key == col("ancestor"), "left")
        .join(lengths, "cell_id", "left")
        .fillna(0, "length")
        .select(
            "cell_id",
            "length",
            when(is_root, col("cell_id")).alias("root_cell_id"),
            when(~is_root, col("ancestor")).alias("ancestor"),
            (~is_root).cast("bigint").alias("depth"),
            col("length").alias("cycles"),
        )
    )


def _jump_pointers(records: DataFrame) -> DataFrame:
    """Replace each record's pointer with its ancestor's. Resolved records join to themselves."""
    join_condition = expr("coalesce(own.ancestor, own.cell_id) = up.cell_id")
    return (
        records.alias("own")
        .join(records.alias("up"), join_condition)
        .selectExpr(
            "own.cell_id",
            "own.length",
            "up.root_cell_id",
            "up.ancestor",
            "own.depth + nvl2(own.ancestor, up.depth, 0) AS depth",
            "own.cycles + nvl2(own.ancestor, up.cycles, 0) AS cycles",
        )
    )
