"""Dataset `operation`: a list of charges, discharges and other operations per cell.

The source has neither cycle numbers nor capacities. Each charge starts a cycle, capacity is
integrated from the current, and time resets with every operation rather than every cycle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, when

from fadeline.datasets.base import RowPerFileDataset
from fadeline.datasets.profile import Profile
from fadeline.functions import vectors
from fadeline.operators import capacity, gates, nested, stages, timebase
from fadeline.operators.windows import running_frame

VECTORS = ("time_s", "voltage_v", "current_a", "temperature_c")

# The operation types that belong to a cycle; impedance sweeps and anything else are ignored.
CYCLING_TYPES = ("charge", "discharge")

PROFILE = Profile(
    columns={
        "type": "op_type",
        "time": "time_s",
        "started": "first_time",
        "voltage": "voltage_v",
        "current": "current_a",
        "temperature": "temperature_c",
    },
    stage_rule=stages.from_operation_type,
    time_rule=timebase.since_record_start,
    gates=(gates.charged_and_discharged(), gates.continuous()),
    capacity_rule=capacity.from_current_integral,
)


class OperationCells(RowPerFileDataset):
    """One row per file, with a nested `operations` array."""

    name = "operation"
    extra_columns = ("temperature", "type")
    profile = PROFILE
    inherited = ("cycle_number", "op_type")

    @staticmethod
    def records(content: DataFrame) -> DataFrame:
        """Explode the operations and assign a `cycle_number` to each usable one.

        Discharges before the first charge belong to cycle 0.
        """
        is_cycling = coalesce(col("op_type").isin(*CYCLING_TYPES), lit(False))
        n_charges = expr("count_if(usable AND op_type = 'charge')")
        cycle_number = n_charges.over(
            running_frame(nested.file_window("record_pos"))
        ).cast("int")
        return (
            content.select("*", posexplode("operations").alias("record_pos", "record"))
            .select("*", "record.op_type", "record.readings.*")
            .transform(nested.with_vector_lengths, VECTORS)
            .withColumn("fault", when(is_cycling, col("fault")))
            .withColumn("usable", is_cycling & expr("fault IS NULL AND longest > 0"))
            .withColumn("cycle_number", when(col("usable"), cycle_number))
            .transform(nested.with_zipped_readings, VECTORS)
        )


def index_operations(content: DataFrame) -> DataFrame:
    """Return each operation's index, type, sample count, `used` flag and cycle number."""
    return OperationCells.records(content).select(
        "file_id",
        col("record_pos").alias("op_idx"),
        "op_type",
        vectors.length("time_s").alias("n_samples"),
        col("usable").alias("used"),
        "cycle_number",
    )
