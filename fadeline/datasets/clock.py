"""Dataset `clock`: a list of cycles per cell, each with parallel arrays and wall-clock timestamps.

Cycles are numbered by their list position. No quality checks are applied to them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, exists, isnull, posexplode, transform, when

from fadeline.datasets.base import RowPerFileDataset
from fadeline.datasets.profile import Profile
from fadeline.functions.clocks import parse_stamp
from fadeline.operators import nested, stages, timebase

VECTORS = ("system_time", "voltage_v", "current_a", "temperature_c", "capacity_ah")
BAD_TIMESTAMP = "bad_stamp"

PROFILE = Profile(
    columns={
        "time": "system_time",
        "started": "first_time",
        "voltage": "voltage_v",
        "current": "current_a",
        "capacity": "capacity_ah",
        "temperature": "temperature_c",
    },
    stage_rule=stages.from_current_split,
    time_rule=timebase.since_record_start,
)


class ClockCells(RowPerFileDataset):
    """A dataset with one row per file and a nested `cycles` array."""

    name = "clock"
    extra_columns = ("temperature",)
    profile = PROFILE

    @staticmethod
    def records(content: DataFrame) -> DataFrame:
        has_bad_timestamp = exists("system_time", lambda timestamp: timestamp.isNull())
        return (
            content.select("*", posexplode("cycles").alias("record_pos", "record"))
            .selectExpr("*", "record.*", "record_pos + 1 AS cycle_number")
            .transform(nested.with_vector_lengths, VECTORS)
            .withColumn("system_time", transform("system_time", parse_stamp))
            .withColumn(
                "fault", coalesce("fault", when(has_bad_timestamp, BAD_TIMESTAMP))
            )
            .withColumn("usable", isnull("fault"))
            .transform(nested.with_zipped_readings, VECTORS)
        )
