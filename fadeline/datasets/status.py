"""Dataset `status`: a map from cycle number to a table of samples with a status string.

There are no rest stages, and interrupted cycles are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit, posexplode

from fadeline.datasets.base import RowPerFileDataset
from fadeline.datasets.profile import Profile
from fadeline.functions import vectors
from fadeline.operators import gates, stages, timebase

PROFILE = Profile(
    columns={
        "time": "time_s",
        "started": "first_time",
        "voltage": "voltage_v",
        "current": "current_ma",
        "capacity": "capacity_mah",
    },
    units={"current": "mA", "capacity": "mAh"},
    stage_rule=stages.from_status_text,
    time_rule=timebase.since_record_start,
    gates=(gates.continuous(),),
)


class StatusCells(RowPerFileDataset):
    """One row per file, with a nested `cycles` map.

    Each sample is stored as a struct, so vector length mismatches cannot occur.
    """

    name = "status"
    profile = PROFILE
    record_order = ("cycle_number", "record_pos")

    @staticmethod
    def records(content: DataFrame) -> DataFrame:
        entries = posexplode("cycles").alias("record_pos", "cycle_number", "readings")
        return content.select("*", entries).withColumns(
            {
                "first_time": get("readings", 0)["time_s"],
                "longest": vectors.length("readings"),
                "usable": lit(True),
            }
        )
