"""Live cycler messages: an example of a dataset defined entirely by a profile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim, when

from fadeline.datasets.profile import Profile
from fadeline.operators import capacity, gates, stages
from fadeline.schema import CHARGE, DISCHARGE

CHANNEL_KEY = {"channel_id": "bigint"}
MESSAGE_KEY = ["channel_id", "seq_no"]


def stage_from_step_mode(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Derive the four stages from `step_mode`, ignoring case and surrounding spaces.

    Modes other than charge and discharge are treated as rest.
    """
    mode = trim("step_mode")
    activity = when(mode.rlike(r"(?i)\A(CC_CHG|CV_CHG)\z"), CHARGE).when(
        mode.rlike(r"(?i)\ACC_DCHG\z"), DISCHARGE
    )
    return stages.assign_stages_from_activity(samples, cell, activity)


PROFILE = Profile(
    columns={
        "sample_idx": "seq_no",
        "cycle_number": "cycle_index + 1",
        "time": "measured_at",
        "voltage": "voltage_mv",
        # The cycler reports the load, which is positive when discharging.
        "current": "-bigint(load_ma)",
        "temperature": "temperature_dc",
    },
    units={"voltage": "mV", "current": "mA", "temperature": "0.1 °C"},
    stage_rule=stage_from_step_mode,
    required=("cycle_number", "time"),
    has_repeats=True,
    gates=(gates.charged_and_discharged(), gates.continuous()),
    capacity_rule=capacity.from_current_integral,
)
