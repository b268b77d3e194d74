"""Data quality gates that keep or drop whole cycles.

A gate is a predicate on a cycle's metrics. Every gate is evaluated on every cycle, a null result
counts as a failure, and the remaining cycles are not renumbered.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import equal_null, expr, lag, lit

from fadeline.operators.timebase import time_step
from fadeline.operators.windows import cycle_window, unbounded_frame
from fadeline.schema import CHARGE, DISCHARGE

# A gap of at least this many seconds between samples means the test was interrupted.
INTERRUPTION_S = 600

# Charge, rest, discharge, rest.
RUNS_PER_CYCLE = 4

CYCLE_METRICS = {
    "n_samples": "count(*)",
    "n_runs": "count_if(opens_run)",
    "max_gap": "max(step_s)",
    "charged": f"bool_or(charge_stage = {CHARGE})",
    "discharged": f"bool_or(charge_stage = {DISCHARGE})",
}


@dataclass(frozen=True)
class QualityGate:
    """A named SQL predicate on `CYCLE_METRICS` that a cycle must satisfy."""

    name: str
    condition: str

    def passes(self) -> Column:
        """Return the condition as a boolean column, treating null as false."""
        return expr(f"coalesce({self.condition}, false)")


def continuous(limit_s: float = INTERRUPTION_S) -> QualityGate:
    """Require the largest time step to be strictly below `limit_s`. Cycles with no steps fail."""
    return QualityGate("gap", f"max_gap < double('{limit_s}')")


def charged_and_discharged() -> QualityGate:
    """Require both a charge and a discharge stage."""
    return QualityGate("stages", "charged AND discharged")


def stage_runs(expected: int = RUNS_PER_CYCLE) -> QualityGate:
    """Require exactly `expected` runs of consecutive same-stage samples, in any order."""
    return QualityGate("stages", f"n_runs = {expected:d}")


def with_steps(
    samples: DataFrame,
    cell: Sequence[str],
    clock: str = "time",
    drop_repeats: bool = False,
) -> DataFrame:
    """Add the lag-based columns required by the cycle metrics.

    `step_s` is the signed change in `clock` since the cycle's previous sample. `opens_run` is true on
    a cycle's first sample and at each stage change. `drop_repeats` deduplicates in the same pass.
    """
    window = cycle_window(cell)
    step_cols = {
        "step_s": time_step(window, clock),
        "opens_run": ~equal_null("charge_stage", lag("charge_stage").over(window)),
    }
    if not drop_repeats:
        return samples.withColumns(step_cols)
    step_cols["repeated"] = equal_null("sample_idx", lag("sample_idx").over(window))
    return samples.withColumns(step_cols).filter("NOT repeated")


def measure_cycles(
    stepped: DataFrame, cell: Sequence[str], extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate `with_steps` output into per-cycle metrics plus any `extra` aggregates."""
    metrics = [
        expr(f"{aggregate} AS {name}") for name, aggregate in CYCLE_METRICS.items()
    ]
    extra_metrics = [aggregate.alias(name) for name, aggregate in (extra or {}).items()]
    return stepped.groupBy(*cell, "cycle_number").agg(*metrics, *extra_metrics)


def judge(cycle_metrics: DataFrame, gates: Sequence[QualityGate]) -> DataFrame:
    """Evaluate the gates on cycle metrics, adding `keep` and `failed_<name>` for each gate name."""
    failure_flags = {
        f"failed_{name}": ~_all_pass([gate for gate in gates if gate.name == name])
        for name in dict.fromkeys(gate.name for gate in gates)
    }
    return cycle_metrics.withColumns({**failure_flags, "keep": _all_pass(gates)})


def filter_valid_cycles(
    stepped: DataFrame, cell: Sequence[str], gates: Sequence[QualityGate]
) -> DataFrame:
    """Filter `with_steps` output to the samples of cycles that pass every gate.

    The metrics are computed as window aggregates, so the samples are read and shuffled only once.
    """
    window = unbounded_frame(cycle_window(cell))
    metrics = {
        name: expr(aggregate).over(window) for name, aggregate in CYCLE_METRICS.items()
    }
    return stepped.withColumns(metrics).filter(_all_pass(gates))


def _all_pass(gates: Sequence[QualityGate]) -> Column:
    return reduce(and_, [gate.passes() for gate in gates]) if gates else lit(True)
