"""Extension point for new datasets: a profile maps source samples to the unified schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fadeline.functions.numbers import finite, all_not_null, to_unified_unit
from fadeline.operators import timebase
from fadeline.operators.gates import (
    QualityGate,
    judge,
    filter_valid_cycles,
    measure_cycles,
    with_steps,
)
from fadeline.schema import SAMPLE_COLUMNS

# A rule takes the samples and the cell key columns, and sets one unified column.
Rule = Callable[[DataFrame, Sequence[str]], DataFrame]


def as_recorded(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Return the samples unchanged (no-op rule)."""
    return samples


@dataclass(frozen=True, kw_only=True)
class Profile:
    """Dataset-specific conversion settings, applied to data with one row per sample.

    Attributes:
        columns: Maps unified column names to SQL expressions. Source columns remain available to
            the rules, so a column that already has its unified name needs no entry.
            `sample_idx`, `cycle_number` and `time` must exist after the mapping.
        units: Source units of the columns that are not in s, V, A, Ah or °C.
        stage_rule: Sets `charge_stage`. Runs before any sample is dropped.
        required: Samples with a null in any of these columns are dropped.
        has_repeats: Whether the source may contain duplicate samples.
        time_rule: Converts `time` to elapsed time.
        gates: Quality gates that a cycle must pass.
        gap_clock: Time column that the gates use to measure gaps between samples.
        capacity_rule: Sets `capacity`. Runs last, on valid cycles only.
    """

    columns: Mapping[str, str]
    units: Mapping[str, str] = field(default_factory=dict)
    stage_rule: Rule
    required: Sequence[str] = ("cycle_number",)
    has_repeats: bool = False
    time_rule: Rule = timebase.since_cycle_start
    gates: Sequence[QualityGate] = ()
    gap_clock: str = "time"
    capacity_rule: Rule = as_recorded

    def project(self, raw: DataFrame) -> DataFrame:
        """Add the unified columns in unified units, replacing non-finite readings with null."""
        exprs = {name: expr(source) for name, source in self.columns.items()}
        for name, unit in self.units.items():
            exprs[name] = to_unified_unit(expr(self.columns.get(name, name)), unit)
        samples = raw.withColumns(exprs)
        float_columns = [
            name
            for name, sql_type in samples.dtypes
            if sql_type in ("float", "double")
            and (name in exprs or name in SAMPLE_COLUMNS)
        ]
        return samples.withColumns({name: finite(name) for name in float_columns})

    def label(self, raw: DataFrame, cell: Sequence[str]) -> DataFrame:
        """Return the usable samples with stage, elapsed time and step columns, before gating."""
        with_stage = self.stage_rule(self.project(raw), cell)
        with_time = self.time_rule(
            with_stage.filter(all_not_null(*self.required)), cell
        )
        return with_steps(
            with_time, cell, self.gap_clock, drop_repeats=self.has_repeats
        )

    def verdicts(
        self,
        raw: DataFrame,
        cell: Sequence[str],
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per cycle with its metrics, failed gates and `keep` flag.

        `passthrough_columns` are included in the output and must be constant within a cell.
        """
        group_key = list(dict.fromkeys([*cell, *passthrough_columns]))
        return judge(measure_cycles(self.label(raw, cell), group_key), self.gates)

    def convert(self, raw: DataFrame, cell: Sequence[str]) -> DataFrame:
        """Return the samples of cycles that pass every gate, with the unified columns added."""
        valid_samples = filter_valid_cycles(self.label(raw, cell), cell, self.gates)
        return self.capacity_rule(valid_samples, cell)
