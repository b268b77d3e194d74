"""Select datasets, batches and individual cells by name."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, lit

from fadeline.schema import CELL_NAMES

# A prefix of (dataset, batch, cell), as a tuple or a slash-separated string: "control/Batch-1/A7".
Choice = str | Sequence[str]


class Selection:
    """A set of cell key prefixes. Each name must match exactly, including case and whitespace."""

    def __init__(self, choices: Iterable[Choice]):
        prefixes = (
            item.split("/", 2) if isinstance(item, str) else item for item in choices
        )
        self.choices = list(dict.fromkeys(map(tuple, prefixes)))
        if not all(1 <= len(choice) <= len(CELL_NAMES) for choice in self.choices):
            raise ValueError(
                "a choice is a dataset, a dataset and batch, or those and a cell"
            )

    def among(self, datasets: Iterable[str]) -> list[str]:
        """Filter the dataset names to those referenced by the selection."""
        return [
            name
            for name in datasets
            if any(choice[0] == name for choice in self.choices)
        ]

    def matches(self) -> Column:
        """Build a predicate for rows whose cell key starts with any selected prefix."""
        predicate = lit(False)
        for depth in sorted({len(choice) for choice in self.choices}):
            prefixes = [
                lit(list(choice)) for choice in self.choices if len(choice) == depth
            ]
            predicate |= array(*CELL_NAMES[:depth]).isin(*prefixes)
        return predicate
