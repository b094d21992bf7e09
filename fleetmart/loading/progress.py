"""Track the days loaded into a warehouse folder, using metadata committed together with the data.

For each day, the customer dimension records the sequence number of the write that applied it. The
fact table records the same number once the day is fully loaded. If the two differ, the day's facts
still need loading, regardless of which job applied its customers or when.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from fleetmart.sources.warehouse import Warehouse


class StaleBatchError(ValueError):
    """Raised when a requested day is earlier than the latest loaded day."""


@dataclass(frozen=True)
class Progress:
    """Write sequence numbers per day, for customers (``applied``) and facts (``loaded``)."""

    applied: dict[date, int]
    loaded: dict[date, int]

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Progress":
        """Read load progress from the metadata of the customer dimension and the fact table."""

        def read_load_metadata(table: str) -> dict[date, int]:
            seq_by_day = warehouse.table(table).notes().get("loads", {})
            return {date.fromisoformat(day): seq for day, seq in seq_by_day.items()}

        return cls(
            read_load_metadata("customer_dim"), read_load_metadata("rentals_fact")
        )

    @property
    def unfinished(self) -> list[date]:
        """The days whose customers are applied but whose facts are missing or out of date."""
        return sorted(
            day for day, seq in self.applied.items() if self.loaded.get(day) != seq
        )

    def after_customers(self, days: Sequence[date]) -> dict:
        """Return the metadata for a write that applies the given days' customer changes."""
        next_seq = max(self.applied.values(), default=0) + 1
        return _build_load_metadata(self.applied | dict.fromkeys(days, next_seq))

    def after_facts(self, days: Sequence[date]) -> dict:
        """Return the metadata for a write that loads all facts for the given days."""
        return _build_load_metadata(
            self.loaded | {day: self.applied.get(day, 0) for day in days}
        )


def restatement_metadata() -> dict:
    """Return the metadata for a write that restates past totals, so that summaries are rebuilt."""
    return {"restatement": uuid.uuid4().hex}


def check_not_stale(watermark: date | None, days: Sequence[date]) -> None:
    """Raise ``StaleBatchError`` if any of the days is earlier than the watermark."""
    if watermark and days and min(days) < watermark:
        raise StaleBatchError(
            f"cannot load {min(days)}: the warehouse has reached {watermark}"
        )


def _build_load_metadata(seq_by_day: dict[date, int]) -> dict:
    return {"loads": {day.isoformat(): seq for day, seq in sorted(seq_by_day.items())}}
