"""Run parameters of the vacancy model and of the report measures."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ReportWindow:
    """A reporting date window; both ends are included."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"report window ends before it starts: {self.first} > {self.last}")

    @property
    def end_exclusive(self) -> dt.date:
        return self.last + dt.timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


@dataclass(frozen=True)
class ModelSettings:
    """Parameters of one vacancy-model run.

    ``as_at`` is fixed once per run (``None`` means today's date, resolved when
    the settings are frozen with :meth:`resolved`).  The snapshot boundary
    ``S`` is the as-at date plus one day: open tenancies and voids are closed
    there.

    ``bucket_days`` is the width of the date buckets that the interval
    operators use to split a property's history into independent pieces, so
    that one property with a large share of all rows is still spread over many
    tasks.  ``prefix_length`` is the number of leading characters of the
    property ID used by the global vacancy numbering.
    """

    state: str = "VIC"
    as_at: dt.date | None = None
    bucket_days: int = 180
    prefix_length: int = 3
    targets: tuple[int, int] = (21, 48)
    run_time: dt.datetime | None = None

    def resolved(self) -> "ModelSettings":
        """Return a copy whose as-at date and run time are fixed values."""
        as_at = self.as_at or dt.date.today()
        run_time = self.run_time or dt.datetime.now().replace(microsecond=0)
        return ModelSettings(
            state=self.state,
            as_at=as_at,
            bucket_days=self.bucket_days,
            prefix_length=self.prefix_length,
            targets=self.targets,
            run_time=run_time,
        )

    @property
    def snapshot_end(self) -> dt.date:
        if self.as_at is None:
            raise ValueError("call resolved() before using the snapshot boundary")
        return self.as_at + dt.timedelta(days=1)

    @property
    def id_prefix(self) -> str:
        return self.state

    def with_state(self, state: str) -> "ModelSettings":
        return ModelSettings(
            state=state,
            as_at=self.as_at,
            bucket_days=self.bucket_days,
            prefix_length=self.prefix_length,
            targets=self.targets,
            run_time=self.run_time,
        )
