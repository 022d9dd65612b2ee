"""Parameters of one refresh run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting clock used when a caller does not pass one: midnight UTC at the start of 2027.
DEFAULT_NOW = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Length of the trailing analysis period in days.
PERIOD_DAYS = 180


@dataclass(frozen=True)
class RunParams:
    """The clock and identity of a refresh.

    ``as_of`` closes the trailing analysis period, ``now`` stamps stored rows and drives
    alert cooldown, and ``run_id`` makes stored ids deterministic so that a retried run
    writes the same rows again instead of new ones.
    """

    now: dt.datetime = DEFAULT_NOW
    as_of: dt.date | None = None
    run_id: str | None = None
    force: bool = False
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        now = self.now
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
            object.__setattr__(self, "now", now)
        if self.as_of is None:
            object.__setattr__(self, "as_of", now.astimezone(dt.timezone.utc).date())
        if self.run_id is None:
            object.__setattr__(self, "run_id", "run-" + now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ"))

    @property
    def period_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=PERIOD_DAYS)

    @property
    def last_day(self) -> Column:
        """The last day of the analysis period as a column."""
        return F.lit(self.as_of)

    @property
    def first_day(self) -> Column:
        return F.date_sub(self.last_day, PERIOD_DAYS)

    @property
    def now_utc(self) -> dt.datetime:
        """``now`` as an aware UTC datetime; Spark turns an aware datetime into the same
        instant whatever the session or process time zone."""
        return self.now.astimezone(dt.timezone.utc)
