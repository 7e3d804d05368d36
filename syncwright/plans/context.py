"""Run parameters shared by the jobs: the run's clock, user and run id.

A job stamps audit rows with one time and one user per run, read once and passed
as literals, so every row of a run agrees and a rerun reproduces them. The
defaults below are a fixed replay point just after the month the bundled feeds
cover (March 2024); production callers pass the real clock and login.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLAY_NOW = datetime(2024, 4, 1, 0, 0, 0)
REPLAY_USER = "etl"
REPLAY_RUN_ID = "2024-04-01"
# Point in the feeds' span used by the as-of replicas when no moment is given.
REPLAY_AS_OF = datetime(2024, 3, 15, 12, 0, 0)
# Client whose accounts the sample rate update touches, and the new rate text.
SAMPLE_CLIENT = 3
SAMPLE_RATE = "0.23"
# Type (as the sample statement spells it) and rate of the accounts opened for every client.
NEW_ACCOUNT_TYPE = "Temorary"
NEW_ACCOUNT_RATE = "4.33"
# Date of the appointments that a reload of the source gives every customer.
RELOAD_DATE = "2021-09-23"


def stamp(moment: datetime) -> Column:
    """A zone-free timestamp literal (TIMESTAMP_NTZ), independent of any session time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


@dataclass(frozen=True)
class RunContext:
    now: datetime = REPLAY_NOW
    user: str = REPLAY_USER
    run_id: str = REPLAY_RUN_ID

    @property
    def now_col(self) -> Column:
        return stamp(self.now)

    @property
    def user_col(self) -> Column:
        return F.lit(self.user)
