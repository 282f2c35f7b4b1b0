"""Column-level helpers shared by the analyses."""

from cohortlens.functions.ratios import ratio
from cohortlens.functions.timeparts import EPOCH, hour_of_day, lookback_start, to_timestamp_ntz

__all__ = ["EPOCH", "hour_of_day", "lookback_start", "ratio", "to_timestamp_ntz"]
