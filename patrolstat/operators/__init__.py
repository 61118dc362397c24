"""Reusable DataFrame operators."""

from patrolstat.operators.frequency import (
    count_by, frequency_report, nest_counts, report_entries_sorted,
)
from patrolstat.operators.latest import latest_by_key
from patrolstat.operators.sampling import hash_fraction, hash_pick
from patrolstat.operators.voting import rank_votes, tally_votes, top_votes

__all__ = [
    "count_by", "frequency_report", "hash_fraction", "hash_pick",
    "latest_by_key", "nest_counts", "rank_votes", "report_entries_sorted",
    "tally_votes", "top_votes",
]
