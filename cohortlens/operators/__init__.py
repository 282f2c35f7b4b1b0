"""Reusable relational operators that work on any table with the named columns."""

from cohortlens.operators.graph import degree, influence, reciprocal_edges, reciprocity
from cohortlens.operators.pairs import members_together
from cohortlens.operators.percentile import nearest_rank_percentiles
from cohortlens.operators.ranking import rank_top, top_k
from cohortlens.operators.rollup import stack_by_key
from cohortlens.operators.segment import first_match
from cohortlens.operators.temporal import falling_run, lagged_period_means
from cohortlens.operators.update import capped_increment, conditional_update, recode

__all__ = [
    "capped_increment",
    "conditional_update",
    "degree",
    "falling_run",
    "first_match",
    "influence",
    "lagged_period_means",
    "members_together",
    "nearest_rank_percentiles",
    "rank_top",
    "reciprocal_edges",
    "reciprocity",
    "recode",
    "stack_by_key",
    "top_k",
]
