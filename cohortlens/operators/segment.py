"""First-match labelling of rows by an ordered list of rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """The label of the first rule whose condition holds, else ``default``.

    A NULL condition counts as not holding, as in a SQL ``CASE``; the whole chain is one
    expression evaluated inside the stage that computes its inputs.
    """
    if not rules:
        return F.lit(default)
    (cond, label), *rest = rules
    chain = F.when(cond, label)
    for cond, label in rest:
        chain = chain.when(cond, label)
    return chain.otherwise(default)
