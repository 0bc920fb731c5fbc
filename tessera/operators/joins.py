"""Equi-joins in which a null key equals a null key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_nulls_equal(left: DataFrame, right: DataFrame, keys: Sequence[str],
                     how: str = "inner") -> DataFrame:
    """Join on ``keys`` like ``left.join(right, keys, how)``, nulls equal to nulls.

    Still a hash or sort-merge join.  ``how`` is inner, left, left_semi or
    left_anti.
    """
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(other, same, how).drop(*[f"_right_{k}" for k in keys])
