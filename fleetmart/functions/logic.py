"""Multi-column predicates and conditional aggregation."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, expr, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true when all of the columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))
