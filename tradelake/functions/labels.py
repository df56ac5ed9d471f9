"""Null-safe validation rules, condition labels and comparisons."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation rules keyed by name. Each is a boolean column or SQL predicate that is true for a valid row.
Rules = Mapping[str, Column | str]


def holds(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(
        F.expr(condition) if isinstance(condition, str) else condition, F.lit(False)
    )


def all_rules_pass(rules: Rules) -> Column:
    """Check whether a row passes every rule. Never null, so a filter and its negation together cover all rows."""
    return reduce(and_, map(holds, rules.values()), F.lit(True))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    # Avoid array_compact: it would disable codegen for the conditions and the rest of the projection.
    labels = [
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    ]
    return F.array_remove(F.array(*labels).cast("array<string>"), "")


def failed_rules(rules: Rules) -> Column:
    """Return the names of the rules that evaluate to false or null for a row, in the given order."""
    return matching_labels({name: ~holds(rule) for name, rule in rules.items()})


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def null_safe_gt(left: Column, right: Column) -> Column:
    """Return ``left > right``, treating null as less than any non-null value."""
    return F.coalesce(left > right, left.isNotNull())
