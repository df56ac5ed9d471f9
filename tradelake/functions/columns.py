"""Column helpers for projections."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that each is evaluated once per row, regardless of downstream use.

    The optimizer pushes a filter through a plain projection by inlining the projected expressions, which doubles
    the cost of parsing. A generator blocks this predicate pushdown.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def get_last_value_by_name(name: str, names: Column, values: Column) -> Column:
    """Return the element of ``values`` at the last position of ``name`` in ``names``, or null if it is absent."""
    position_from_end = F.array_position(F.reverse(names), name).cast("int")
    return F.get(values, F.size(values) - position_from_end)
