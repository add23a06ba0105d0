"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines an expression into every pushed filter, which multiplies the cost of
    parsing. Spark cannot push these filters below a generator, so ``explode`` acts as an optimisation barrier.
    """
    return F.explode(F.array(value))
