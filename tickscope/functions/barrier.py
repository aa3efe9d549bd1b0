"""An optimiser barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` to block predicate pushdown. Use at the top level of `withColumn` or `select`.

    Spark pushes a filter below a projection by inlining the projected expression, so filtering on
    a parsed column parses it twice. Generator expressions are never inlined.
    """
    return F.explode(F.array(expr))
