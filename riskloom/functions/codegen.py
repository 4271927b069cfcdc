"""Code generation workaround for very wide projections."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_whole_stage_codegen(column: Column) -> Column:
    """Exclude a column's projection from whole-stage code generation without changing its value.

    Whole-stage codegen compiles the projection into a single method. The JVM does not JIT-compile
    methods over 8 KB, so they run several times slower. Adding a higher-order function that returns
    null forces Spark to generate many small methods instead, regardless of session configuration.
    """
    return F.coalesce(column, F.expr("transform(array(NULL), x -> x)[0]"))
