"""Factor-vector arithmetic as built-in higher-order expressions."""

from pyspark.sql import Column, functions as F


def dot(left: Column, right: Column) -> Column:
    """Sum over positions of left * right, accumulated in double."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot_float(left: Column, right: Column) -> Column:
    """The dot product narrowed to a 32-bit float."""
    return dot(left, right).cast("float")
