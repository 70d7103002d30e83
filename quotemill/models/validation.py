"""Holdout split for evaluating supervised models on stocks excluded from training."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HELD_OUT_INITIALS = ("D", "H", "L", "P", "T")


def is_held_out(symbol: Column) -> Column:
    """Check whether a symbol is held out. Splitting by first letter keeps a company's share classes together."""
    return F.substring(symbol, 1, 1).isin(*HELD_OUT_INITIALS)
