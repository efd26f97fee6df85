"""Small column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Referencing an expensive expression inside a higher-order function's
    lambda would evaluate it once per element; binding it first avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)