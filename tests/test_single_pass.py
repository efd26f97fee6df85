"""Messages are cleaned once for all that a query does with them, in bounded memory."""

import numpy as np
import pytest

from streamlearn.operators.preprocess import _stem_cached


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_a_worker_remembers_a_bounded_number_of_stems():
    assert _stem_cached.cache_info().maxsize <= 1 << 17
