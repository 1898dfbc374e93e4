"""Pooled boosted trees: the cuts of an exact search, few Spark jobs, and parts that together fit all rows."""

import numpy as np
import pytest

from tickwise.operators import boosting
from tickwise.operators.features import FEATURE_COLUMNS


def test_cuts_share_out_the_rows():
    column = np.repeat([1.0, 2.0, 5.0, 9.0], [1, 1, 1, 97])
    assert boosting.cuts_of(column, 32).tolist() == [1.5, 3.5, 7.0]
    assert boosting.cuts_of(np.ones(9), 32).tolist() == []
    cuts = boosting.cuts_of(np.arange(1000.0), 32)
    assert len(cuts) == 31 and set(np.diff(cuts)) <= {31.0, 32.0}
