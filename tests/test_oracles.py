"""Every query with reference SQL returns exactly what the SQL returns.

Runs on the smallest scale and on the table copy with nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from liveplex.plans import queries as Q
from liveplex.plans.reference_sql import ORACLES
from tests.oracle import compare

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_dir, scale, name):
    base = f"{data_dir}/{scale}"
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables in the data folder")
    df = getattr(Q, name)(spark, base)
    assert compare(df, base, ORACLES[name]) == []
