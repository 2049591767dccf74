from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from panelcast.llm.scans import BLOCK, running


@pytest.mark.parametrize("size", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 5])
def test_running_totals(spark, size):
    values = [(i * 7919) % 101 for i in range(size)]
    row = spark.createDataFrame([(values,)], "v array<long>").select(
        running(F.col("v"), lambda a, b: a + b, 0), running(F.col("v"), lambda a, b: F.greatest(a, b), 0)).first()
    assert list(row) == [list(accumulate(values)), list(accumulate(values, max))]
