"""Exact quantiles against NumPy, on small made-up values."""

import math
import random
import struct
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablequality.operators import quantiles

LEAST, MOST = 5e-324, sys.float_info.max
ODD = [0.0, -0.0, LEAST, -LEAST, sys.float_info.min, math.nextafter(sys.float_info.min, 0), MOST, -MOST, math.inf, -math.inf]


def any_double(rng: random.Random) -> float:
    value = struct.unpack("<d", rng.randbytes(8))[0]
    return 1.5 if math.isnan(value) else value


def test_bits_keep_the_order_and_the_value(spark):
    rng = random.Random(1)
    powers = [2.0**e for e in range(-1074, 1024)]
    values = ODD + [any_double(rng) for _ in range(3_000)] + powers + [math.nextafter(x, way) for x in powers for way in (0, math.inf)]
    frame = spark.createDataFrame([(v,) for v in values], "v double").withColumn("bits", quantiles.ordered_bits(F.col("v")))
    rows = frame.withColumn("back", quantiles.from_ordered_bits(F.col("bits"))).collect()
    for row in rows:
        own = struct.unpack("<q", struct.pack("<d", abs(row["v"])))[0]
        assert (row["bits"], row["back"]) == (-own if row["v"] < 0 else own, row["v"])


@pytest.mark.parametrize("few_groups", [True, False])
def test_quantiles_equal_numpy(spark, few_groups):
    rng = random.Random(2)
    groups = {
        "one": [3.25],
        "two": [-1.0, 2.0],
        "ties": [7.5] * 400 + [7.25] * 10,
        "narrow": [1000 + rng.random() / 1024 for _ in range(3_000)],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randrange(-9, 9) for _ in range(2_000)],
        "close": [math.nextafter(1.0, 2.0)] * 3 + [1.0] * 4,
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [(None, 1.0)]
    rng.shuffle(rows)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    frame = spark.createDataFrame(rows, "key string, value double")
    found = {r["key"]: r for r in quantiles.exact_quantiles(frame, ["key"], probs, few_groups=few_groups).collect()}
    assert set(found) == set(groups)
    for key, values in groups.items():
        assert found[key]["n"] == len(values)
        assert found[key]["q"] == np.quantile(values, probs).tolist()


def test_no_values_have_no_quantiles(spark):
    frame = spark.createDataFrame([], "key string, value double")
    assert quantiles.exact_quantiles(frame, ["key"], [0.5]).count() == 0


def test_values_are_never_gathered_into_arrays(spark):
    frame = spark.range(1000).select((F.col("id") % 3).alias("key"), F.rand(1).alias("value"))
    plan = quantiles.exact_quantiles(frame, ["key"], [0.25, 0.75])._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_" not in plan and "percentile" not in plan
