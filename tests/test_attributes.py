import pytest
from pyspark.sql import functions as F

from cohortlab.functions.columns import parse_currency, parse_grouped_number
from cohortlab.plans import attributes as a
from tests.oracle_check import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unused_attributes_equal_their_statement(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert assert_same(a.unused_attributes(spark, base), base, a.UNUSED_ATTRIBUTES_SQL) == 55


def test_attributes_are_read_as_numbers(spark):
    df = spark.createDataFrame([("3:05", "28,123", "47.1%", float("nan")), ("x", "n/a", "", 1.5), (None, None, None, None)],
                               "Time string, Attend_per_G string, Succ_pct string, BatAge double")
    got = df.select(*[a.attribute_value(c) for c in df.columns]).collect()
    assert [tuple(r) for r in got] == [(185.0, 28123.0, 47.1, None), (None, None, None, 1.5), (None,) * 4]


def test_only_decimal_numbers_are_read(spark):
    texts = ["1,234", "$1,234,567", " 12 ", "-3.5", ".5", "1e3", "12d", "NaN", "Infinity", "", "n/a", "1 2", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_currency("t"), parse_grouped_number(F.col("t")))
    assert [r[0] for r in df.collect()] == [1234, 1234567, 12, -3.5, 0.5, 1000, None, None, None, None, None, None, None]
    assert [r[1] for r in df.collect()][:3] == [1234, None, 12]
