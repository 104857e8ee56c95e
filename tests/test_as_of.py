"""Rows matched with the largest value of earlier steps equal a plain search through all steps."""

import random

from entwine.operators.ordered import largest_before


def test_rows_take_the_largest_earlier_value(spark):
    """Made-up times with many ties, some of them null, and one that half of all rows share."""
    dice = random.Random(5)
    rows = [(i, dice.choice([None, 50, 50, 50, dice.randrange(100)])) for i in range(600)] + [(7, 50), (7, 50)]
    steps = [(dice.choice([None, dice.randrange(5, 100)]), dice.choice([None, dice.randrange(1000)])) for _ in range(40)] + [(50, 5000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = largest_before(spark.createDataFrame(rows, "id int, t int").repartition(5), "t",
                               spark.createDataFrame(steps, "at int, v int"), "at", "v").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = [(i, t, max((v for at, v in steps if None not in (at, v, t) and at < t), default=None)) for i, t in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_no_steps_and_no_rows(spark):
    steps, rows = spark.createDataFrame([], "at int, v int"), spark.createDataFrame([(1, 2)], "id int, t int")
    assert [tuple(r) for r in largest_before(rows, "t", steps, "at", "v").collect()] == [(1, 2, None)]
    assert largest_before(rows.limit(0), "t", steps, "at", "v").collect() == []
