import pytest

from orderlens.sources.readers import JdbcSource, jdbc_options, letter_slices


def test_a_read_names_a_query_or_a_table():
    source = JdbcSource("jdbc:example:none", {"user": "reader"})
    assert "query" not in jdbc_options(source, dbtable="orders")
    assert "dbtable" not in jdbc_options(source, query="SELECT 1")
    with pytest.raises(ValueError):
        jdbc_options(source, query="SELECT 1", dbtable="orders")


@pytest.mark.parametrize("count", [1, 2, 8, 26, 40])
def test_letter_slices_hold_for_every_row_once(spark, count):
    keys = [None, "", "0", "A", "AZZ", "D", "M", "MMM", "Z", "ZZZ", "a", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert sum(df.where(p).count() for p in letter_slices("k", count)) == len(keys)
