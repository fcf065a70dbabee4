import pytest

from rill.functions.udfs import register_int_add, register_int_add_sql, register_stringify


def test_int_add_by_program_and_by_sql(spark):
    register_int_add(spark, "t_add")
    register_int_add_sql(spark, "t_add_sql")
    row = spark.sql("SELECT t_add(1, 2) AS a, t_add_sql(3, 4) AS b, t_add(NULL, 1) AS c, "
                    "t_add_sql(1, NULL) AS d").first()
    assert tuple(row) == (3, 7, None, None)
    df = spark.createDataFrame([(1, 10), (2, None), (3, -5)], "id long, age int")
    df.createOrReplaceTempView("ages")
    got = spark.sql("SELECT id, t_add(age, 1) AS p, t_add_sql(age, 1) AS s FROM ages").collect()
    assert all(r.p == r.s for r in got) and [r.s for r in sorted(got)] == [11, None, -4]


@pytest.mark.parametrize("name", ["t_add2", "t_add2_sql"])
def test_int_add_overflow_fails(spark, name):
    (register_int_add if not name.endswith("sql") else register_int_add_sql)(spark, name)
    with pytest.raises(Exception):
        spark.sql(f"SELECT {name}(2147483647, 1)").collect()


def test_stringify_overloads(spark):
    register_stringify(spark, "to_text")
    row = spark.sql("SELECT to_text(1), TO_TEXT(false), To_Text('aaa'), to_text(-3), "
                    "to_text(CAST(NULL AS INT)), to_text(3 > 0)").first()
    assert tuple(row) == ("1", "false", "aaa", "-3", None, "true")
