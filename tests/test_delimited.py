from pyspark.sql import types as T

from epitables.sources.delimited import read_delimited

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("note", T.StringType()),
    T.StructField("share", T.DoubleType()), T.StructField("at", T.TimestampType()),
])


def test_every_value_comes_back_or_is_refused(spark, tmp_path):
    """Lines made up for the test, some of them damaged."""
    good = [
        ('1;2020-02-29;" a;b ""c""\r\nÉ\\ \n";0.5;2020-01-01T00:00:00.123456Z', ' a;b "c"\r\nÉ\\ \n'),
        ('2;;"";;', ""),
        ("3;;;;", None),
        ('4;;"NULL";;2020-01-01T00:00:00+01:00', "NULL"),
    ]
    bad = [
        ('5;2020-02-30;"x;y";1;', "unreadable_value", "day"), ('6;;"x";1,5;', "unreadable_value", "share"), ("7;;;", "wrong_length", None),
        ("8;;;;;", "wrong_length", None), ('1x;;"two\nlines";;', "unreadable_value", "id"),
    ]
    lines = ["id;day;note;share;at", *(g[0] for g in good), *(b[0] for b in bad)]
    (tmp_path / "a.csv").write_bytes(("\n".join(lines) + "\n").encode())
    (tmp_path / "b.csv").write_bytes(b"id;day;note;share;at\n9;;;;\n")
    rows = read_delimited(spark, str(tmp_path), SCHEMA).collect()
    fine = {r.id: r for r in rows if r.refused is None}
    assert {i: r.note for i, r in fine.items()} == {**{i: text for i, (_, text) in enumerate(good, 1)}, 9: None}
    assert fine[1].at.microsecond == 123456 and fine[1].share == 0.5 and str(fine[1].day) == "2020-02-29"
    assert all(r.received_line is None and r.bad_column is None for r in fine.values())
    assert {(r.received_line, r.refused, r.bad_column) for r in rows if r.refused} == set(bad)
