"""Reading payment logs from delimited text."""

import datetime as dt

import pytest

from churnkit.sources.exports import read_payment_export

HEADER = "payment_id,user_id,date,amount,currency,loaded_at,memo\n"


def test_times_nulls_and_quoted_text(spark, tmp_path):
    # Made-up rows for this test.
    lines = ['1,7,2024-03-10 02:30:00.123456,9.5, usd,2024-03-10T08:00:00+05:30,"a ""b"", \\c\r\nd "\n', '2,,,,"",2024-03-10 02:30:00,\n']
    (tmp_path / "log.csv").write_text(HEADER + "".join(lines), newline="")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = read_payment_export(spark, str(tmp_path)).selectExpr("*", "unix_micros(date) d", "unix_micros(loaded_at) l").orderBy("payment_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    second = int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert [(r.user_id, r.d, r.amount, r.currency, r.l, r.memo) for r in rows] == [
        (7, second + 123456, 9.5, " usd", second, 'a "b", \\c\r\nd '),
        (None, None, None, "", second, None),
    ]


def test_unreadable_time_fails(spark, tmp_path):
    (tmp_path / "log.csv").write_text(HEADER + "1,7,10 March,9.5,USD,2024-03-10 02:30:00,\n")
    with pytest.raises(Exception, match="not a time: 10 March"):
        read_payment_export(spark, str(tmp_path)).collect()
