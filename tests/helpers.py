import collections
import datetime as dt

import duckdb

UTC = dt.timezone.utc


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return v.astimezone(UTC).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def spark_rows_utc(spark, df):
    """Collect with the session zone at UTC so timestamps compare as UTC wall-clock values."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        return df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("member_feed", "txn_feed", "member_day_feed"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def write_feed(spark, folder, name, rows):
    """Write a feed table of ``(source_file, line_no, raw_data, load_date, loaded_at)`` rows."""
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, raw_data string, load_date date, "
                                     "loaded_at timestamp")
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def ts(s):
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(UTC)
