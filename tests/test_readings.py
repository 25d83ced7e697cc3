"""Row-level reading transforms: single-parse filtering and clean readings on built rows."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from meterflow.functions.timestamps import parse_reading_time
from meterflow.operators import readings as R

FILE = "file:///landing/vic/NMIX000001.csv"
FILE_V2 = "file:///landing/vic/NMIX000001.v2.csv"

# Lines of one made-up site: both layouts, a repeated slot corrected in a
# re-delivered file, and times that must not parse (wrong layout, impossible
# date, trailing space, hour 24, NULL).
ROWS = [
    (FILE, 1, "2024-01-31 13:30:00", 1.5, "kWh"),
    (FILE, 2, "31/01/2024 14:00:00", 2000.0, "Wh"),
    (FILE, 3, "2024-01-31 14:30:00", 0.002, " MWH "),
    (FILE, 4, "2024-02-30 10:00:00", 1.0, "kWh"),
    (FILE, 5, "2024-01-31 13:30:00 ", 1.0, "kWh"),
    (FILE, 6, "2024-01-31 24:00:00", 1.0, "kWh"),
    (FILE, 7, None, 1.0, "kWh"),
    (FILE, 8, "2024/01/31 15:00:00", 1.0, "kWh"),
    (FILE, 9, "2024-01-31 15:00:00", None, "kWh"),
    (FILE, 10, "2024-01-31 15:30:00", 3.0, "furlongs"),
    (FILE_V2, 1, "2024-01-31 13:30:00", 1.75, "kwh"),
    (FILE_V2, 2, "2024-01-31 13:30:00", 1.8, "kwh"),
]
SCHEMA = "source_file_name string, line_no long, AESTTime string, Quantity double, Unit string"


def _readings(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_select_timed_keeps_parsed_rows_only(spark):
    df = _readings(spark)
    got = sorted(tuple(r) for r in R.select_timed(df, "source_file_name", "line_no").collect())
    want = sorted(tuple(r) for r in df.select(
        "source_file_name", "line_no", parse_reading_time("AESTTime").alias("aest_time"))
        .where(F.col("aest_time").isNotNull()).collect())
    assert got == want
    assert {(f, n) for f, n, _ in got} == {
        (FILE, 1), (FILE, 2), (FILE, 3), (FILE, 9), (FILE, 10), (FILE_V2, 1), (FILE_V2, 2)}


def test_select_timed_parses_once(spark):
    plan = R.select_timed(_readings(spark), "line_no")._jdf.queryExecution() \
        .executedPlan().toString()
    # One parse is one cast of the year-first text.
    assert plan.count("as timestamp_ntz)") == 1


def test_where_present_matches_filter(spark):
    df = _readings(spark).select("line_no", F.hour(parse_reading_time("AESTTime")).alias("hour"))
    got = R.where_present(df, "hour")
    assert got.columns == df.columns
    assert sorted(got.collect()) == sorted(df.where(F.col("hour").isNotNull()).collect())


def _python_parse(text):
    """Brute-force strict parse: whole-text layout match, then a real calendar time."""
    if text is None:
        return None
    m = (re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", text)
         or re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})", text))
    if not m:
        return None
    a, b, c, h, mi, se = (int(g) for g in m.groups())
    y, mo, d = (a, b, c) if "-" in text else (c, b, a)
    try:
        return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None


def _random_time_texts(n, seed=7):
    rng = random.Random(seed)
    texts = [None, "", "2024-01-31T13:30:00", "2024-01-31  13:30:00", "2024-1-31 13:30:00",
             "31/01/2024 13:30", "2024-01-31 13:30:00\n", " 31/01/2024 13:30:00"]
    for _ in range(n):
        y, mo, d = rng.randint(1, 9999), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, se = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        if rng.random() < 0.5:
            texts.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}")
        else:
            texts.append(f"{d:02d}/{mo:02d}/{y:04d} {h:02d}:{mi:02d}:{se:02d}")
    return texts


def test_parse_matches_brute_force(spark):
    texts = _random_time_texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_reading_time("t").alias("p")).collect()]
    assert got == [_python_parse(t) for t in texts]


def test_clean_readings_picks_latest_line(spark):
    got = {(r.aest_time, r.kwh, r.source_file_name, r.line_no)
           for r in R.clean_readings(_readings(spark)).collect()}
    assert got == {
        (dt.datetime(2024, 1, 31, 13, 30), 1.8, FILE_V2, 2),
        (dt.datetime(2024, 1, 31, 14, 0), 2.0, FILE, 2),
        (dt.datetime(2024, 1, 31, 14, 30), 2.0, FILE, 3),
    }
