"""Scalar helpers against plain-Python versions over many generated values."""

import datetime as dt
import decimal
import random
import re

from shelfmark.functions.dates import inclusive_days, strict_date


def _python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _date_texts(n, seed=7):
    rng = random.Random(seed)
    out = [None, "", "n/a", "2023-02-30", "2024-02-29", "2023-02-29", "07.05.2022", " 2024-01-01",
           "2024-01-01 ", "2024-1-01", "+2024-01-01", "12024-01-01", "2024-13-01", "2024-00-10", "0001-01-01",
           "2024-01-01\n", "2024-01-01\r\n"]
    for _ in range(n):
        y, m, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        out.append(rng.choice([f"{y:04d}-{m:02d}-{d:02d}", f"{y}-{m}-{d}", f"{d:02d}.{m:02d}.{y}"]))
    return out


def test_strict_date_matches_python_calendar(spark):
    texts = _date_texts(2000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", strict_date("t").alias("d")).collect()}
    assert got == {i: _python_date(t) for i, t in enumerate(texts)}


def test_inclusive_days_matches_python(spark):
    rng = random.Random(3)
    pairs = [(dt.date(2015, 1, 1) + dt.timedelta(days=rng.randint(0, 4000)), rng.randint(-5, 400)) for _ in range(500)]
    rows = [(i, a.isoformat(), (a + dt.timedelta(days=k)).isoformat()) for i, (a, k) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    got = {r.i: r.n for r in df.select("i", inclusive_days(strict_date("a"), strict_date("b")).alias("n")).collect()}
    assert got == {i: k + 1 for i, (_, k) in enumerate(pairs)}


def _half_away(num, den, places):
    q = decimal.Decimal(num) / decimal.Decimal(den)
    return q.quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)
