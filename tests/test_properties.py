"""Column functions against plain-Python definitions on generated inputs."""

from __future__ import annotations

import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from replaylab.functions.columns import decade_label, minutes, parse_artists, parse_genres, release_year

QUOTED_TEXT = st.text(alphabet=st.sampled_from(list("ab 'O\"[],\né中")), max_size=30)


def _artists(text):
    single = re.findall(r"'([^']*)'", text)
    return single if single else re.findall(r'"([^"]*)"', text)


@settings(max_examples=8, deadline=None)
@given(st.lists(QUOTED_TEXT, min_size=1, max_size=40))
def test_list_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.a, r.g) for r in df.select("i", parse_artists("t").alias("a"), parse_genres("t").alias("g")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == _artists(t)
        assert got[i][1] == [g.replace(" ", "_") for g in re.findall(r"'([^']*)'", t)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=40))
def test_minutes_round_half_away_from_zero(spark, totals):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(totals)], "i int, ms long")
    got = {r.i: r.m for r in df.select("i", minutes("ms").alias("m")).collect()}
    for i, t in enumerate(totals):
        want = (decimal.Decimal(t) / 60000).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        assert got[i] == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A-?[0-9]{0,5}(-[0-9]{2}){0,2}\Z")), min_size=1, max_size=40))
def test_decades_match_python(spark, dates):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, d string")
    got = {r.i: r.x for r in df.select("i", decade_label(release_year("d")).alias("x")).collect()}
    for i, d in enumerate(dates):
        head = None if d is None else d.split("-")[0]
        year = int(head) if head and re.fullmatch(r"[0-9]+", head) else None
        want = f"{year - year % 10}'s" if year is not None and 1940 <= year <= 2029 else "Other"
        assert got[i] == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=946684800000, max_value=1893456000000), st.booleans()),
                min_size=1, max_size=40))
def test_local_time_and_key_match_zoneinfo(spark, instants):
    import datetime as dt
    from zoneinfo import ZoneInfo

    from replaylab.functions.columns import localize_played_at, play_unique_id

    def landed(ms, with_fraction):
        t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        return t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond // 1000:03d}" if with_fraction else "") + "Z"

    texts = [landed(ms, f) for ms, f in instants]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    local = localize_played_at("s")
    got = {r.i: (r.t, r.k) for r in df.select("i", local.alias("t"), play_unique_id(F.lit("x"), local).alias("k")).collect()}
    for i, s in enumerate(texts):
        instant = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
        wall = instant.astimezone(ZoneInfo("America/New_York")).replace(tzinfo=None)
        seconds = (wall - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)
        assert got[i] == (wall, f"x-{seconds}")


def _interpolated(values, q):
    values = sorted(values)
    if not values:
        return None
    pos = q * (len(values) - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    return values[lo] + (pos - lo) * (values[hi] - values[lo])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=50)), max_size=60))
def test_exact_quantiles_match_python(spark, values):
    from replaylab.operators.catalog import exact_quantiles

    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = exact_quantiles(df, "v", (0.0, 0.25, 0.5, 0.9, 1.0), ("a", "b", "c", "d", "e")).first()
    present = [float(v) for v in values if v is not None]
    for name, q in zip("abcde", (0.0, 0.25, 0.5, 0.9, 1.0)):
        want = _interpolated(present, q)
        assert (got[name] is None) if want is None else abs(got[name] - want) < 1e-9
