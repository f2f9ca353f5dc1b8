"""Property test: Spark's day-first parsing against an independent Python parser."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roastery.functions.times import parse_time


def plain_python_parse(text):
    """Plain-Python reading of the documented spellings; None when not one of them."""
    if text is None:
        return None
    m = re.fullmatch(r"(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})", text)
    m = m or re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})()()()", text)
    m = m or re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})()", text)
    try:
        if m:
            d, mo, y, h, mi, s = (int(g) if g else 0 for g in m.groups())
            return dt.datetime(y, mo, d, h, mi, s)
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?"
                         r"(?:([+-])(\d{2}):(\d{2}))?", text)
        if m:
            y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
            frac = int((m.group(7) or "0").ljust(6, "0"))
            t = dt.datetime(y, mo, d, h, mi, s, frac)
            if m.group(8):
                off = dt.timedelta(hours=int(m.group(9)), minutes=int(m.group(10)))
                t = t - off if m.group(8) == "+" else t + off
            return t
    except ValueError:
        return None
    return None


def _two(n):
    return f"{n:02d}"


@st.composite
def time_text(draw):
    d, mo = draw(st.integers(0, 32)), draw(st.integers(0, 13))
    y = draw(st.integers(2019, 2025))
    h, mi, s = draw(st.integers(0, 24)), draw(st.integers(0, 59)), draw(st.integers(0, 59))
    kind = draw(st.sampled_from(["main", "short", "slash", "iso", "iso_frac", "iso_off", "junk"]))
    if kind == "main":
        return f"{_two(d)}-{_two(mo)}-{y} {_two(h)}:{_two(mi)}:{_two(s)}"
    if kind == "short":
        return f"{d}-{mo}-{y}"
    if kind == "slash":
        return f"{d}/{mo}/{y} {h}:{_two(mi)}"
    if kind == "iso":
        return f"{y}-{_two(mo)}-{_two(d)} {_two(h)}:{_two(mi)}:{_two(s)}"
    if kind == "iso_frac":
        frac = draw(st.integers(0, 999999))
        digits = draw(st.integers(1, 6))
        return f"{y}-{_two(mo)}-{_two(d)} {_two(h)}:{_two(mi)}:{_two(s)}.{str(frac)[:digits]}"
    if kind == "iso_off":
        sign, oh = draw(st.sampled_from("+-")), draw(st.integers(0, 14))
        return f"{y}-{_two(mo)}-{_two(d)} {_two(h)}:{_two(mi)}:{_two(s)}{sign}{_two(oh)}:00"
    return draw(st.sampled_from(["", "NA", "??", "yesterday", f"{y}-{mo}", f"{d}.{mo}.{y}"]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(time_text(), min_size=50, max_size=300))
def test_parse_time_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [plain_python_parse(t) for t in texts]
