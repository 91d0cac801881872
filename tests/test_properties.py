"""Generated awkward texts: the date and session rules against plain-Python versions."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from progmon.operators.prepare import parse_leading_date, session_clean_of

DATE_TEXT = st.one_of(
    st.builds(lambda y, m, d, sep1, sep2, tail: f"{y:04d}{sep1}{m}{sep2}{d}{tail}",
              st.integers(1990, 2040), st.sampled_from(["1", "01", "2", "09", "12", "13", "0"]),
              st.sampled_from(["1", "05", "29", "30", "31", "32", "00"]),
              st.sampled_from(["-", "/"]), st.sampled_from(["-", "/"]),
              st.sampled_from(["", "T10:30:00", " 00:00:00", "x", "5"])),
    st.sampled_from(["", "n/a", "31/12/2025", "2025", "2025-1", "to be agreed", " 2025-01-02"]),
    st.none())

SESSION_TEXT = st.one_of(
    st.builds(lambda word, n, tail: f"{word}{n}{tail}",
              st.sampled_from(["Session ", "session ", "SESSION ", "S", "Lesson ", "Orientation (session ",
                               "Session  ", "Session 1", "Session zero"]),
              st.sampled_from(["0", "1", "05", "4", "12", "230", "", " ", ":", "zero"]),
              st.sampled_from(["", ": Applying Respect", " - notes", ")", " Session 7", "x"])),
    st.text(alphabet="Sesion 0123:zZERO", max_size=14),
    st.none())


def py_date(text):
    if text is None:
        return None
    m = re.match(r"([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})", text)
    if not m:
        return None
    try:
        return datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def py_session(text):
    if text is None:
        return None
    low = text.lower()
    if "session 0" in low or "session zero" in low:
        return "Session 0"
    if "Session 1:" in text or "Session 1 " in text:
        return "Session 1"
    m = re.search(r"Session [0-9]+", text)
    return m.group(0) if m else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(DATE_TEXT, SESSION_TEXT), min_size=1, max_size=40))
def test_date_and_session_rules(spark, rows):
    df = spark.createDataFrame(rows, "d string, s string")
    got = df.select(parse_leading_date("d").alias("date"), session_clean_of("s").alias("session")).collect()
    for (d, s), r in zip(rows, got):
        assert r.date == py_date(d), d
        assert r.session == py_session(s), s
