"""Column helpers against plain-Python definitions, on generated strings."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postingflow.functions import columns as C

TEXT = st.text(alphabet=st.sampled_from(list("aB1 )(:ID-/?&#=é\t\n  |.x")), max_size=24)
SETTINGS = settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))


def py_strip(s):
    return s.strip()


def py_listing_id(s):
    i = s.find("ID:")
    if i < 0:
        return None
    j = s.rfind(")")
    if j < i + 3:
        return None
    return s[i + 3:j]


def py_canonical(u):
    u = u.split("#", 1)[0]
    if "?" not in u:
        return u
    base, q = u.split("?", 1)
    q = "&".join(sorted(q.split("&"), key=lambda p: p.encode("utf-8")))
    return base if q == "" else base + "?" + q


def py_after_colon(s):
    i = s.find(":")
    return None if i < 0 else s[i + 1:].strip()


def py_to_int(s):
    import re

    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


@SETTINGS
@given(st.lists(TEXT, min_size=200, max_size=200))
def test_text_helpers_match_python(spark, values):
    values = values + ["", " ", "Eng (ID:JOB-1) (new)", "ID:)", "x ID: 7 )tail", "a?b=1&a=2#f", "a?", "a?&", "007", "+3", "3.0", "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        "s",
        C.strip_text("s").alias("strip"),
        C.job_id_from_title("s").alias("lid"),
        C.canonical_url("s").alias("canon"),
        C.after_colon("s").alias("after"),
        C.to_int(C.strip_text("s")).alias("int"),
        C.space_join("s").alias("spaced"),
    ).collect()
    for r in got:
        s = r["s"]
        assert r["strip"] == py_strip(s), s
        assert r["lid"] == py_listing_id(s), s
        assert r["canon"] == py_canonical(s), s
        assert r["after"] == py_after_colon(s), s
        assert r["int"] == py_to_int(s.strip()), s
        assert r["spaced"] == " ".join(s), s


def test_dates_take_the_first_format_that_parses(spark):
    cases = {
        "26-May-2015": dt.date(2015, 5, 26),
        "5 May 2015": dt.date(2015, 5, 5),
        "26 September 2015": dt.date(2015, 9, 26),
        "May 26, 2015": dt.date(2015, 5, 26),
        "2015-5-6": dt.date(2015, 5, 6),
        "05/06/2015": dt.date(2015, 5, 6),
        "26/05/2015": dt.date(2015, 5, 26),
        "31-Feb-2015": None,
        "May 2015": None,
        "soon": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: (r["d"], r["f"]) for r in df.select("s", C.parse_date("s").alias("d"), C.date_format_name("s").alias("f")).collect()}
    for k, want in cases.items():
        assert got[k][0] == want, k
        assert (got[k][1] == "none") == (want is None), k
    assert got["05/06/2015"][1] == "M/d/yyyy" and got["26/05/2015"][1] == "d/M/yyyy"


def test_collation_classes(spark):
    df = spark.createDataFrame([("Café",), ("CAFE",), ("cafe ",), (" cafe",), ("Straße",), ("STRASSE",)], "l string")
    classes = df.groupBy(C.collated("l").alias("k")).agg(F.count("*").alias("n")).collect()
    assert sorted(r["n"] for r in classes) == [1, 2, 3]
