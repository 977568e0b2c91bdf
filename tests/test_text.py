"""Text columns against plain-Python statements of the same rules, on odd strings."""

import html
import re
import unicodedata
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from quire.functions import text

# Made-up strings for the test: blanks of several kinds, markup, CJK, emoji, NUL.
ODD = [
    None,
    "",
    "   ",
    "　full width　",
    "one",
    "  Héllo  wörld\t\n",
    "a\r\nb\n\n\nc<&>'\"",
    "\x1ccontrol\x1f sep",
    "Étude of the Ça-va?  __x__ ",
    "emoji 😀 and 漢字 text",
    "word " * 25,
    "x y z\u0085w",
    "nul\x00inside",
    "--Leading and trailing--",
    "ﬁligature ½ Ångström",
]


def py_teaser(s, n):
    words = (s or "").split()
    return " ".join(words[:n]) + " …" if len(words) > n else " ".join(words)


def py_body(s):
    if s is None:
        return ""
    s = s.replace("\r\n", "\n").replace("\r", "\n")
    paras = re.split("\n{2,}", s)
    return "\n\n".join("<p>%s</p>" % html.escape(p).replace("\n", "<br>") for p in paras)


def py_slug(s):
    if s is None:
        return None
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    s = re.sub(r"[^\w\s-]", "", s.lower())
    return re.sub(r"[-\s]+", "-", s).strip("-_")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(ODD)], "i int, s string")


def test_strip_and_teasers(odd):
    rows = odd.select("i", text.strip_ws("s").alias("st"), *[text.teaser("s", n).alias(f"t{n}") for n in (1, 10, 20)]).collect()
    for r in rows:
        s = ODD[r.i]
        assert r.st == (None if s is None else s.strip())
        for n in (1, 10, 20):
            assert r[f"t{n}"] == py_teaser(s, n)


def test_body_html(odd):
    for r in odd.select("i", text.body_html("s").alias("h")).collect():
        assert r.h == py_body(ODD[r.i])


def test_slugify_matches_python_and_is_stable(odd):
    rows = odd.select("i", text.slugify("s").alias("g")).select("i", "g", text.slugify("g").alias("gg")).collect()
    for r in rows:
        assert r.g == py_slug(ODD[r.i])
        assert r.gg == r.g


def test_media_url_percent_encoding(odd):
    for r in odd.select("i", text.media_url("s").alias("u")).collect():
        s = ODD[r.i]
        want = None if not s else "/media/" + quote(s, safe="/_.-~!*()'")
        assert r.u == want


def test_author_name(spark):
    rows = [(1, " Ada ", " Lovelace ", "ada"), (2, "", " ", "bob"), (3, None, None, "cy"), (4, "Mary　", "", "m")]
    df = spark.createDataFrame(rows, "id int, f string, l string, u string")
    got = {r.id: r.n for r in df.select("id", text.author_name("f", "l", "u").alias("n")).collect()}
    assert got == {1: "Ada   Lovelace", 2: "bob", 3: "cy", 4: "Mary"}


def test_date_labels(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2025, 9, 5, 7, 3),), (None,)], "t timestamp")
    rows = df.select(*[text.date_label("t", k).alias(k) for k in ("short", "long", "datetime")]).collect()
    assert tuple(rows[0]) == ("Sep 05, 2025", "September 05, 2025", "Sep 05, 2025 07:03")
    assert tuple(rows[1]) == ("", "", "")


def test_email_rule(spark):
    cases = {
        "a@b.co": True, "a.b+c@x-y.example.org": True, ".a@b.co": False, "a.@b.co": False, "a..b@c.co": False,
        "a@b": False, "a@b.c": False, "a@-b.co": False, "a@b-.co": False, "a@b.c1": False, "a b@c.co": False,
        "a@@b.co": False, "a-.b@c.co": True, "a@b.-c.co": False, "a@.co": False, "a@b..co": False,
        "a" + ".a" * 20_000 + "@b.co": True, "a@" + "b." * 20_000 + "co": True, "a@" + "b-" * 20_000 + ".co": False, "a@b.co\n": False, "é@b.co": False,
    }
    df = spark.createDataFrame(list(cases.items()), "e string, ok boolean")
    for r in df.select("e", "ok", text.is_email("e").alias("got")).collect():
        assert r.got == r.ok, r.e


def test_long_runs_inside_a_value_are_quick(spark):
    value = "a" + " " * 100_000 + "-_" * 50_000 + "b"
    row = spark.createDataFrame([(value,)], "s string").select(text.strip_ws("s").alias("stripped"), text.slugify("s").alias("slug")).first()
    assert row.stripped == value
    assert row.slug == py_slug(value)
