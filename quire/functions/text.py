"""Column expressions for the site's derived text: all JVM-side except NFKD.

Every function takes and returns a ``Column`` so it composes inside one
projection and stays in whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# White space as Python's str.split()/str.strip() see it: the Unicode White_Space
# set (Java's (?U)\s) plus the four ASCII separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
WS_RE = "(?U)" + WS
# The same characters one by one, for trimming.
WS_CHARS = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# ASCII upper-case letters and their lower-case forms, for ASCII-only case folding.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# The ellipsis appended to a cut teaser: a space and U+2026.
ELLIPSIS = " …"

# Characters of a slug: ASCII letters, digits, underscore and hyphen.
SLUG_RE = r"\A[A-Za-z0-9_-]+\z"

# Characters left as they are in a media URL; everything else is percent-encoded
# from its UTF-8 bytes with upper-case hex.
URL_SAFE_RE = r"[A-Za-z0-9_.\-~/!*()']"

# Characters of an e-mail address and its last domain label. Repeated groups are
# avoided: their matching recurses, and a long address would exhaust the stack.
EMAIL_RE = r"\A[A-Za-z0-9!#$%&'*+/=?^_`{|}~.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# A website value: http:// or https:// followed by a host.
URL_FORM_RE = r"\Ahttps?://[^\s/?#]+"

# HTML escapes in the order they must be applied ('&' first).
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only; every other character keeps its case."""
    return F.translate(col_of(c), ASCII_UPPER, ASCII_LOWER)


def strip_ws(c: Column | str) -> Column:
    """Strip Unicode white space at both ends; inner white space is kept."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def blank_to_empty(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(""))


def words(c: Column | str) -> Column:
    """Split on runs of white space, dropping empty pieces; null gives []."""
    parts = F.split(blank_to_empty(c), WS_RE + "+")
    return F.filter(parts, lambda w: w != "")


def teaser(c: Column | str, n: int) -> Column:
    """First ``n`` words joined by single spaces, with ' …' only when cut."""
    w = words(c)
    return F.when(F.size(w) > n, F.concat(F.array_join(F.slice(w, 1, n), " "), F.lit(ELLIPSIS))).otherwise(
        F.array_join(w, " ")
    )


def author_name(first: Column | str, last: Column | str, username: Column | str) -> Column:
    """'first last' stripped at both ends, or the username when that is empty."""
    full = strip_ws(F.concat(blank_to_empty(first), F.lit(" "), blank_to_empty(last)))
    return F.when(full == "", col_of(username)).otherwise(full)


# Date label styles the pages show (English, UTC).
DATE_STYLES = {
    "short": "MMM dd, yyyy",
    "long": "MMMM dd, yyyy",
    "datetime": "MMM dd, yyyy HH:mm",
}


def date_label(c: Column | str, style: str = "short") -> Column:
    """English label of a timestamp in the session zone (UTC); null gives ''."""
    return F.coalesce(F.date_format(col_of(c), DATE_STYLES[style]), F.lit(""))


def moment(at: datetime) -> Column:
    """A timestamp literal; a ``datetime`` without a zone is UTC, whatever the zone of the machine."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=timezone.utc))


def html_escape(c: Column) -> Column:
    for raw, esc in HTML_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def body_html(c: Column | str) -> Column:
    """Escaped text split into <p> paragraphs on blank lines, single breaks as <br>."""
    text = F.regexp_replace(blank_to_empty(c), "\r\n?", "\n")
    paras = F.split(html_escape(text), "\n{2,}", -1)
    wrapped = F.transform(paras, lambda p: F.concat(F.lit("<p>"), F.replace(p, F.lit("\n"), F.lit("<br>")), F.lit("</p>")))
    return F.when(col_of(c).isNull(), F.lit("")).otherwise(F.array_join(wrapped, "\n\n"))


def percent_encode(c: Column | str) -> Column:
    """Percent-encode every character outside the URL-safe set from its UTF-8 bytes."""
    c = col_of(c)
    chars = F.regexp_extract_all(c, F.lit("(?s)."), 0)
    encoded = F.transform(
        chars,
        lambda ch: F.when(ch.rlike(r"\A" + URL_SAFE_RE + r"\z"), ch).otherwise(
            F.regexp_replace(F.hex(F.encode(ch, "UTF-8")), "(..)", "%$1")
        ),
    )
    return F.when(c.rlike(r"\A" + URL_SAFE_RE + r"*\z"), c).otherwise(F.array_join(encoded, ""))


def page_url(prefix: str, slug: Column | str) -> Column:
    """'/<prefix>/<slug>/' for a well-formed slug, else null."""
    slug = col_of(slug)
    return F.when(slug.rlike(SLUG_RE), F.concat(F.lit(f"/{prefix}/"), slug, F.lit("/")))


def media_url(path: Column | str) -> Column:
    """'/media/<encoded path>' or null when there is no image."""
    path = col_of(path)
    return F.when(path.isNotNull() & (path != ""), F.concat(F.lit("/media/"), percent_encode(path)))


def is_email(c: Column | str) -> Column:
    """A well-formed e-mail address.

    The local part is dot-separated and the domain has two or more dot-separated
    labels, the last of letters only; none is empty, and hyphens stand only
    inside a domain label.
    """
    c = col_of(c)
    domain = F.concat(F.lit("."), F.substring_index(c, "@", -1))
    misplaced = c.startswith(".") | c.contains("..") | c.contains(".@") | domain.contains("..") | domain.contains(".-") | domain.contains("-.")
    return c.rlike(EMAIL_RE) & ~misplaced


@pandas_udf(StringType())
def _nfkd_ascii(s: pd.Series) -> pd.Series:
    """NFKD-normalise and drop non-ASCII characters (Arrow-batched)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii"))


# ASCII white space as Python's re \s sees it in an ASCII string.
ASCII_WS = r" \t\n\x{0b}\f\r\x{1c}-\x{1f}"


def slugify(c: Column | str) -> Column:
    """URL slug of a title: NFKD to ASCII, lower-case, word characters and hyphens.

    Only titles holding non-ASCII characters are sent to the Python worker; the
    rest are passed as nulls, so the Arrow batches stay small.
    """
    c = col_of(c)
    non_ascii = c.rlike(r"[^\x{00}-\x{7f}]")
    ascii_text = F.when(non_ascii, _nfkd_ascii(F.when(non_ascii, c))).otherwise(c)
    kept = F.regexp_replace(F.lower(ascii_text), rf"[^A-Za-z0-9_{ASCII_WS}-]", "")
    dashed = F.regexp_replace(kept, rf"[{ASCII_WS}-]+", "-")
    return F.btrim(dashed, F.lit("-_"))
