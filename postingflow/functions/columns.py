"""Column-to-Column helpers used by every job.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Collation under which stored labels compare: case, accents and trailing
# spaces are ignored, leading spaces count.
LABEL_COLLATION = "UNICODE_CI_AI_RTRIM"

# Accepted date formats, tried in this order; the first that parses to a
# valid date wins.  Anything else is a bad date.
DATE_FORMATS = (
    "d-MMM-yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
)

# Unicode white space, including the information separators that Python's
# str.strip() also removes.
_WS = r"[\s\x{1c}-\x{1f}\x{85}]"
_LEAD = r"(?U)\A" + _WS + "+"
_TRAIL = r"(?U)" + _WS + r"+\z"

_INT_TEXT = r"^[+-]?[0-9]+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(F.regexp_replace(col_of(c), _LEAD, ""), _TRAIL, "")


def job_key(c) -> Column:
    """Key under which two job ids name the same posting."""
    return F.upper(strip_text(c))


def collated(c) -> Column:
    """A label as the stored collation compares it."""
    return F.collate(col_of(c), LABEL_COLLATION)


def strip_each(c) -> Column:
    return F.transform(col_of(c), lambda x: strip_text(x))


def split_locations(c) -> Column:
    """Split a location list on '|', strip each piece, keep empty pieces."""
    return strip_each(F.split(col_of(c), r"[|]", -1))


def first_text(c) -> Column:
    """First element of an array, or null when it is empty."""
    return F.get(col_of(c), 0)


def nth(c, n: int) -> Column:
    return F.get(col_of(c), n)


_ID_MARK = r"(?s)ID:(.*)\)"


def has_listing_id(c) -> Column:
    return col_of(c).rlike(_ID_MARK)


def job_id_from_title(c) -> Column:
    """Text between the first 'ID:' and the last ')' after it; null without both."""
    return F.when(has_listing_id(c), F.regexp_extract(col_of(c), _ID_MARK, 1))


def after_colon(c) -> Column:
    """Stripped text after the first colon; null when there is no colon."""
    c = col_of(c)
    pos = F.instr(c, ":")
    return F.when(pos > 0, strip_text(F.substring(c, pos + 1, 1 << 30)))


def absolute_url(base_url: str, href) -> Column:
    """Origin plus href, with no URL resolution."""
    return F.concat(F.lit(base_url), col_of(href))


def salary_text(c) -> Column:
    """Collapse white space in each fragment, strip it, and join with no separator."""
    return F.array_join(
        F.transform(col_of(c), lambda x: strip_text(F.regexp_replace(x, r"(?U)\s+", " "))), ""
    )


# A stored salary: one amount or "<amount>to<amount>", each amount with an
# optional dollar sign, thousands commas and cents ("$4000to$6000").
_AMOUNT = r"\$?\s*([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]+)?"
_SALARY = rf"^(?i)\s*{_AMOUNT}(?:\s*to\s*{_AMOUNT})?\s*$"


def salary_bounds(c) -> Column:
    """Lower and upper bound of a salary text as doubles; nulls if it is not one.

    A single amount is both bounds; bounds given in reverse order are swapped.
    """
    c = col_of(c)

    def amount(i):
        whole = F.regexp_replace(F.regexp_extract(c, _SALARY, i), ",", "")
        return F.concat(whole, F.regexp_extract(c, _SALARY, i + 1)).try_cast("double")

    a = amount(1)
    b = F.when(F.regexp_extract(c, _SALARY, 3) != "", amount(3)).otherwise(a)
    ok = c.rlike(_SALARY)
    return F.struct(
        F.when(ok, F.least(a, b)).alias("lower"),
        F.when(ok, F.greatest(a, b)).alias("upper"),
    )


def space_join(c) -> Column:
    """Unicode code points of a string joined by single spaces ('abc' -> 'a b c')."""
    return F.array_join(F.regexp_extract_all(col_of(c), F.lit(r"(?s)(.)"), 1), " ")


def is_int_text(c) -> Column:
    return col_of(c).rlike(_INT_TEXT)


def to_int(c) -> Column:
    """Optional sign and digits fitting a 32-bit integer; otherwise null."""
    c = col_of(c)
    return F.when(is_int_text(c), c.try_cast("int"))


def parse_date(c, formats=DATE_FORMATS) -> Column:
    """Date from the first format that parses; null when none does."""
    c = col_of(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def date_format_name(c, formats=DATE_FORMATS) -> Column:
    """Name of the first format that parses the value, 'none', or 'missing' for null."""
    c = col_of(c)
    expr = F.when(c.isNull(), F.lit("missing"))
    for f in formats:
        expr = expr.when(F.try_to_date(c, f).isNotNull(), F.lit(f))
    return expr.otherwise(F.lit("none"))


def update_time(as_of) -> Column:
    """The batch's update time, cut to whole seconds."""
    return F.date_trunc("second", F.lit(as_of).cast("timestamp"))


def canonical_url(c) -> Column:
    """Drop the fragment, sort query arguments in binary order, drop an empty '?'."""
    c = col_of(c)
    no_frag = F.regexp_replace(c, r"(?s)#.*\z", "")
    has_q = F.instr(no_frag, "?") > 0
    base = F.substring_index(no_frag, "?", 1)
    query = F.substring(no_frag, F.instr(no_frag, "?") + 1, 1 << 30)
    sorted_q = F.array_join(F.array_sort(F.split(query, "&", -1)), "&")
    return F.when(c.isNull(), F.lit(None)).when(
        has_q & (sorted_q != ""), F.concat(base, F.lit("?"), sorted_q)
    ).otherwise(base)


def url_host(c) -> Column:
    """Lower-cased host of an absolute URL; null when the URL does not parse."""
    return F.lower(F.try_parse_url(col_of(c), F.lit("HOST")))


def host_allowed(host, domain: str) -> Column:
    host = col_of(host)
    domain = domain.lower()
    return (host == domain) | host.endswith("." + domain)
