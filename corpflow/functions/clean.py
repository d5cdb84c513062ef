"""Column expressions for cleaning dirty registry and payment text.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the source systems (compared after trimming).
PLACEHOLDERS = ("", " ", "null", "NULL", "None", "N/A", "--")

# White space removed by trimming: ASCII white space (space, tab, line feed, vertical tab, form feed and
# carriage return, as in regular-expression \s), the no-break space and the full-width (ideographic) space
# used in Chinese text.
WS_CHARS = " \t\n\x0b\x0c\r\u00a0\u3000"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: str | Column) -> Column:
    """Trim leading and trailing white space, including full-width spaces and tabs (no regular expression)."""
    return F.btrim(_c(col), F.lit(WS_CHARS))


def null_if_placeholder(col: str | Column, tokens: Iterable[str] = PLACEHOLDERS) -> Column:
    """Trimmed text, or NULL when it is NULL or a placeholder token."""
    s = strip_ws(col)
    return F.when(s.isin(list(tokens)), F.lit(None).cast("string")).otherwise(s)


def is_blank(col: str | Column, tokens: Iterable[str] = PLACEHOLDERS) -> Column:
    """True when the value is NULL or a placeholder after trimming."""
    return null_if_placeholder(col, tokens).isNull()


def name_key(col: str | Column, start: int = 1, length: int = 15) -> Column:
    """Counterparty match key: trimmed, upper-cased, a fixed character slice.

    NULL and placeholder names give NULL so they never match anything.
    """
    s = null_if_placeholder(col)
    return F.substring(F.upper(s), start, length)


def name_key_range(col: str | Column, first: int, last: int) -> Column:
    """Match key from characters ``first`` to ``last`` (1-based, inclusive)."""
    return name_key(col, first, last - first + 1)


def halfwidth_brackets(col: str | Column) -> Column:
    """Full-width brackets and spaces to half-width ones."""
    return F.translate(_c(col), "（）【】　", "()[] ")


def company_name_key(col: str | Column) -> Column:
    """Company-name match key: trimmed, full-width brackets/spaces to half-width, upper-cased."""
    return F.upper(halfwidth_brackets(strip_ws(col)))


def clean_phone(col: str | Column) -> Column:
    """Normalised phone number, or NULL when it is not a plausible number.

    Drops a leading ``+86``, everything from an extension marker (``转`` or
    ``ext``) on and every non-digit. Valid numbers have 11-15 digits when
    they start with 0 (area code), else 7-15; one repeated digit and the runs
    ``12345678``/``87654321`` are rejected.
    """
    digits = raw_phone_digits(col)
    ok = (
        F.when(digits.startswith("0"), F.length(digits).between(11, 15))
        .otherwise(F.length(digits).between(7, 15))
        & ~digits.rlike(r"^(\d)\1*$")
        & ~digits.contains("12345678")
        & ~digits.contains("87654321")
    )
    return F.when((F.length(digits) > 0) & ok, digits)


def raw_phone_digits(col: str | Column) -> Column:
    """Phone digits after removing the +86 prefix and any extension; no validity test."""
    s = strip_ws(col)
    s = F.regexp_replace(s, r"^\+86", "")
    s = F.regexp_replace(s, r"(转|ext).*$", "")
    return F.regexp_replace(s, r"[^0-9]", "")


def is_mobile(col: str | Column) -> Column:
    """Mainland mobile number test on an already cleaned number."""
    return _c(col).rlike(r"^1[3-9][0-9]{9}$")


def clean_email(col: str | Column) -> Column:
    """Trimmed email, or NULL unless it is plausible.

    Kept when longer than 8 characters, not all digits, without CJK
    characters and not starting ``0000@``.
    """
    s = null_if_placeholder(col)
    ok = (
        (F.length(s) > 8)
        & ~s.rlike(r"^[0-9]+$")
        & ~s.rlike(r"[一-鿿㐀-䶿]")
        & ~s.startswith("0000@")
    )
    return F.when(ok, s)


def parse_percent(col: str | Column) -> Column:
    """Stake text to a fraction: ``'12.5%'`` is 0.125, a plain number is itself.

    Thousands commas are removed first; blank text is 0.0; ``--``, other text
    and NULL give NULL.
    """
    s = F.regexp_replace(strip_ws(col), ",", "")
    number = r"-?[0-9]+(\.[0-9]+)?"
    return (
        F.when(s.isNull(), F.lit(None).cast("double"))
        .when(s == "", F.lit(0.0))
        .when(s.rlike(rf"^{number}%$"), F.regexp_extract(s, rf"^({number})%$", 1).try_cast("double") / 100.0)
        .when(s.rlike(rf"^{number}$"), s.try_cast("double"))
    )


def headcount(col: str | Column) -> Column:
    """Headcount of a job post: digits (optionally with ``人``) give that number,
    other non-NULL text (such as ``若干``) gives 1, NULL gives 0."""
    s = strip_ws(col)
    n = F.regexp_extract(s, r"^([0-9]+)人?$", 1)
    return (
        F.when(s.isNull(), F.lit(0).cast("long"))
        .when(n != "", n.try_cast("long"))
        .otherwise(F.lit(1).cast("long"))
    )


def first_nonblank(*cols: str | Column) -> Column:
    """First value that is neither NULL nor a placeholder."""
    return F.coalesce(*[null_if_placeholder(c) for c in cols])


def recode(col: str | Column, mapping: dict, default=None) -> Column:
    """Code to label through a map literal; unknown codes give ``default`` (NULL by default)."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    looked_up = F.try_element_at(F.create_map(*pairs), _c(col)) if pairs else F.lit(None)
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def band(col: str | Column, edges: Iterable[float], labels: Iterable[str]) -> Column:
    """Left-closed bands: the first label whose upper edge is above the value, the last label beyond.

    ``labels`` has one more entry than ``edges``; NULL stays NULL.
    """
    edges, labels = list(edges), list(labels)
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    c = _c(col)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(c < edge, F.lit(label)) if expr is None else expr.when(c < edge, F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(labels[-1])))


def filter_codes(col: str | Column, include: Iterable[str] = (), prefixes: Iterable[str] = (),
                 suffixes: Iterable[str] = (), pattern: str | None = None, exclude: Iterable[str] = ()) -> Column:
    """Code filter: equality list, prefixes, suffixes or a regular expression, minus an exclusion list."""
    c = _c(col)
    cond = F.lit(False)
    include = list(include)
    if include:
        cond = cond | c.isin(include)
    for p in prefixes:
        cond = cond | c.startswith(p)
    for s in suffixes:
        cond = cond | c.endswith(s)
    if pattern:
        cond = cond | c.rlike(pattern)
    exclude = list(exclude)
    if exclude:
        cond = cond & ~c.isin(exclude)
    return F.coalesce(cond, F.lit(False))


def clean_address(col: str | Column, aliases: dict[str, str] | None = None) -> Column:
    """Trimmed address with a doubled leading place name collapsed (``深圳深圳市`` to ``深圳市``) and short
    region names expanded from ``aliases`` (short -> full) unless the full name is already present."""
    s = strip_ws(col)
    s = F.regexp_replace(s, r"^(\p{IsHan}{2,3})\1", "$1")
    for short, full in (aliases or {}).items():
        expand = s.startswith(short) & ~s.startswith(full)
        s = F.when(expand, F.concat(F.lit(full), F.substring(s, len(short) + 1, 1 << 30))).otherwise(s)
    return s


def party_kind(name: str | Column, matched: str | Column, surnames: Iterable[str] = (),
               brands: Iterable[str] = ()) -> Column:
    """Kind of a named party: 0 company (matched in the registry), 2 other (a known brand), 1 person
    (two or three Han characters starting with a known surname), else NULL."""
    n = strip_ws(name)
    surnames = list(surnames)
    person = n.rlike(r"^\p{IsHan}{2,3}$")
    if surnames:
        person = person & F.substring(n, 1, 1).isin(surnames)
    return (F.when(_c(matched).isNotNull(), F.lit(0)).when(n.isin(list(brands)), F.lit(2))
            .when(person, F.lit(1)))


def scrub_text(col: str | Column, min_length: int = 5, boilerplate: Iterable[str] = (),
               placeholder: str = "暂无") -> Column:
    """Text without markup tags and collapsed white space; ``placeholder`` when it is shorter than
    ``min_length`` characters, one of the ``boilerplate`` phrases, or contains no Han character."""
    s = F.regexp_replace(_c(col), r"<[^>]*>", "")
    s = strip_ws(F.regexp_replace(s, r"[\s 　]+", " "))
    bad = s.isNull() | (F.length(s) < min_length) | ~s.rlike(r"\p{IsHan}")
    boilerplate = list(boilerplate)
    if boilerplate:
        bad = bad | s.isin(boilerplate)
    return F.when(bad, F.lit(placeholder)).otherwise(s)
