"""String expressions over cell text.

Every function maps Columns to a Column built from Spark's native
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that stand for "no value" in the landing spreadsheets.
NULL_TOKENS = ("NA",)
# Amount cells also use the summation sign as a placeholder.
AMOUNT_NULL_TOKENS = ("NA", "∑")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c, tokens=NULL_TOKENS) -> Column:
    """Null for a cell that is blank after trimming or equals a null token."""
    c = _col(c)
    return F.when((F.trim(c) == "") | c.isin(*tokens), F.lit(None)).otherwise(c)


def normalize_label(c, case: str | None = "lower", strip: bool = True) -> Column:
    """Case folding plus optional trimming, for matching labels."""
    c = _col(c)
    if strip:
        c = F.trim(c)
    if case == "lower":
        c = F.lower(c)
    elif case == "upper":
        c = F.upper(c)
    return c


# Letters and digits in any script, underscore, dot and hyphen, on both sides of '@'.
EMAIL_PATTERN = r"[\p{L}\p{Nd}_.\-]+@[\p{L}\p{Nd}_.\-]+"


def extract_emails(c) -> Column:
    """Every e-mail-like run in the text, comma-joined; '' if none; null stays null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.array_join(F.regexp_extract_all(c, F.lit(EMAIL_PATTERN), 0), ",")
    )


def tax_id_digits(c, n: int = 14) -> Column:
    """The first n digits of the text after dropping every non-digit."""
    c = _col(c)
    return F.substring(F.regexp_replace(c, r"[^0-9]", ""), 1, n)


def split_label(c, sep: str = "/", index: int = 0) -> Column:
    """Piece `index` of the text split at a literal separator."""
    return F.get(F.split(_col(c), _regex_literal(sep)), index)


def split_last(c, sep: str = " - ") -> tuple[Column, Column]:
    """Split at the last occurrence of sep: (head, tail); no separator gives (text, null)."""
    c = _col(c)
    pattern = r"^(.*)" + _regex_literal(sep) + r"(.*)$"
    has_sep = c.rlike(pattern)
    head = F.when(has_sep, F.regexp_extract(c, pattern, 1)).otherwise(c)
    tail = F.when(has_sep, F.regexp_extract(c, pattern, 2))
    return head, tail


def ascii_only(c) -> Column:
    """En dash to hyphen, no-break space to space, then every non-ASCII character deleted."""
    c = F.translate(_col(c), "\u2013\u00a0", "- ")
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def count_items(c, empty_tokens=("nenhum", "-")) -> Column:
    """Commas plus one; 0 for null, empty or an 'empty' token."""
    c = _col(c)
    t = F.trim(c)
    return (
        F.when(c.isNull() | (t == "") | t.isin(*empty_tokens), F.lit(0))
        .otherwise(F.regexp_count(c, F.lit(",")) + 1)
        .cast("int")
    )


def count_char(c, ch: str) -> Column:
    """How many times a single character occurs; 0 for null."""
    c = _col(c)
    return F.coalesce(F.regexp_count(c, F.lit(_regex_literal(ch))), F.lit(0)).cast("int")


def display_name(*parts) -> Column:
    """Parts joined by single spaces, nulls and empties skipped, white space collapsed."""
    joined = F.concat_ws(" ", *[_col(p) for p in parts])
    return F.trim(F.regexp_replace(joined, r"\s+", " "))


def file_name(path) -> Column:
    """Base name of a path."""
    return F.regexp_extract(_col(path), r"([^/\\]*)$", 1)


def file_stem(path) -> Column:
    """Base name without its last extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def strip_markup(html, after: str | None = None, before: str | None = None) -> Column:
    """Delete tags and entities, then keep the text between two markers when given."""
    text = F.regexp_replace(F.regexp_replace(_col(html), r"<[^>]*>", ""), r"&[#A-Za-z0-9]+;", "")
    if after is not None:
        text = F.when(F.instr(text, after) > 0, F.substring_index(text, after, -1)).otherwise(text)
    if before is not None:
        text = F.substring_index(text, before, 1)
    return text


def _regex_literal(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\/-" else ch)
    return "".join(out)


def request_url(template: str, *fields) -> Column:
    """One URL per request row: each `{}` of `template` filled, in order, with a field.

    Fields are URL-encoded, so a compact JSON filter (`F.to_json(F.struct(...))`) or a date
    written with slashes can stand in a query string.
    """
    parts = template.split("{}")
    if len(parts) != len(fields) + 1:
        raise ValueError(f"template has {len(parts) - 1} placeholders for {len(fields)} fields")
    pieces: list[Column] = [F.lit(parts[0])]
    for field, tail in zip(fields, parts[1:]):
        pieces += [F.url_encode(_col(field).cast("string")), F.lit(tail)]
    return F.concat(*pieces)
