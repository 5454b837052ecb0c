"""Column helpers for landed text: line endings, field cleaning, printable scrubbing and safe parsing.

Everything here builds a JVM-side ``Column`` expression, so it stays inside whole-stage code generation.
Java regular expressions treat ``$`` as "end, or before a final line terminator", so patterns that must anchor
at the very end of a value use ``\\z``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedframe.functions.columns import as_col


def drop_trailing_cr(col: Column | str) -> Column:
    """Remove one carriage return at the very end of a line (residue of CRLF files read on ``\\n``)."""
    return F.regexp_replace(as_col(col), r"\r\z", "")


def clean_field(col: Column | str, strip_newlines: bool = False) -> Column:
    """Strip NUL characters at both ends, then trailing whitespace; leading spaces and inner NULs stay.

    With ``strip_newlines`` the first step strips newlines instead of NULs (used for free-text description
    fields), and trailing whitespace is still removed.
    """
    edge = r"^\n+|\n+\z" if strip_newlines else r"^\x00+|\x00+\z"
    return F.regexp_replace(F.regexp_replace(as_col(col), edge, ""), r"\s+\z", "")


def scrub_non_printable(col: Column | str, keep: str = "") -> Column:
    """Replace each character outside printable ASCII (code points 32 to 126) with one space.

    Characters listed in ``keep`` are left alone. Java regex classes match whole code points, so a character
    outside the Basic Multilingual Plane also becomes a single space.
    """
    extra = "".join("\\" + ch if not ch.isalnum() else ch for ch in keep)
    return F.regexp_replace(as_col(col), f"[^\\x20-\\x7E{extra}]", " ")


def skip_prefix(col: Column | str, n: int) -> Column:
    """Drop the first ``n`` characters (code points, not bytes); shorter values become empty."""
    return F.substring(as_col(col), n + 1, 2147483647)


def slice_chars(col: Column | str, start: int, length: int) -> Column:
    """Characters ``start`` (1-based) to ``start + length - 1``; the part past the end is missing, never NULL."""
    return F.substring(as_col(col), start, length)


def digits_to_int(col: Column | str) -> Column:
    """An unsigned integer when the text is ASCII digits only, however many zeros lead, else NULL (never raises)."""
    c = as_col(col)
    return F.when(c.rlike("^[0-9]+\\z"), c.try_cast("int"))


def digits_to_long(col: Column | str, max_digits: int = 18) -> Column:
    """Like :func:`digits_to_int`, as a 64-bit value."""
    c = as_col(col)
    return F.when(c.rlike(f"^[0-9]{{1,{max_digits}}}\\z"), c.try_cast("long"))


def strict_int(col: Column | str) -> Column:
    """A whole number of optional sign and ASCII digits within int range, else NULL.

    ``'-0042'`` gives -42; ``'1.5'``, ``'9.5E1'``, ``' 4'`` and ``''`` give NULL.
    """
    c = as_col(col)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def strict_timestamp(col: Column | str, fmt: str = "yyyyMMddHHmmss") -> Column:
    """A ``timestamp_ntz`` when the text is a valid timestamp of exactly ``fmt``, else NULL.

    ``fmt`` holds yyyy, MM and dd, maybe HH, mm and ss, and marks between them. The digits are put in order and read
    as they stand, so the session's time zone never shifts them.
    """
    c = as_col(col)
    parts = re.split("(yyyy|MM|dd|HH|mm|ss)", fmt)
    if any(ch.isalpha() or ch == "'" for mark in parts[::2] for ch in mark) or not {"yyyy", "MM", "dd"} <= set(parts):
        raise ValueError(f"unsupported timestamp format: {fmt}")
    shape = "".join(f"[0-9]{{{len(p)}}}" if i % 2 else regex_literal(p) for i, p in enumerate(parts))
    year, month, day, hour, minute, second = (
        F.substring(c, fmt.index(p) + 1, len(p)) if p in parts else F.lit("00") for p in ("yyyy", "MM", "dd", "HH", "mm", "ss")
    )
    text = F.concat(F.concat_ws("-", year, month, day), F.lit(" "), F.concat_ws(":", hour, minute, second))
    return F.when(c.rlike(f"^{shape}\\z"), text.try_cast("timestamp_ntz"))


def strict_date(col: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """A date when the text is a valid date of exactly ``fmt``, else NULL."""
    c = as_col(col)
    if fmt.isalpha():
        digits = len(fmt)
        return F.when(c.rlike(f"^[0-9]{{{digits}}}\\z"), F.try_to_date(c, fmt))
    return F.try_to_date(c, fmt)


def typed(col: Column | str, type_name: str) -> Column:
    """Convert text to a declared type; values that do not convert become NULL instead of failing.

    ``int``/``integer``/``bigint``/``long`` accept only an optional sign and digits; ``timestamp`` and ``date``
    accept an optional format after a colon (``timestamp:yyyyMMddHHmmss``). Other names go through ``try_cast``.
    """
    name, _, fmt = type_name.partition(":")
    name = name.strip().lower()
    c = as_col(col)
    if name in ("string", "str", "text", ""):
        return c
    if name in ("int", "integer"):
        return strict_int(c)
    if name in ("bigint", "long"):
        return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("long"))
    if name in ("timestamp", "timestamp_ntz"):
        return strict_timestamp(c, fmt or "yyyyMMddHHmmss")
    if name == "date":
        return strict_date(c, fmt or "yyyy-MM-dd")
    return c.try_cast(name)


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8 text; invalid sequences become U+FFFD, NULL stays NULL, never raises."""
    return F.make_valid_utf8(as_col(col).cast("string"))


def regex_literal(text: str) -> str:
    """A Java regular expression that matches ``text`` literally, every character escaped as needed."""
    return "".join(ch if ch.isalnum() or ch == "_" else "\\" + ch for ch in text)
