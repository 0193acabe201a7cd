"""Column-level cleaning rules shared by the silver cleaners and the ingest jobs.

Every rule is a built-in Spark expression, so it runs inside whole-stage code
generation; none needs a Python UDF. All parsing uses ``try_*`` functions so a
bad value becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.functions.numeric import nan_to_null

# White space as Python's str.isspace() defines it: ASCII controls \t-\r and
# \x1c-\x1f, NEL, and every Unicode separator (no-break, em, ideographic spaces).
_WS = r"[\s\x{0b}\x{85}\x{1c}-\x{1f}\p{Z}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# Canonical order status for each accepted spelling (exact, case-sensitive).
STATUS_SPELLINGS = {
    "PLACED": ["placed", "Placed", "order_placed", "new", "PLACED", "pending"],
    "SHIPPED": ["shipped", "Shipped", "dispatched", "in_transit", "SHIPPED", "out_for_delivery"],
    "CANCELLED": ["cancelled", "Canceled", "CANCELLED", "cancel", "void", "VOID"],
}
UNKNOWN_STATUS = "UNKNOWN"

# Misspelled clickstream event types and their fixes.
EVENT_TYPE_FIXES = {"veiw": "view", "clck": "click"}

# Accepted signup date layouts, tried in this order: the shape a value must have,
# and the pattern that then reads it (the date must also exist).
SIGNUP_DATE_FORMATS = [
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
]

# Text timestamps accepted as written: a date, or a date and time with an optional fraction.
_TS_TEXT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"
# Epoch seconds above this bound are read as timestamps in silver.
EPOCH_MIN_SECONDS = 1_000_000_000
# Largest epoch second that still fits a timestamp (9999-12-31 23:59:59).
_EPOCH_MAX_SECONDS = 253_402_300_799


def wall_clock(value) -> Column:
    """A zone-less timestamp literal for a naive datetime, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def strip_tags(col: Column | str) -> Column:
    """Delete every ``<...>`` tag; entities such as ``&amp;`` are left alone."""
    return F.regexp_replace(_c(col), r"<[^>]+>", "")


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Runs are maximal sequences of letters of any script, so ``o'neil`` gives
    ``O'Neil`` and ``3rd`` gives ``3Rd``; ``initcap`` would split on spaces only.
    """
    c = _c(col)
    pieces = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 2147483647))),
        ).otherwise(p),
    )
    return F.when(c.isNotNull(), F.array_join(fixed, ""))


def parse_mixed_date(col: Column | str, formats: list[tuple[str, str]] | None = None) -> Column:
    """First of the given layouts that reads the whole trimmed value as a real date."""
    t = strip_ws(col)
    return F.coalesce(
        *[F.when(t.rlike(shape), F.try_to_date(t, fmt)) for shape, fmt in (formats or SIGNUP_DATE_FORMATS)]
    )


def parse_iso_date(col: Column | str) -> Column:
    """A ``yyyy-MM-dd`` date, else null."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def canonical_status(col: Column | str) -> Column:
    """Map the accepted spellings to PLACED, SHIPPED or CANCELLED; anything else is UNKNOWN."""
    c = _c(col)
    expr = None
    for canon, spellings in STATUS_SPELLINGS.items():
        cond = c.isin(spellings)
        expr = F.when(cond, F.lit(canon)) if expr is None else expr.when(cond, F.lit(canon))
    return expr.otherwise(F.lit(UNKNOWN_STATUS))


def fix_values(col: Column | str, fixes: dict[str, str]) -> Column:
    """Replace whole values found in ``fixes``; other values pass through."""
    c = _c(col)
    expr = None
    for wrong, right in fixes.items():
        expr = F.when(c == wrong, F.lit(right)) if expr is None else expr.when(c == wrong, F.lit(right))
    return expr.otherwise(c)


def parse_amount(col: Column | str, token: str) -> Column:
    """Remove every literal ``token``, trim and read as a decimal number; null when unreadable.

    A cast alone would also read ``12d``, ``0x1p3`` and ``Infinity``.
    """
    cleaned = strip_ws(F.replace(_c(col), F.lit(token), F.lit("")))
    return F.when(cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), cleaned.try_cast("double"))


def fill_double(col: Column | str, default: float) -> Column:
    """Missing (null or NaN) doubles become ``default``."""
    return F.coalesce(nan_to_null(_c(col)), F.lit(float(default)))


def whole_number(col: Column | str, default: int) -> Column:
    """Truncate toward zero to a long; missing or unreadable values become ``default``."""
    return F.coalesce(nan_to_null(_c(col)).try_cast("long"), F.lit(int(default)))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Seconds since 1970-01-01 UTC as a zone-less timestamp, independent of the session zone."""
    ok = seconds.between(-_EPOCH_MAX_SECONDS, _EPOCH_MAX_SECONDS)
    return F.when(ok, F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


def text_timestamp(col: Column) -> Column:
    """``yyyy-MM-dd``, optionally followed by ``T`` or a space and ``HH:mm:ss[.f]``; else null."""
    return F.when(col.rlike(_TS_TEXT), col.try_cast("timestamp_ntz"))


def unify_timestamp(col: Column | str, min_epoch: int | None = EPOCH_MIN_SECONDS) -> Column:
    """One zone-less timestamp from epoch-second digits or an ISO date/time string.

    A trimmed all-digit value is epoch seconds when it exceeds ``min_epoch``
    (any all-digit value when ``min_epoch`` is None); otherwise text forms are
    read as written, and everything else (``NaT``, small numbers) is null.
    """
    t = strip_ws(col)
    digits = t.rlike(r"^[0-9]+$")
    n = t.try_cast("long")
    is_epoch = digits & n.isNotNull()
    if min_epoch is not None:
        is_epoch = is_epoch & (n > F.lit(min_epoch))
    return F.when(is_epoch, epoch_seconds_to_ts(n)).when(~digits, text_timestamp(t))
