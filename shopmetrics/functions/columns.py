"""Shared column expressions: ids, dates, money, rounding and labels.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "MICROS", "exact_avg", "exact_sum", "session_id", "traffic_source_id", "micros", "micros_sum", "parse_visit_date",
    "visit_date_is_valid", "year_month", "month_index", "quarter_label", "round_half_away",
    "page_section", "md5_hex", "growth_pct", "band", "shift_months", "as_date",
    "epoch_millis_ntz", "epoch_seconds_ntz", "ntz_lit", "local_day_of_week", "local_hour", "asc_nf",
]

# Money in the export is in micros: 1,000,000 = one currency unit.
MICROS = 1_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def session_id(visitor="fullVisitorId", visit="visitId") -> Column:
    """Visit key as text: ``<fullVisitorId>-<visitId>``."""
    return F.concat(_c(visitor), F.lit("-"), _c(visit).cast("string"))


def traffic_source_id(ts="trafficSource") -> Column:
    """Channel id: source, medium, campaign and ad content joined by ``-``.

    Campaign and ad content read ``not set`` when NULL; a NULL source or
    medium makes the whole id NULL (``concat`` propagates NULL).
    """
    t = _c(ts)
    return F.concat(t["source"], F.lit("-"), t["medium"], F.lit("-"),
                    F.coalesce(t["campaign"], F.lit("not set")), F.lit("-"),
                    F.coalesce(t["adContent"], F.lit("not set")))


def micros(col) -> Column:
    """Micros to currency units as a double; NULL stays NULL."""
    return _c(col) / F.lit(float(MICROS))


def micros_sum(col, zero_when_empty: bool = False) -> Column:
    """Sum micros exactly as integers, then convert once to currency units."""
    total = F.sum(_c(col))
    if zero_when_empty:
        total = F.coalesce(total, F.lit(0))
    return total / F.lit(float(MICROS))


def exact_sum(col, scale: int = 6) -> Column:
    """Sum of a double column in decimal arithmetic, returned as double.

    Money in currency units has at most six decimals (whole micros), so the
    decimal sum is exact; unlike a sum of doubles it does not depend on the
    order in which partitions are added, so results do not change with
    partitioning.
    """
    return F.sum(_c(col).cast(f"decimal(38,{scale})")).cast("double")


def exact_avg(col, scale: int = 12) -> Column:
    """Mean of a double column in decimal arithmetic, independent of summation order."""
    return F.avg(_c(col).cast(f"decimal(38,{scale})")).cast("double")


def visit_date_is_valid(date="date") -> Column:
    """True when the text is eight digits naming a real calendar day."""
    d = _c(date)
    return F.coalesce(d.rlike("^[0-9]{8}$") & F.try_to_date(d, "yyyyMMdd").isNotNull(), F.lit(False))


def parse_visit_date(date="date") -> Column:
    """``yyyyMMdd`` text to a date; NULL when invalid (never raises)."""
    d = _c(date)
    return F.when(d.rlike("^[0-9]{8}$"), F.try_to_date(d, "yyyyMMdd"))


def year_month(date) -> Column:
    return F.date_format(_c(date), "yyyy-MM")


def month_index(date) -> Column:
    """Months since year 0, so that calendar neighbours differ by one."""
    d = _c(date)
    return F.year(d).cast("long") * 12 + F.month(d).cast("long") - 1


def quarter_label(date) -> Column:
    d = _c(date)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def round_half_away(x, digits: int = 2) -> Column:
    """Round halves away from zero on the double's exact value.

    ``F.round`` rounds the shortest decimal text of a double (1.005 -> 1.01)
    whereas the binary value of 1.005 lies below the half; this expression
    rounds the binary value, like most SQL engines.
    """
    v = _c(x)
    scale = float(10 ** digits)
    return F.signum(v) * F.floor(F.abs(v) * scale + 0.5) / scale + F.lit(0.0)


def page_section(path) -> Column:
    """Text after a leading ``/`` up to the next ``/`` or ``?``; NULL without one."""
    p = _c(path)
    return F.when(p.startswith("/"), F.regexp_extract(p, r"^/([^/?]*)", 1))


def md5_hex(*parts) -> Column:
    """Lowercase hex MD5 of the parts joined by ``-`` (NULL if any is NULL)."""
    pieces = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(_c(part).cast("string"))
    return F.md5(F.concat(*pieces))


def growth_pct(value, previous, guard: str = "positive") -> Column:
    """(value - previous) / previous * 100.

    ``guard='positive'`` gives NULL unless previous > 0; ``'nonzero'`` gives
    NULL when previous is 0 or NULL.
    """
    v, p = _c(value), _c(previous)
    cond = p > 0 if guard == "positive" else (p != 0)
    return F.when(cond, (v - p) / p * 100.0)


def band(value, bands, otherwise: str) -> Column:
    """First matching label of ``[(predicate_fn, label), ...]``; NULL takes ``otherwise``."""
    v = _c(value)
    expr = None
    for predicate, label in bands:
        expr = F.when(predicate(v), label) if expr is None else expr.when(predicate(v), label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def shift_months(day, months: int) -> _dt.date:
    """Calendar month shift that clamps to the month end (like ``add_months``)."""
    d = as_date(day)
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    nxt = _dt.date(year + (month // 12), month % 12 + 1, 1)
    last = (nxt - _dt.timedelta(days=1)).day
    return _dt.date(year, month, min(d.day, last))


def ntz_lit(value: _dt.datetime) -> Column:
    """A zone-free timestamp literal with the wall-clock time of ``value``.

    Built from text: a Python ``datetime`` literal would be read in the
    Python process's zone and cast in the session's.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _epoch_ntz() -> Column:
    return ntz_lit(_dt.datetime(1970, 1, 1))


def epoch_millis_ntz(ms) -> Column:
    """Milliseconds since 1970-01-01 UTC as a zone-free timestamp."""
    return _epoch_ntz() + F.make_dt_interval(secs=_c(ms).cast("decimal(20,3)") / 1000)


def epoch_seconds_ntz(secs) -> Column:
    """Seconds since 1970-01-01 UTC as a zone-free timestamp."""
    return _epoch_ntz() + F.make_dt_interval(secs=_c(secs).cast("decimal(20,0)"))


def local_day_of_week(epoch_secs, offset_hours: int) -> Column:
    """English weekday name of an epoch-seconds instant shifted by ``offset_hours``."""
    shifted = _c(epoch_secs) + F.lit(offset_hours * 3600)
    day = F.date_add(F.lit(_dt.date(1970, 1, 1)), F.floor(shifted / 86400).cast("int"))
    return F.date_format(day, "EEEE")


def local_hour(epoch_secs, offset_hours: int) -> Column:
    shifted = _c(epoch_secs) + F.lit(offset_hours * 3600)
    return F.floor(F.pmod(shifted, F.lit(86400)) / 3600).cast("int")


def asc_nf(*cols) -> list[Column]:
    """Ascending, NULLs first, for deterministic tie-breaks."""
    return [_c(c).asc_nulls_first() for c in cols]
