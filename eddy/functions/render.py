"""Text renderings of records, as the print and text sinks write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000


def _text(c: Column) -> Column:
    """String form of a value, with null written as ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def timestamp_text(epoch_ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.f`` in UTC.

    The fraction is the milliseconds without trailing zeros, keeping at least
    one digit: 1200 gives ``1970-01-01 00:00:01.2``, 0 gives ``...00.0``.
    Built from integer arithmetic, so it does not depend on the session time
    zone. Null stays null.
    """
    days = F.floor(epoch_ms / F.lit(_MS_PER_DAY)).cast("int")
    rem = F.pmod(epoch_ms, F.lit(_MS_PER_DAY))
    date = F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")
    clock = F.format_string(
        "%02d:%02d:%02d",
        (rem / 3_600_000).cast("long"),
        (rem / 60_000).cast("long") % 60,
        (rem / 1000).cast("long") % 60,
    )
    frac = F.regexp_replace(F.format_string("%03d", rem % 1000), "0{1,2}$", "")
    return F.when(epoch_ms.isNull(), F.lit(None)).otherwise(F.concat(date, F.lit(" "), clock, F.lit("."), frac))


def event_text(user: Column, url: Column, epoch_ms: Column) -> Column:
    """A click as ``Event{user='…', url='…', timestamp='…'}``, values unescaped."""
    return F.concat(
        F.lit("Event{user='"),
        _text(user),
        F.lit("', url='"),
        _text(url),
        F.lit("', timestamp='"),
        _text(timestamp_text(epoch_ms)),
        F.lit("'}"),
    )


def tuple_text(*fields: Column) -> Column:
    """A tuple as ``(a,b,...)`` with nulls written as ``null``."""
    parts: list[Column] = [F.lit("(")]
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(_text(f))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def print_prefix(label: str | None, shard: Column | None) -> Column:
    """Prefix of a printed line: ``label:N> ``, ``label> ``, ``N> `` or nothing.

    ``shard`` is the 0-based shard that prints the line; pass None for a
    single-shard sink, which leaves the number out.
    """
    if shard is None:
        return F.lit(f"{label}> " if label else "")
    head = F.lit(f"{label}:") if label else F.lit("")
    return F.concat(head, (shard + 1).cast("string"), F.lit("> "))
