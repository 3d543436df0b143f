"""Column expressions for the tab-separated wire format.

A wire line is ``timestamp_ms \\t referrer \\t action \\t prevPage \\t visitor
\\t page \\t product`` with no header, quoting or escaping.  Every function
here builds a JVM-side expression, so parsing stays inside whole-stage codegen
and works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourglass.schemas import MS_PER_HOUR, WIRE_FIELDS

# An optional minus sign and ASCII digits, nothing else.  ``\z`` anchors at the
# very end: Java's ``$`` would also match before a final line break.
TIMESTAMP_PATTERN = r"^-?[0-9]+\z"

BYTE_ORDER_MARK = "\ufeff"


def strip_line_ending(c: Column) -> Column:
    """Drop one trailing ``\\r\\n`` or ``\\n``."""
    cut = F.when(c.endswith("\r\n"), F.lit(2)).when(c.endswith("\n"), F.lit(1)).otherwise(F.lit(0))
    return F.left(c, F.length(c) - cut)


def strip_carriage_return(c: Column) -> Column:
    """Drop one trailing ``\\r``."""
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def strip_byte_order_mark(c: Column) -> Column:
    """Drop one leading U+FEFF."""
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substring(c, 2, 2_147_483_647)).otherwise(c)


def strip_trailing_tabs(c: Column) -> Column:
    """Drop every trailing tab; trailing empty fields do not count as fields."""
    return F.rtrim(c, F.lit("\t"))


def split_fields(clean: Column) -> Column:
    """Split a cleaned line on tabs, keeping inner empty fields."""
    return F.split(clean, "\t", -1)


def timestamp_ok(text: Column) -> Column:
    """True when ``text`` is an optional '-' and digits within signed 64 bits."""
    return text.rlike(TIMESTAMP_PATTERN) & text.try_cast("long").isNotNull()


def parse_failure(raw: Column, fields: Column) -> Column:
    """Why a line does not parse (first failing check), or NULL when it does.

    ``fields`` is :func:`split_fields` of the cleaned ``raw``.
    """
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.size(fields) != len(WIRE_FIELDS), F.lit("field_count"))
        .when(~timestamp_ok(F.get(fields, 0)), F.lit("timestamp"))
    )


def hour_bucket(ms: Column) -> Column:
    """Epoch milliseconds truncated toward zero to the hour (a tumbling event-time window).

    ``x - x % n`` truncates toward zero because ``%`` keeps the sign of ``x``;
    it never overflows, even at the 64-bit limits.
    """
    return ms - ms % F.lit(MS_PER_HOUR)


def truncate_to(ms: Column, unit_ms: int) -> Column:
    """Epoch milliseconds truncated toward zero to a multiple of ``unit_ms``."""
    return ms - ms % F.lit(unit_ms)


def activity_columns(fields: Column) -> list[Column]:
    """The typed activity columns of a parsed field array, in wire order plus the hour."""
    ts = F.get(fields, 0).try_cast("long")
    cols = [ts.alias("timestamp_ms"), hour_bucket(ts).alias("timestamp_hour")]
    cols += [F.get(fields, i).alias(name) for i, name in enumerate(WIRE_FIELDS) if i > 0]
    return cols


def under_exposed(purchases: str = "purchase_count", views: str = "page_view_count") -> Column:
    """Page views per purchase by integer division; 0 when there is no purchase."""
    return F.when(F.col(purchases) == 0, F.lit(0).cast("long")).otherwise(
        F.expr(f"`{views}` div `{purchases}`")
    )


def encode_wire_line(
    timestamp_ms: Column,
    referrer: Column,
    action: Column,
    prev_page: Column,
    visitor: Column,
    page: Column,
    product: Column,
    line_end: str = "\n",
) -> Column:
    """Format seven fields as a wire line; a NULL field is written as ''."""
    parts = [timestamp_ms.cast("string"), referrer, action, prev_page, visitor, page, product]
    body = F.concat_ws("\t", *[F.coalesce(p, F.lit("")) for p in parts])
    return F.concat(body, F.lit(line_end)) if line_end else body
