"""Scalar column expressions.

Each metric is defined once here as a `Column`, so the batch marts, the
streaming marts and the checks all agree. All of them are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schemas import MONEY

# The four funnel steps, in funnel order; they are also the mart column names.
FUNNEL_TYPES: tuple[str, ...] = ("impression", "click", "add_cart", "purchase")
PURCHASE = "purchase"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_type(event_type: Column | str, name: str) -> Column:
    """True when the event type equals `name` exactly (case and spaces matter)."""
    return _col(event_type) == F.lit(name)


def calendar_date(event_time: Column | str = "event_time") -> Column:
    """Calendar date of an event time; a NULL time fails the query."""
    t = _col(event_time)
    return F.when(
        t.isNull(), F.raise_error(F.lit("event_time is NULL: every event needs a time"))
    ).otherwise(F.to_date(t)).cast(T.DateType())


def purchase_value(
    event_type: Column | str = "event_type",
    quantity: Column | str = "quantity",
    price: Column | str = "price",
) -> Column:
    """Revenue of one event: quantity x price on an exact 'purchase', else 0.00.

    A NULL quantity or price contributes 0.00, so sums never turn NULL.
    """
    product = F.coalesce((_col(quantity) * _col(price)).cast(MONEY), F.lit(0).cast(MONEY))
    return F.when(is_type(event_type, PURCHASE), product).otherwise(F.lit(0).cast(MONEY))


def round_money(c: Column | str) -> Column:
    """Round to 2 places, half up, as DECIMAL(18,2)."""
    return F.round(_col(c), 2).cast(MONEY)


def safe_rate(num: Column | str, den: Column | str, dtype: T.DecimalType = T.DecimalType(10, 4)) -> Column:
    """num / den rounded half up to 4 places; 0 when den is 0 or either is NULL.

    The division runs in decimal, never in floating point, so ties round the
    same way on every engine. The numerator is a count or an amount with at
    most 4 decimals and the denominator a count; with these input types the
    quotient keeps 16 decimals before the final rounding, exact for any
    denominator below 5e11.
    """
    n = _col(num).cast(T.DecimalType(26, 4))
    d = _col(den).cast(T.DecimalType(20, 0))
    ratio = F.try_divide(n, F.when(d != 0, d))
    return F.coalesce(F.round(ratio, 4), F.lit(0)).cast(dtype)


def days_after(date: Column | str, cohort: Column | str) -> Column:
    """Whole days from `cohort` to `date`, as an integer."""
    return F.datediff(_col(date), _col(cohort)).cast("int")


def epoch_micros(time: Column | str) -> Column:
    """Microseconds from the start of 1970 to a time without zone, by calendar: no clock change affects it."""
    t = _col(time)
    seconds = F.datediff(t, F.lit("1970-01-01")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
