"""Numeric Column helpers that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"

PRICE_TYPE = "decimal(30,15)"


def parse_int(text: Column) -> Column:
    """Plain integer text as int; null for anything else or out of range."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column, type_name: str = PRICE_TYPE) -> Column:
    """Number text as an exact decimal; null when it does not parse."""
    return text.try_cast(type_name)


def parse_double(text: Column) -> Column:
    return text.try_cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when either is null or den is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def four_price_mean(o: Column, h: Column, l: Column, c: Column) -> Column:
    """(open + high + low + close) / 4, null if any part is null."""
    return (o + h + l + c) / F.lit(4.0)


def simple_return(buy: Column, sell: Column, income: Column | None = None) -> Column:
    """(sell + income - buy) / buy in double; null on null operands or zero buy."""
    gain = sell.cast("double") - buy.cast("double")
    if income is not None:
        gain = sell.cast("double") + income.cast("double") - buy.cast("double")
    return F.try_divide(gain, buy.cast("double"))
