"""Synthetic data providers that map a row's random 64-bit ``draw`` to a column value."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer(draw: Column, low: int, high: int) -> Column:
    """Sample an integer uniformly from ``[low, high]``, cast to int if both bounds fit in 32 bits."""
    if low > high:
        raise ValueError(f"the range from {low} to {high} is empty")
    value = F.pmod(draw, F.lit(high - low + 1)) + low
    return value.cast("int") if -(2**31) <= low and high < 2**31 else value


def uniform(draw: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Sample a double uniformly from ``[low, high)``."""
    return F.shiftrightunsigned(draw, 11) / float(2**53) * (high - low) + low


def boolean(draw: Column, probability: float = 0.5) -> Column:
    return uniform(draw) < probability


def choice(draw: Column, values: Sequence) -> Column:
    """Sample one of ``values`` with equal probability."""
    return F.lit(list(values))[integer(draw, 0, len(values) - 1)]


def date_between(draw: Column, first: date | str, last: date | str) -> Column:
    """Sample a date uniformly from ``first`` to ``last``, inclusive."""
    first = date.fromisoformat(str(first))
    last = date.fromisoformat(str(last))
    return F.date_add(F.lit(first), integer(draw, 0, (last - first).days))


def birth_date(
    draw: Column, as_of: date | str, minimum_age: int, maximum_age: int
) -> Column:
    """Sample a birth date uniformly for a person whose age on ``as_of`` is in the given range."""
    return date_between(
        draw,
        *birth_date_range(date.fromisoformat(str(as_of)), minimum_age, maximum_age),
    )


def birth_date_range(
    as_of: date, minimum_age: int, maximum_age: int
) -> tuple[date, date]:
    """Return the earliest and latest birth dates for a person whose age on ``as_of`` is in the given range."""
    return _subtract_years(as_of, maximum_age + 1) + timedelta(days=1), _subtract_years(
        as_of, minimum_age
    )


def _subtract_years(base_date: date, years: int) -> date:
    try:
        return base_date.replace(year=base_date.year - years)
    except ValueError:
        return base_date.replace(year=base_date.year - years, day=28)


PROVIDERS: dict[str, Callable[..., Column]] = {
    provider.__name__: provider
    for provider in (integer, uniform, boolean, choice, date_between, birth_date)
}
