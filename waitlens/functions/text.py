"""Human-readable wait texts for the CLI report and the dashboard cards."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from waitlens.functions.rounding import decimal_text, round_half_up


def seconds_text(numerator: Column, denominator: Column) -> Column:
    """A wait of numerator/denominator seconds to two places in 'hour' (>= 3600 s), 'min'
    (>= 60 s) or 'sec'; 90 s is '1.50 min', 3600 s '1.00 hour'."""
    n = numerator.cast("long")
    d = denominator.cast("long")
    as_unit = lambda k, unit: F.concat(decimal_text(round_half_up(n, d * F.lit(k), 2), 2), F.lit(" " + unit))
    return (F.when(n >= d * F.lit(3600), as_unit(3600, "hour"))
            .when(n >= d * F.lit(60), as_unit(60, "min"))
            .otherwise(as_unit(1, "sec")))


def minutes_text(numerator: Column, denominator: Column) -> Column:
    """A wait of numerator/denominator seconds to one place in 'hours' (above 60 minutes) or
    'min'; 3600 s is '60.0 min', 3601 s '1.0 hours', 15 s '0.3 min'."""
    n = numerator.cast("long")
    d = denominator.cast("long")
    return (F.when(n > d * F.lit(3600),
                   F.concat(decimal_text(round_half_up(n, d * F.lit(3600), 1), 1), F.lit(" hours")))
            .otherwise(F.concat(decimal_text(round_half_up(n, d * F.lit(60), 1), 1), F.lit(" min"))))
