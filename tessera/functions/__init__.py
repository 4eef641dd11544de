"""Column expressions shared by operators and reports."""

from tessera.functions.scalars import (
    bin_labeled,
    contains_ignore_case,
    first_digits,
    parse_day_month_year,
    round_half_away,
    to_decimal_or_zero,
    whole_number_or_zero,
)
