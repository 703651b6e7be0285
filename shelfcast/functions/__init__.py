"""Column expressions shared by the operators."""

from shelfcast.functions.columns import (
    date_part_columns,
    flag_as_int,
    log1p_defined,
    normalize_label,
    weekday_monday0,
)

__all__ = ["date_part_columns", "flag_as_int", "log1p_defined", "normalize_label", "weekday_monday0"]
