"""Column expressions shared by the operators; all are built-in Spark functions."""

from tripstar.functions.text import (
    blank_to_null,
    decimal_text_to_double,
    dotted_datetime_to_ntz,
    is_finite,
    is_whole_number_text,
    trim_spaces,
    whole_text_to_long,
)

__all__ = [
    "blank_to_null",
    "decimal_text_to_double",
    "dotted_datetime_to_ntz",
    "is_finite",
    "is_whole_number_text",
    "trim_spaces",
    "whole_text_to_long",
]
