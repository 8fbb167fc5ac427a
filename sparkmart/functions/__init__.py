"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from sparkmart.functions.money import (
    MONEY,
    line_amount,
    mean_half_up,
    money_to_double,
    ratio_half_up,
    sum_money,
)
from sparkmart.functions.nested import bucket_label, field_or, first_key_or, first_or
from sparkmart.functions.text import WHITESPACE, norm_key, trimmed, upper_key

__all__ = [
    "MONEY",
    "WHITESPACE",
    "bucket_label",
    "field_or",
    "first_key_or",
    "first_or",
    "line_amount",
    "mean_half_up",
    "money_to_double",
    "norm_key",
    "ratio_half_up",
    "sum_money",
    "trimmed",
    "upper_key",
]
