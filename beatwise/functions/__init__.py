"""Column expressions: strict number parsing and vector arithmetic on arrays."""

from beatwise.functions.numbers import (
    DECIMAL_PATTERN,
    decimal_or_null,
    finite_decimal_or_null,
    is_decimal,
    is_finite,
    is_non_finite_spelling,
    whole_number_or_null,
)
from beatwise.functions.vectors import (
    array_mean,
    array_sum,
    correlation_distance,
    euclidean_distance,
    residual,
    squared_distance,
)

__all__ = [
    "DECIMAL_PATTERN",
    "array_mean",
    "array_sum",
    "correlation_distance",
    "decimal_or_null",
    "euclidean_distance",
    "finite_decimal_or_null",
    "is_decimal",
    "is_finite",
    "is_non_finite_spelling",
    "residual",
    "squared_distance",
    "whole_number_or_null",
]
