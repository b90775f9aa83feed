"""Column expressions that parse decimal text strictly.

Spark's own string-to-double cast accepts suffixes such as ``1d`` and ``1f``
and spellings such as ``Infinity``. Signals must be plain decimal numbers, so
text is matched against a pattern first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Patterns are anchored with \z (end of input), since $ would also match
# before a final line terminator.
DECIMAL_PATTERN = rf"^{DECIMAL}\z"

# Spellings of NaN and infinity: numbers, but not finite ones.
NON_FINITE_PATTERN = r"^(?i)[+-]?(?:nan|inf|infinity)\z"


# The characters a comma-separated line of decimals can hold. Within this
# set, a field that casts to a double is exactly a decimal number: no suffix
# letters, spelled-out values or hexadecimal can appear.
DECIMAL_LINE_CHARS = r"^[0-9eE.+\- ,]*\z"


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def is_non_finite_spelling(text: Column) -> Column:
    return text.rlike(NON_FINITE_PATTERN)


def is_finite(value: Column) -> Column:
    """True for a double that is neither NaN nor infinite (NULL stays NULL)."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def all_finite(values: Column) -> Column:
    """True when an array holds no NULL, NaN or infinite element.

    Uses ``array_max``/``array_min`` (NaN sorts above every number) and
    ``array_compact`` rather than a lambda, so it stays in generated code.
    """
    top, bottom = F.array_max(values), F.array_min(values)
    no_nulls = F.size(F.array_compact(values)) == F.size(values)
    finite = ~F.isnan(top) & (top < F.lit(float("inf"))) & (bottom > F.lit(float("-inf")))
    return no_nulls & ((F.size(values) == 0) | finite)


def decimal_or_null(text: Column) -> Column:
    """The double a strict decimal string denotes, else NULL."""
    return F.when(is_decimal(text), text.try_cast("double"))


def whole_number_or_null(text: Column) -> Column:
    """The int a trimmed string denotes when it is a whole number, else NULL.

    ``5`` and ``5.0`` are whole numbers; ``five``, ``nan`` and ``5.5`` are not.
    """
    t = F.trim(text)
    value = decimal_or_null(t)
    return F.when(
        value.isNotNull() & is_finite(value) & (value == F.floor(value)),
        value.try_cast("int"),
    )


def finite_decimal_or_null(text: Column) -> Column:
    """The double a trimmed decimal string denotes when finite, else NULL."""
    value = decimal_or_null(F.trim(text))
    return F.when(value.isNotNull() & is_finite(value), value)
