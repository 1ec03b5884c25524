"""Numeric parsing, exact sums and range checks for unsigned keys."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    conv,
    format_string,
    get,
    length,
    lit,
    ltrim,
    raise_error,
    regexp_extract,
    rtrim,
    split,
    translate,
    unbase64,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from starloom.functions.binding import let

AMOUNT_TYPE = "decimal(10,4)"
AMOUNT_LIMIT = 1_000_000
AMOUNT_SUM_TYPE = "decimal(28,4)"
PRODUCT_SUM_TYPE = "decimal(38,8)"

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BASE64_PATTERN = (
    r"\A(?=.)(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
)


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number with optional sign, point and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse an amount rounded to four decimal places; null if it is malformed or overflows."""
    # Check the magnitude as a double first to keep extreme exponents out of decimal arithmetic.
    magnitude = F.abs(when(is_number(text), text).cast("double"))
    return when(magnitude < 1e-6, lit(0).cast(AMOUNT_TYPE)).when(
        magnitude <= AMOUNT_LIMIT, text.try_cast(AMOUNT_TYPE)
    )


def parse_exact(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal; null if it is malformed or does not fit ``data_type`` without rounding."""

    def cast_if_exact(parts: Column) -> Column:
        mantissa = parts[0]
        exponent = zeroifnull(get(parts, 1).cast("double"))
        digits = translate(mantissa, "+-.", "")
        significant_length = length(rtrim(digits, lit("0")))
        mantissa_scale = length(regexp_extract(mantissa, r"\.(.*)", 1))
        required_scale = (
            mantissa_scale - (length(digits) - significant_length) - exponent
        )
        in_range = F.abs(text.cast("double")) < 10.0**data_type.precision
        return when(significant_length == 0, lit(0).cast(data_type)).when(
            (required_scale <= data_type.scale) & in_range, text.try_cast(data_type)
        )

    return when(is_number(text), let(split(text, "[eE]"), cast_if_exact))


def parse_unscaled(base64: Column, data_type: DecimalType) -> Column:
    """Decode a decimal of up to 18 digits from its Base64-encoded unscaled value.

    Expects padded Base64 of a big-endian two's-complement integer. Returns null if the input is
    malformed or the value overflows ``data_type``.
    """

    def decode_hex(hex_string: Column) -> Column:
        is_negative = hex_string >= "8"
        digits = ltrim(hex_string, when(is_negative, "F").otherwise("0"))
        unsigned = conv(concat(lit("0"), digits), 16, 10).cast("long")
        sign_offset = call_function(
            "shiftleft", is_negative.cast("long"), 4 * length(digits)
        )
        unscaled = when(length(digits) <= 15, unsigned - sign_offset)
        return (unscaled * lit(Decimal(1).scaleb(-data_type.scale))).try_cast(data_type)

    return when(base64.rlike(_BASE64_PATTERN), let(F.hex(unbase64(base64)), decode_hex))


def parse_id(text: Column) -> Column:
    """Parse an ID of 1 to 18 digits as a long; null for any other input."""
    return regexp_extract(text, r"\A[0-9]{1,18}\z", 0).try_cast("long")


def zero_if_null(value: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Cast the value to ``data_type``, replacing null with 0."""
    return coalesce(value.cast(data_type), lit(0).cast(data_type))


def total(value: Column | str, data_type: str = AMOUNT_SUM_TYPE) -> Column:
    """Return the exact sum of the non-null values, or 0 if there are none."""
    return zero_if_null(F.sum(value), data_type)


def unsigned_max(bits: int) -> int:
    """Return the largest unsigned integer of the given bit width that fits in a signed long."""
    return 2 ** min(bits, 63) - 1


def require_unsigned(col_name: str, bits: int) -> Column:
    """Return the column unchanged, failing the job on nulls or values outside the unsigned range."""
    key = col(col_name)
    message = format_string(f"{col_name} = %s does not fit {bits} unsigned bits", key)
    return when(key.between(0, unsigned_max(bits)), key).otherwise(raise_error(message))
