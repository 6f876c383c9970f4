"""SQL expressions for parsing delimited lines. Parsers return null for invalid input, regardless of ANSI mode."""

# Every character up to and including U+0020 counts as padding.
_PADDING_CHARS = "".join(f"\\u{code:04x}" for code in range(0x20, -1, -1))
_PADDING_PATTERN = r"[\x00-\x20]*+"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?[0-9]++{_PADDING_PATTERN}\z"
_DECIMAL_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING_PATTERN}\z"


def strip(text: str) -> str:
    """Strip leading and trailing padding from ``text``, including the tabs and carriage returns ``trim`` leaves.

    Trimming by a character set is slow, so it is only applied to values that start or end with padding.
    """
    return f"IF(ascii({text}) > 32 AND ascii(right({text}, 1)) > 32, {text}, btrim({text}, '{_PADDING_CHARS}'))"


def extract_field(text: str, separator: str, position: int) -> str:
    """Extract the field at the 1-based ``position``, or an empty string if there are too few fields.

    Equivalent to ``split_part``, but avoids compiling a regular expression for every row.
    """
    if position == 1:
        return f"substring_index({text}, '{separator}', 1)"
    padded = f"concat({text}, '{separator * (position - 1)}')"
    return f"substring_index(substring_index({padded}, '{separator}', {position}), '{separator}', -1)"


def parse_integer(text: str) -> str:
    """Parse optionally signed ASCII digits as a 64-bit integer. For example, 007 parses as 7 and 7.0 is invalid."""
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a decimal such as 4, 4., .5 or 1.0E7 as a double.

    NaN, Infinity, 4d and 0x1p2 are invalid. 1e999 overflows to infinity.
    """
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"
