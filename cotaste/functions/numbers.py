"""SQL expressions for rounding and formatting doubles."""


def is_finite(value: str) -> str:
    """Return a predicate that is true for finite values, false for NaN and infinities, and null for null."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def round_to_hundredths(value: str) -> str:
    """Convert ``value`` to a whole number of hundredths, rounding half-even on its exact binary value.

    1.125 gives 112, 0.025 gives 3 and 0.075 gives 7. ``round`` and ``bround`` use the decimal representation
    instead, and ``rint(value * 100)`` is wrong when the product itself was rounded to a tie. Ties are therefore
    broken by the product's rounding error: ``value`` is split at float precision into high and low parts that
    each multiply by 100 exactly, and the sign of the remainder determines the rounding direction.

    The result is a double. Sums of these values are exact in any order up to 2^53 hundredths. Beyond that
    they lose precision like any double, so an extreme outlier rating cannot fail a job with an overflow.
    """
    scaled = f"(({value}) * 100D)"
    high = f"double(float({value}))"
    error = f"({high} * 100D - {scaled}) + (({value}) - {high}) * 100D"
    return f"rint({scaled} + IF(abs({scaled} - rint({scaled})) = 0.5D, 0.5D * signum({error}), 0D))"


def rounded_sort_key(value: str) -> str:
    """Build a sort key from ``value`` rounded to nine decimals, so floating-point summation error cannot break ties."""
    return f"(rint(({value}) * 1E9D) + 0D)"


def format_double(value: str) -> str:
    """Format the double ``value`` as the shortest string that round-trips, such as 5.0, 4.3 or 1.0E7.

    Before Java 19, a plain cast prints extra digits for some values in scientific notation
    (2.0E23 as 1.9999999999999998E23). Long strings are therefore retried with 15 significant digits,
    then with 16 (rounded or truncated), before falling back to 17.
    """
    cast_str = f"string({value})"
    digits_15, digits_16, digits_17 = (
        f"format_string('%.{precision}E', {value})" for precision in (14, 15, 16)
    )
    candidates = (
        digits_15,
        digits_16,
        f"regexp_replace({digits_17}, '[0-9]E', 'E')",
        digits_17,
    )
    shortest = (
        "coalesce("
        + ", ".join(
            f"IF(double({text}) = {value}, {text}, NULL)" for text in candidates
        )
        + ")"
    )
    normalized = f"regexp_replace({shortest}, '([.][0-9]+?)0*E[+]?(-?)0*', '$1E$2')"
    in_fixed_notation_range = f"(abs({value}) >= 1E-3D AND abs({value}) < 1E7D)"
    return f"IF({in_fixed_notation_range} OR length({cast_str}) < 19, {cast_str}, {normalized})"


def l2_norm(vector: str) -> str:
    """Compute the Euclidean norm of an array of doubles."""
    return f"sqrt(aggregate({vector}, 0D, (total, value) -> total + value * value))"
