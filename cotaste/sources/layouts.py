"""Record layouts of the text files. All are headerless UTF-8, without quoting or escaping.

Padding around a line or a number is ignored, as are extra fields. A line is well-formed if
every field in its layout is present and valid; otherwise the entire line is malformed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cotaste.functions.numbers import is_finite, format_double
from cotaste.functions.text import extract_field, parse_decimal, parse_integer, strip

TAB = r"\t"


@dataclass(frozen=True)
class Field:
    """A column of a layout, defined by SQL expressions.

    ``cut`` extracts the raw string from the stripped line ``text``, ``value`` parses it into the column's
    type, and ``invalid`` is true if the result fails validation. ``expected`` describes a valid value.
    """

    name: str
    cut: str
    value: str
    invalid: str
    expected: str


@dataclass(frozen=True)
class Layout:
    """Rules for parsing the lines of one ``feed`` into typed columns.

    ``needs_seq`` means that rows can only be interpreted together with their line's ID or position in the file.
    """

    feed: str
    fields: tuple[Field, ...]
    needs_seq: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``lines_df`` (seq, line), adding the typed columns and an error ``reason`` that is null if well-formed."""
        when_clauses = " ".join(
            f"WHEN {field.invalid} THEN '{field.name}: expected {field.expected}'"
            for field in self.fields
        )
        # The inline() generator blocks predicate pushdown, which would otherwise parse each line a second time.
        return (
            lines_df.selectExpr("seq", "line", f"{strip('line')} AS text")
            .selectExpr(
                "seq",
                "line",
                *(f"{field.cut} AS {field.name}" for field in self.fields),
            )
            .selectExpr(
                "seq",
                "line",
                *(f"{field.value} AS {field.name}" for field in self.fields),
            )
            .selectExpr(
                "seq", "line", f"inline(array(struct({', '.join(self.columns)})))"
            )
            .selectExpr("*", f"CASE {when_clauses} END AS reason")
        )

    def well_formed(self, lines_df: DataFrame) -> DataFrame:
        """Return ``seq`` and the typed columns of the well-formed lines."""
        return self.parse(lines_df).where("reason IS NULL").select("seq", *self.columns)


def _integer_field(name: str, extract_expr: str) -> Field:
    return Field(
        name, extract_expr, parse_integer(name), f"{name} IS NULL", "a 64-bit integer"
    )


def _decimal_field(name: str, extract_expr: str) -> Field:
    return Field(
        name,
        extract_expr,
        parse_decimal(name),
        f"{is_finite(name)} IS NOT TRUE",
        "a finite decimal",
    )


def _text_field(name: str, extract_expr: str) -> Field:
    return Field(name, extract_expr, name, f"{name} = ''", "some text")


def _entries_field(name: str, extract_expr: str) -> Field:
    item_expr = parse_integer(extract_field("entry", ":", 1))
    rating_expr = parse_decimal(extract_field("entry", ":", 2))
    return Field(
        name,
        extract_expr,
        f"transform(split({name}, ','), entry -> struct({item_expr} AS item_id, {rating_expr} AS rating))",
        f"exists({name}, entry -> entry.item_id IS NULL OR {is_finite('entry.rating')} IS NOT TRUE)",
        "item:rating pairs between commas",
    )


_FIRST, _SECOND, _THIRD = (
    extract_field("text", ",", position) for position in (1, 2, 3)
)
_KEY = extract_field("text", TAB, 1)
_VALUE = extract_field("text", TAB, 2)

RATINGS = Layout(
    "rating_lines",
    (
        _integer_field("user_id", _FIRST),
        _integer_field("item_id", _SECOND),
        _decimal_field("rating", _THIRD),
    ),
)
HISTORY = Layout(
    "history_lines",
    (_integer_field("user_id", _FIRST), _integer_field("item_id", _SECOND)),
)
TITLES = Layout(
    "title_lines",
    (_integer_field("item_id", _FIRST), _text_field("title", _SECOND)),
    needs_seq=True,
)
PROFILES = Layout(
    "profile_lines",
    (_integer_field("user_id", _KEY), _entries_field("entries", _VALUE)),
    needs_seq=True,
)
MATRIX = Layout(
    "matrix_lines",
    (
        _integer_field("item_a", extract_field(_KEY, ":", 1)),
        _integer_field("item_b", extract_field(_KEY, ":", 2)),
        _integer_field("cnt", _VALUE),
    ),
)
SCORES = Layout(
    "score_lines",
    (
        _integer_field("user_id", _KEY),
        _integer_field("item_id", extract_field(_VALUE, ":", 1)),
        _decimal_field("score", extract_field(_VALUE, ":", 2)),
    ),
)
ALL_LAYOUTS = (RATINGS, HISTORY, TITLES, PROFILES, MATRIX, SCORES)


@dataclass(frozen=True)
class OutputFormat:
    """A text output format: the SQL expression for each ``line`` and the global sort ``order`` across output files.

    If that order keeps each user's lines contiguous, ``user_order`` is the sort key for the users.
    """

    line: str
    order: tuple[str, ...]
    user_order: str | None = None


def pair_key(first: str, second: str) -> str:
    """Return a SQL expression for the string ``first:second``. It sorts bytewise, so 10:2 < 1:10 < 1:2."""
    return f"concat({first}, ':', {second})"


_ENTRY_EXPR = f"concat(entry.item_id, ':', {format_double('entry.rating')})"
_SCORE_EXPR = format_double("score")
_TITLE_EXPR = r"coalesce(replace(title, '\n', ' '), 'null')"

PROFILE_OUTPUT_FORMAT = OutputFormat(
    f"concat(user_id, '{TAB}', array_join(transform(entries, entry -> {_ENTRY_EXPR}), ','))",
    ("user_id",),
)
MATRIX_OUTPUT_FORMAT = OutputFormat(
    f"concat(item_a, ':', item_b, '{TAB}', cnt)", (pair_key("item_a", "item_b"),)
)
SCORE_OUTPUT_FORMAT = OutputFormat(
    f"concat(user_id, '{TAB}', item_id, ':', {_SCORE_EXPR})",
    (pair_key("user_id", "item_id"),),
    pair_key("user_id", "''"),
)
RECOMMENDATION_OUTPUT_FORMAT = OutputFormat(
    f"concat(user_id, '{TAB}', {_TITLE_EXPR}, ':', {_SCORE_EXPR})",
    ("user_id", "item_id"),
    "user_id",
)
