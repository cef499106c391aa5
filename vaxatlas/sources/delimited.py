"""Positional parsing of delimited text lines into typed columns.

Deliveries are comma-separated text with no header skipping and no quoting:
field *i* of a line fills column *i* of the schema, missing fields are NULL,
extra fields are dropped, and an empty field or ``\\N`` is NULL.  A value that
does not follow its column's rule is NULL:

* integer: optional sign and digits, within the type's range
  (``' 7'``, ``'12.0'`` and ``'"1'`` are NULL);
* double: a decimal number, optionally signed or with an exponent
  (``'0.2%'`` is NULL);
* date: a 4- to 7-digit year, optionally ``-month`` and ``-day`` of one or two
  digits, and after a full date optionally a space or ``T`` and anything;
  missing parts are 1 and impossible dates are NULL (``'11/02/2021'`` is NULL);
* text: kept verbatim, without trimming or case changes.

Parsing is pure column expressions (``split`` with no limit, ``try_element_at``,
a regular-expression guard and ``try_cast``), so it runs in the JVM under
code generation, as a narrow map with no shuffle, whatever the line count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxatlas.constants import NULL_MARKER

# Java regular expressions: the whole value must match (\z is the very end).
INTEGER_RULE = r"^[+-]?[0-9]+\z"
DECIMAL_RULE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_RULE = r"(?s)^[0-9]{4,7}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\z"

_RULES: dict[type, str] = {
    T.IntegerType: INTEGER_RULE,
    T.LongType: INTEGER_RULE,
    T.ShortType: INTEGER_RULE,
    T.ByteType: INTEGER_RULE,
    T.DoubleType: DECIMAL_RULE,
    T.FloatType: DECIMAL_RULE,
    T.DateType: DATE_RULE,
}

_FIELDS = "_fields"


def _rule(dtype: T.DataType) -> str | None:
    if isinstance(dtype, T.StringType):
        return None
    for kind, rule in _RULES.items():
        if isinstance(dtype, kind):
            return rule
    raise TypeError(f"no text rule for column type {dtype.simpleString()}")


def is_present(raw: Column) -> Column:
    """A field that holds a value: not missing, not empty, not the NULL marker."""
    return raw.isNotNull() & (raw != F.lit("")) & (raw != F.lit(NULL_MARKER))


def typed_field(raw: Column, dtype: T.DataType) -> Column:
    """One text field as ``dtype``; NULL when absent or when it breaks the rule."""
    rule = _rule(dtype)
    if rule is None:
        return F.when(is_present(raw), raw)
    return F.when(is_present(raw) & raw.rlike(rule), raw.try_cast(dtype))


def split_fields(line: Column, sep: str = ",") -> Column:
    """Every field of a line, trailing empty fields included."""
    pattern = sep if sep.isalnum() else "\\" + sep if len(sep) == 1 else f"\\Q{sep}\\E"
    return F.split(line, pattern, -1)


def non_blank(lines: DataFrame, line: str = "line") -> DataFrame:
    """Drop blank lines: they give no row."""
    return lines.where(F.col(line) != F.lit(""))


def scan_delimited(
    lines: DataFrame,
    schema: T.StructType,
    line: str = "line",
    sep: str = ",",
    keep: tuple[str, ...] = ("file_name", "line_no"),
) -> DataFrame:
    """Parse every non-blank line into ``schema``'s columns by position.

    The ``keep`` columns (by default the file and line a row came from) lead
    the output so that each row can be traced to its source line.
    """
    fields = non_blank(lines, line).withColumn(_FIELDS, split_fields(F.col(line), sep))
    parsed = [
        typed_field(F.try_element_at(F.col(_FIELDS), F.lit(i + 1)), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return fields.select(*[F.col(k) for k in keep], *parsed)


def bad_value(fields: Column, schema: T.StructType) -> Column:
    """True when a non-empty, non-marker field breaks its column's rule.

    One pass over the field array (``transform`` with the field's position),
    so the line is split once however many columns are checked.
    """
    checked = [(i, f.dataType) for i, f in enumerate(schema.fields) if _rule(f.dataType)]

    def field_is_bad(raw: Column, position: Column) -> Column:
        verdict = None
        for i, dtype in checked:
            bad = ~raw.rlike(_rule(dtype)) | raw.try_cast(dtype).isNull()
            verdict = F.when(position == i, bad) if verdict is None else verdict.when(position == i, bad)
        if verdict is None:
            return F.lit(False)
        return is_present(raw) & verdict.otherwise(F.lit(False))

    return F.array_contains(F.transform(fields, field_is_bad), True)


def validate_lines(
    lines: DataFrame,
    schema: T.StructType,
    source: str,
    line: str = "line",
    sep: str = ",",
) -> DataFrame:
    """Every non-blank line whose positional load loses information, with why.

    ``field_count`` when the line's field count differs from the schema width,
    otherwise ``bad_value`` when a non-empty, non-marker field breaks its
    column's rule and would load as NULL.  Columns: source, file_name,
    line_no, line, reason.

    Lines are kept by a plain boolean test and only then labelled, which keeps
    the filter that Spark pushes toward the scan a simple disjunction.
    """
    width = len(schema.fields)
    fields = non_blank(lines, line).withColumn(_FIELDS, split_fields(F.col(line), sep))
    flagged = fields.select(
        "file_name",
        "line_no",
        F.col(line).alias("line"),
        F.size(_FIELDS).alias("_count"),
        bad_value(F.col(_FIELDS), schema).alias("_bad"),
    )
    bad = flagged.where((F.col("_count") != F.lit(width)) | F.col("_bad"))
    return bad.select(
        F.lit(source).alias("source"),
        "file_name",
        "line_no",
        "line",
        F.when(F.col("_count") != F.lit(width), F.lit("field_count"))
        .otherwise(F.lit("bad_value"))
        .alias("reason"),
    )
