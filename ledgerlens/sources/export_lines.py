"""Raw export files given as a table of lines.

``export_lines`` holds ``(file_name, line_no, line)``: every line of every
CSV export file, numbered from 1.  Files differ: some quote every field,
some start with a byte-order mark, end lines with a carriage return, repeat
the header mid-file, add columns or swap the payer and receiver columns.

Parsing stays on the JVM: a quote-aware split on commas, unquoting of each
field, and binding by header name through ``array_position`` on the file's
own header.  The header of each file is joined back to its lines on
``file_name`` (one row per file), so no file has to be read whole by one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_amount, parse_date
from ledgerlens.sources.ledger import RAW_AMOUNT, RAW_COLUMNS, RAW_DAY, RAW_PAYER, RAW_RECEIVER

# Stand for a field's end and for the control character itself while a line is split.
_END, _ESCAPED = "\x01s", "\x01e"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a final carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\uFEFF", ""), "\r$", "")


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """CSV fields of one line: split on commas outside quotes, then unquote.

    A field wrapped in double quotes loses them and its doubled quotes
    become single ones; a comma inside quotes stays in the field.  Every
    second part between quotes lies outside them, so the time grows with the
    line's length only.
    """
    parts = F.split(F.replace(line, F.lit("\x01"), F.lit(_ESCAPED)), '"', -1)
    marked = F.transform(parts, lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit(_END))).otherwise(part))
    fields = F.split(F.array_join(marked, '"'), _END, -1)
    return F.transform(fields, lambda f: _unquoted(F.replace(f, F.lit(_ESCAPED), F.lit("\x01"))))


def bound_field(fields: Column, header: Column, name: str) -> Column:
    """The field under header ``name``; NULL if the header lacks it or the line is short."""
    pos = F.array_position(header, name).cast("int")
    return F.when(pos > 0, F.try_element_at(fields, pos))


def file_headers(lines: DataFrame) -> DataFrame:
    """Each file's header names: ``(file_name, header)`` from its first line."""
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", split_fields(clean_line(F.col("line"))).alias("header")))


def header_mismatches(lines: DataFrame, standard: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Files whose header is not the standard one: ``(file_name, header, problem)``.

    'reordered' if it holds exactly the standard names in another order,
    'extra_columns' if it starts with the standard names and has more,
    'other' otherwise.  Names are case-sensitive.
    A header is split on every comma, quoted or not.
    """
    std = F.array(*[F.lit(c) for c in standard])
    h = F.col("header")
    problem = (F.when((F.size(h) == len(standard)) & (F.array_sort(h) == F.array_sort(std)),
                      F.lit("reordered"))
               .when((F.size(h) > len(standard)) & (F.slice(h, 1, len(standard)) == std),
                     F.lit("extra_columns"))
               .otherwise(F.lit("other")))
    names = F.transform(F.split(clean_line(F.col("line")), ",", -1), _unquoted)
    return (lines.where(F.col("line_no") == 1).select("file_name", names.alias("header")).where(h != std)
            .select("file_name", F.array_join(h, ",").alias("header"), problem.alias("problem")))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every data line, parsed and bound by its file's header names.

    Returns ``(file_name, line_no, line, date, pay_address, receipt_address,
    satoshis, reason)``; ``reason`` is NULL for a good line, 'field_count'
    when the line's field count differs from its header's, 'bad_day' when
    DTime is not a real day/month/year.  Empty lines and lines equal to
    their file's header are skipped.
    """
    headers = file_headers(lines)
    body = (lines.where(F.col("line_no") > 1)
            .select("file_name", "line_no", "line", clean_line(F.col("line")).alias("_clean"))
            .where(F.col("_clean") != "")
            .select("file_name", "line_no", "line", split_fields(F.col("_clean")).alias("_f")))
    joined = body.join(headers, "file_name").where(F.col("_f") != F.col("header"))

    def field(name: str) -> Column:
        return bound_field(F.col("_f"), F.col("header"), name)

    date = parse_date(field(RAW_DAY))
    reason = (F.when(F.size("_f") != F.size("header"), F.lit("field_count"))
              .when(date.isNull(), F.lit("bad_day")))
    return joined.select(
        "file_name", "line_no", "line",
        date.alias("date"),
        F.nullif(field(RAW_PAYER), F.lit("")).alias("pay_address"),
        F.nullif(field(RAW_RECEIVER), F.lit("")).alias("receipt_address"),
        parse_amount(field(RAW_AMOUNT)).alias("satoshis"),
        reason.alias("reason"))


def ingest_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed transfer rows and the quarantine of malformed lines.

    Returns ``(transfers, quarantine)``: transfers are ``(file_name,
    line_no, date, pay_address, receipt_address, satoshis)``; the quarantine
    holds ``(file_name, line_no, line, reason)``.
    """
    parsed = parse_export_lines(lines)
    good = parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "date", "pay_address", "receipt_address", "satoshis")
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


# Column type inference for lines bound by header name.

_INTEGER_TEXT = r"^-?[0-9]+\z"
_NUMBER_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_BOOLEAN_TEXT = r"^(?i)(true|false)\z"
_WIDE = "decimal(38,0)"
# Candidate types, narrowest first; a column takes the first one that every
# non-empty value parses as.
_KINDS = ("int", "bigint", _WIDE, "double", "boolean", "date", "string")


def _parses(value: Column, kind: str) -> Column:
    if kind == "date":
        return parse_date(value).isNotNull()
    if kind == "boolean":
        return value.rlike(_BOOLEAN_TEXT)
    if kind == "double":
        # A whole number must keep its digits.
        exact = value.try_cast(_WIDE) == value.try_cast("double").try_cast(_WIDE)
        return value.rlike(_NUMBER_TEXT) & (~value.rlike(_INTEGER_TEXT) | F.coalesce(exact, F.lit(False)))
    return value.rlike(_INTEGER_TEXT) & value.try_cast(kind).isNotNull()


def _typed(value: Column, kind: str) -> Column:
    if kind == "date":
        return parse_date(value)
    if kind == "string":
        return value
    return F.when(value != "", value.try_cast(kind))


def _distinct_names(names: list[str], taken: tuple[str, ...]) -> list[str]:
    """Column names that differ in more than case; later ones get a number."""
    used, out = set(taken), []
    for name in names:
        new, number = name, 1
        while new.lower() in used:
            number += 1
            new = f"{name}_{number}"
        used.add(new.lower())
        out.append(new)
    return out


def read_lines_inferred(lines: DataFrame) -> DataFrame:
    """Export lines bound by each file's header names, with column types inferred.

    Every header name of every file becomes a column (NULL for files that
    lack it); a column's type is the narrowest of int, bigint, decimal(38,0),
    double, boolean, date (day/month/year) and string that all its non-empty
    values parse as.  Returns ``(file_name, line_no, malformed_line,
    <columns>)`` for every line but empty ones and repeated headers.  A line
    whose field count differs from its header's stands in ``malformed_line``
    as it is; its fields are bound as far as they go, and types don't depend
    on it.  Header names that differ only in case, or that clash with the
    first three columns, get a number.  Inference is one aggregate over the
    data; the set of column names is read once.
    """
    headers = file_headers(lines)
    names = [r[0] for r in headers.select(F.explode("header").alias("n")).distinct().orderBy("n").collect()]
    body = (lines.where(F.col("line_no") > 1)
            .select("file_name", "line_no", "line", clean_line(F.col("line")).alias("_clean"))
            .where(F.col("_clean") != "")
            .select("file_name", "line_no", "line", split_fields(F.col("_clean")).alias("_f")))
    joined = body.join(headers, "file_name").where(F.col("_f") != F.col("header"))
    wide = joined.select(
        "file_name", "line_no", F.when(F.size("_f") != F.size("header"), F.col("line")).alias("malformed_line"),
        *(bound_field(F.col("_f"), F.col("header"), n).alias(f"_{i}") for i, n in enumerate(names)))
    checks = [F.count_if((F.col(f"_{i}") != "") & ~_parses(F.col(f"_{i}"), k)).alias(f"{i}:{k}")
              for i in range(len(names)) for k in _KINDS[:-1]]
    misses = wide.where("malformed_line is null").agg(*checks).first() if checks else None
    kinds = [next((k for k in _KINDS[:-1] if misses[f"{i}:{k}"] == 0), "string") for i in range(len(names))]
    fixed = ("file_name", "line_no", "malformed_line")
    return wide.select(*fixed, *(_typed(F.col(f"_{i}"), k).alias(n) for i, (k, n) in
                                 enumerate(zip(kinds, _distinct_names(names, fixed)))))
