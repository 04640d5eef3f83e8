"""Strict parsing of CSV from external sources.

Spark's CSV reader silently repairs bad quoting, cannot report which field is invalid, and reads a
file with quoted line breaks in a single task. None of this is acceptable for a sync, so records
are read as text and parsed with built-in expressions.

The dialect is comma-delimited. Only a fully double-quoted field may contain commas, line breaks or
quotes, and embedded quotes are doubled. There is no backslash escaping or whitespace trimming.
``\\N`` and an unquoted empty field are null; ``""`` is an empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quietmerge.errors import SpecError
from quietmerge.functions.names import alias_columns, columns, is_true
from quietmerge.operators.numbering import add_presorted_row_numbers
from quietmerge.operators.timeline import (
    Timeline,
    lead_value,
    last_before,
    lag_value,
    sum_before,
)
from quietmerge.sources.scratch import materialize

NULL_MARKER = "\\N"
MALFORMED_RECORD = "shape"

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^,"\r\n]*+)'
_RECORD_PATTERN = rf"\A(?!\uFEFF){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Record boundaries do not depend on field values, so here any field may contain a carriage return.
_LENIENT_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^,"\n]*+)'
_LENIENT_RECORD_PATTERN = (
    rf"\A{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+\r?\z"
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    IntegralType: r"-?[0-9]+",
    FractionalType: r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
    BooleanType: "true|false",
    DateType: _DATE_PATTERN,
    TimestampNTZType: rf"{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def parse_records(
    records: DataFrame,
    schema: StructType,
    required: Sequence[str] = (),
    text_column: str = "csv_text",
) -> DataFrame:
    """Parse raw CSV records, adding ``problem`` and the typed columns of ``schema``.

    ``problem`` is ``'shape'`` unless the record has exactly one well-formed field per column.
    Otherwise it names the first column that is malformed, or ``required`` but null; header rows
    fail this check. It is null for valid records. Invalid records have all typed columns null.

    Materialize the result before filtering it, or Spark will parse each record again.
    """
    input_columns = columns(records.columns)
    raw = F.col(text_column)
    fields = F.col("_qm_fields")
    tokenized = records.withColumn(
        "_qm_fields",
        F.regexp_extract_all(
            F.concat(raw, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
        ),
    )
    is_full_match = F.octet_length(F.array_join(fields, ",")) == F.octet_length(raw)
    is_well_formed = is_true((F.size(fields) == len(schema)) & is_full_match)
    text_exprs = {
        f"_qm_text_{i}": _unquote_field(F.get(fields, i)) for i in range(len(schema))
    }
    unquoted = tokenized.select(
        *input_columns,
        is_well_formed.alias("_qm_well_formed"),
        *alias_columns(text_exprs),
    )

    cast_exprs = {}
    problem = F.when(~F.col("_qm_well_formed"), MALFORMED_RECORD)
    for index, field in enumerate(schema):
        field_text, value = F.col(f"_qm_text_{index}"), F.col(f"_qm_value_{index}")
        cast_exprs[f"_qm_value_{index}"] = _cast_field(field_text, field)
        expects_value = (
            F.lit(True) if field.name in required else field_text.isNotNull()
        )
        problem = problem.when(expects_value & value.isNull(), field.name)
    validated = unquoted.withColumns(cast_exprs).withColumn("problem", problem)

    is_valid = F.col("problem").isNull()
    typed_columns = {
        name: F.when(is_valid, F.col(value))
        for name, value in zip(schema.names, cast_exprs)
    }
    return validated.select(*input_columns, "problem", *alias_columns(typed_columns))


def join_lines(lines: DataFrame, field_count: int) -> DataFrame:
    """Reassemble CSV lines into records, regardless of input split boundaries.

    In file order, a line starts a record if it has ``field_count`` well-formed fields, alone or
    combined with any number of following lines. Otherwise it becomes a single-line record with
    ``well_formed`` false, so a stray quote invalidates only its own line.

    ``lines`` must be an unshuffled text scan with the columns ``file``, ``split_start`` and
    ``line``; any other columns must be constant within a file. The result replaces ``line`` with
    the record's unmodified ``csv_text``, its ``line_count`` and the ``line_no`` of its first line.
    Lines are numbered consecutively across files in file name order.

    The input text is not sorted, and lines are aggregated only once known to form a record.
    """
    line = F.col("line")
    file = F.col("file")
    quote = F.lit('"')
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, quote))
    has_odd_quotes = quote_count % 2 == 1
    # Delimiter count as the first, inner or last line of a record; null if invalid in that position.
    line_stats = F.struct(
        has_odd_quotes.alias("is_edge"),
        F.when(has_odd_quotes, _count_delimiters(F.concat(line, quote))).alias(
            "as_first"
        ),
        F.when(~has_odd_quotes, _count_delimiters(F.concat(quote, line, quote))).alias(
            "as_inner"
        ),
        F.when(has_odd_quotes, _count_delimiters(F.concat(quote, line))).alias(
            "as_last"
        ),
    )
    annotated = lines.withColumn("_qm_roles", F.when(quote_count > 0, line_stats))
    numbered = add_presorted_row_numbers(
        annotated, [F.length(file), file, F.col("split_start")], "line_no"
    )
    quoted_lines = numbered.dropna(subset="_qm_roles").select(
        "file", "line_no", "_qm_roles.*"
    )
    line_to_record = materialize(_find_multiline_records(quoted_lines, field_count))

    file_columns = columns(
        name for name in lines.columns if name not in ("line", "split_start")
    )
    single_line_records = numbered.join(line_to_record, "line_no", "left_anti").select(
        *file_columns,
        "line_no",
        F.lit(1).cast("long").alias("line_count"),
        is_true(_count_delimiters(line) == field_count - 1).alias("well_formed"),
        line.alias("csv_text"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", line)))["line"]
    multiline_records = (
        numbered.join(line_to_record, "line_no")
        .groupBy(*file_columns, "_qm_first_line")
        .agg(F.count("*"), F.lit(True), F.array_join(sorted_lines, "\n"))
    )
    return single_line_records.union(multiline_records)


def strip_line_ending(text: Column) -> Column:
    """Remove a record's trailing carriage return, if present."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def quote_if_malformed(text: Column) -> Column:
    """Escape raw text so that it reads back from a file as exactly one record.

    Well-formed text is unchanged. Malformed text is quoted as a single field, so it still fails
    the ``'shape'`` check but cannot merge with adjacent records.
    """
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(_RECORD_PATTERN), text).otherwise(quoted)


def _count_delimiters(text: Column) -> Column:
    """Count the field delimiters in ``text``; return null if any field is malformed."""
    unquoted = F.regexp_replace(text, '"[^"]*+"', "")
    delimiter_count = F.octet_length(unquoted) - F.octet_length(
        F.replace(unquoted, F.lit(","))
    )
    return F.when(text.rlike(_LENIENT_RECORD_PATTERN), delimiter_count)


def _find_multiline_records(quoted_lines: DataFrame, field_count: int) -> DataFrame:
    """Map each ``line_no`` in a multiline record to that record's first line number.

    A multiline record spans from one line with an odd quote count to the next. A running sum
    counts the delimiters between them. An invalid inner line contributes ``field_count``, which
    gives the candidate record too many fields and rules it out.
    """
    line_no = F.col("line_no")
    rank = F.col("rank")
    is_boundary = F.col("is_edge")
    inner_delimiters = F.when(~is_boundary, F.coalesce("as_inner", F.lit(field_count)))

    def matches_field_count(first: Column, last: Column) -> Column:
        delimiter_count = (
            first["as_first"] + last["inner_sum"] - first["inner_sum"] + last["as_last"]
        )
        return is_true(delimiter_count == field_count - 1)

    # A line such as `",x` can start or end a record. In a chain of them, starts and ends alternate.
    current = F.col("edge")
    is_chain_start = F.col("heads_chain")
    candidates = (
        Timeline.of(quoted_lines, ["file"], ["line_no"])
        .look(inner_sum=sum_before(inner_delimiters))
        .where(is_boundary)
        .with_columns(edge=F.struct(line_no, "as_first", "as_last", "inner_sum"))
        .look(
            rank=sum_before(F.lit(1)),
            previous=lag_value(current),
            next=lead_value(current),
        )
        .where(matches_field_count(current, F.col("next")))
        .with_columns(heads_chain=~matches_field_count(F.col("previous"), current))
        .look(head_rank=last_before(F.when(is_chain_start, rank)))
    )
    return candidates.rows.where(
        is_chain_start | ((rank - F.col("head_rank")) % 2 == 0)
    ).select(
        line_no.alias("_qm_first_line"),
        F.explode(F.sequence(line_no, F.col("next.line_no"))).alias("line_no"),
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_null = field.isin("", NULL_MARKER, f'"{NULL_MARKER}"')
    return F.when(is_null, None).when(field.startswith('"'), unescaped).otherwise(field)


def _cast_field(text: Column, field: StructField) -> Column:
    """Cast ``text`` to the field's type; return null unless it exactly matches the type's format."""
    if isinstance(field.dataType, StringType):
        return text
    return F.when(
        text.rlike(rf"\A(?:{_get_type_pattern(field)})\z"),
        text.try_cast(field.dataType),
    )


def _get_type_pattern(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, DecimalType):
        integer_pattern = (
            rf"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        )
        return integer_pattern + (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return pattern
    raise SpecError(
        f"column {field.name!r} of type {data_type.simpleString()} has no CSV format"
    )
