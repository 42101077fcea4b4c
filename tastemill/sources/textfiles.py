"""Read and write users, items and actions as TSV, with no header, quoting, escaping or trimming.

Parsers take a DataFrame of lines (``line_id``, ``batch_id``, ``appid``, ``file_name``, ``line``) and return
the valid rows along with the rejected lines, each with a reason.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.parsing import (
    optimizer_barrier,
    parse_as,
    parse_epoch_millis,
    split_list,
)
from tastemill.operators.ranking import with_position_presorted
from tastemill.sources.appdata import SCHEMAS
from tastemill.sources.scratch import materialize

# Marker for null values in text files.
NONE = "NONE"

LINE_COLUMNS = ("line_id", "batch_id", "appid", "file_name", "line")


class ValidationResult(NamedTuple):
    """The valid rows, and the rejected records with their ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def read_lines(spark: SparkSession, folder: str, numbered: bool = False) -> DataFrame:
    """Read the lines of the text files under ``folder/batch_id=.../appid=.../file_name=.../``.

    Exports are partitioned by ``engineid`` instead of ``batch_id``. If neither is present, the batch id is 0.
    In ``numbered`` files, each line starts with its id and a tab, as written by ``cat -n``. Otherwise line ids
    are assigned in file order, then by position within each file.
    """
    raw_df = spark.read.text(folder, lineSep="\n")
    if not raw_df.inputFiles():
        return spark.createDataFrame([], SCHEMAS["file_lines"])
    batch_expr = next(
        (column for column in ("batch_id", "engineid") if column in raw_df.columns), "0"
    )
    lines = raw_df.selectExpr(
        "value AS line",
        f"bigint({batch_expr}) AS batch_id",
        "bigint(appid) AS appid",
        "file_name",
    )
    if numbered:
        parts = F.split("line", "\t", 2)
        return lines.withColumns(
            {"line_id": parts[0].cast("bigint"), "line": parts[1]}
        ).select(*LINE_COLUMNS)
    lines_with_metadata = lines.selectExpr(
        "*",
        "struct(_metadata.file_path, _metadata.file_block_start) AS run",
        "0 AS everything",
    )
    return (
        with_position_presorted(lines_with_metadata, "everything")
        .withColumnRenamed("position", "line_id")
        .select(*LINE_COLUMNS)
    )


def split_fields(lines: DataFrame, file_name: str) -> DataFrame:
    """Filter lines to ``file_name`` and split them on tabs into a ``fields`` array."""
    fields_expr = optimizer_barrier(r"split(line, '\t')")
    return lines.filter(F.col("file_name") == file_name).withColumn(
        "fields", F.expr(fields_expr)
    )


def first_reject_reason(reject_conditions: Mapping[str, str]) -> Column:
    """Return the first reject reason whose SQL condition is true, or null if none match."""
    return F.expr(
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in reject_conditions.items()
        )
        + " END"
    )


def get_rejected_lines(checked_df: DataFrame) -> DataFrame:
    """Return the lines that have a reject ``reason``."""
    return checked_df.filter("reason IS NOT NULL").select(*LINE_COLUMNS, "reason")


def validate_lines(
    lines: DataFrame,
    column_exprs: Mapping[str, str],
    reject_conditions: Mapping[str, str],
) -> ValidationResult:
    """Parse each line once using ``column_exprs``, rejecting lines that match any of the ``reject_conditions``."""
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    parsed_df = lines.withColumn(
        "reason", first_reject_reason(reject_conditions)
    ).selectExpr(
        f"IF(reason IS NULL, struct(line_id, {select_list}), NULL) AS good",
        f"IF(reason IS NULL, NULL, struct({', '.join(LINE_COLUMNS)}, reason)) AS bad",
    )
    parsed_df = materialize(parsed_df)
    return ValidationResult(
        *(
            parsed_df.filter(f"{column} IS NOT NULL").select(f"{column}.*")
            for column in parsed_df.columns
        )
    )


@dataclass(frozen=True)
class FieldCodec:
    """SQL expression builders that parse a field (null if malformed), serialize it and detect unwritable values."""

    read: Callable[[str], str]
    write: Callable[[str], str] = lambda value: value
    unwritable: Callable[[str], str] = lambda value: "false"
    optional: bool = False


_TEXT = FieldCodec(
    lambda text: f"nullif({text}, '')",
    unwritable=lambda text: rf"{text} RLIKE r'\A\z|[\t\r\n]'",
)
_APPID = FieldCodec(lambda text: parse_as(text, "[0-9]{1,18}", "bigint"))
_TIME = FieldCodec(parse_epoch_millis, lambda timestamp: f"unix_millis({timestamp})")
_OPTIONAL_TIME = replace(_TIME, optional=True)
_OPTIONAL_FLAG = FieldCodec(
    lambda text: parse_as(text, "(?i)true|false", "boolean"), optional=True
)
_OPTIONAL_INTEGER = FieldCodec(
    lambda text: parse_as(text, "-?[0-9]{1,9}", "int"), optional=True
)
_TYPES = FieldCodec(
    split_list,
    lambda itypes: f"array_join({itypes}, ',')",
    lambda itypes: rf"exists({itypes}, itype -> itype RLIKE r'\A\z|[\t\r\n,]')",
)

# The fields of each file type, in order. Parsers ignore extra trailing fields.
LAYOUTS = {
    "users.tsv": {"uid": _TEXT, "appid": _APPID, "ct": _TIME},
    "items.tsv": {
        "iid": _TEXT,
        "itypes": _TYPES,
        "appid": _APPID,
        "starttime": _OPTIONAL_TIME,
        "ct": _TIME,
        "endtime": _OPTIONAL_TIME,
        "inactive": _OPTIONAL_FLAG,
    },
    "actions.tsv": {
        "action": _TEXT,
        "uid": _TEXT,
        "iid": _TEXT,
        "t": _TIME,
        "v": _OPTIONAL_INTEGER,
    },
}


def parse_lines(lines: DataFrame, file_name: str) -> ValidationResult:
    """Parse the lines of ``file_name`` into typed rows. If the layout has no ``appid``, use the partition value."""
    layout = LAYOUTS[file_name]
    column_exprs = {"appid": "appid"}
    reject_conditions = {"too few fields": f"size(fields) < {len(layout)}"}
    for index, (name, codec) in enumerate(layout.items()):
        field_expr = f"get(fields, {index})"
        column_exprs[name] = codec.read(field_expr)
        reject_conditions[f"bad {name}"] = (
            f"{column_exprs[name]} IS NULL AND NOT ({codec.optional} AND {field_expr} = '{NONE}')"
        )
    return validate_lines(
        split_fields(lines, file_name), column_exprs, reject_conditions
    )


def is_writable(*fields: str) -> Column:
    """Return a predicate that is true if all the given fields can be written as TSV."""
    codecs = {
        name: codec for layout in LAYOUTS.values() for name, codec in layout.items()
    }
    return first_reject_reason(
        {name: codecs[name].unwritable(name) for name in fields}
    ).isNull()


def validate_writable_rows(df: DataFrame, file_name: str) -> ValidationResult:
    """Split ``df`` into rows that can be written to ``file_name`` and rejects, which include the row as JSON."""
    layout = {**LAYOUTS[file_name], "appid": _APPID}
    reject_conditions = {
        f"unwritable {name}": codec.unwritable(name) for name, codec in layout.items()
    }
    checked_df = df.withColumn("reason", first_reject_reason(reject_conditions))
    reject_columns = (
        f"'{file_name}' AS file_name",
        "appid",
        f"to_json(struct({', '.join(layout)})) AS row",
        "reason",
    )
    rejects = checked_df.filter("reason IS NOT NULL").selectExpr(*reject_columns)
    return ValidationResult(checked_df.filter("reason IS NULL").drop("reason"), rejects)


def format_lines(df: DataFrame, file_name: str) -> ValidationResult:
    """Serialize the rows that round-trip through `parse_lines`, returning ``file_name``, ``appid`` and ``line``.

    Every line includes its ``appid``, appended as the last field if the layout doesn't define one.
    """
    layout = {**LAYOUTS[file_name], "appid": _APPID}
    fields = ", ".join(
        f"coalesce(string({codec.write(name)}), '{NONE}')"
        for name, codec in layout.items()
    )
    writable_df, rejects = validate_writable_rows(df, file_name)
    lines = writable_df.selectExpr(
        f"'{file_name}' AS file_name", "appid", rf"concat_ws('\t', {fields}) AS line"
    )
    return ValidationResult(lines, rejects)
