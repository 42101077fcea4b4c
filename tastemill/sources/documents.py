"""Parsers for JSON Lines dumps of a document store: items, and actions with legacy numeric codes.

Documents are parsed as variants, which preserve JSON types, so the string "2" is never coerced to a number.
The helpers in this module take and return Spark SQL expressions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.catalog import ATTRIBUTE_PREFIX, null_if_empty
from tastemill.functions.parsing import optimizer_barrier, matches
from tastemill.sources.textfiles import ValidationResult, validate_lines

# Legacy numeric action codes. Likes and dislikes share one code: a value of 1 is a like and 0 is a dislike.
LEGACY_ACTIONS = {0: "rate", 2: "view", 3: "viewDetails", 4: "conversion"}
LEGACY_LIKE_DISLIKE_CODE = 1
LEGACY_LIKE_DISLIKE_ACTIONS = {1: "like", 0: "dislike"}

_JSON_OBJECT_TYPE = "map<string,variant>"

# Maps each column type to a regex for the variant types it accepts.
_JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": "BIGINT|DOUBLE|DECIMAL.*",
    "array<variant>": "(?s)ARRAY<.*",
    _JSON_OBJECT_TYPE: "(?s)OBJECT<.*",
}

_MAX_EPOCH_MILLIS = 10**13 - 1


def _cast_variant(variant_expr: str, data_type: str) -> str:
    """Cast a variant to ``data_type``, yielding null if its JSON type doesn't match."""
    type_matches = matches(f"schema_of_variant({variant_expr})", _JSON_TYPES[data_type])
    return f"IF({type_matches}, try_cast({variant_expr} AS {data_type}), NULL)"


def _extract_field(name: str, data_type: str) -> str:
    return _cast_variant(f"members['{name}']", data_type)


def _extract_timestamp(name: str) -> str:
    millis = _extract_field(name, "bigint")
    return f"IF({millis} BETWEEN {-_MAX_EPOCH_MILLIS} AND {_MAX_EPOCH_MILLIS}, timestamp_millis({millis}), NULL)"


def _extract_array(name: str, data_type: str) -> str:
    elements = f"transform({_extract_field(name, 'array<variant>')}, element -> {_cast_variant('element', data_type)})"
    return f"IF(forall({elements}, typed -> typed IS NOT NULL), {elements}, NULL)"


def _parse_documents(
    lines: DataFrame, file_name: str, field_exprs: Mapping[str, str]
) -> DataFrame:
    """Parse a file's lines into ``members`` (null unless the line is one JSON object) and the typed struct ``doc``."""
    # The parser ignores anything after the first value. Wrap the line in an array ending in a sentinel that
    # the line can't predict (its own hash) to verify that it contains exactly one value.
    wrapped_expr = "try_cast(try_parse_json(concat('[', line, ',', xxhash64(line), ']')) AS array<variant>)"
    is_single_value = (
        "size(pair) = 2 AND try_cast(get(pair, 1) AS bigint) = xxhash64(line)"
    )
    doc_expr = "struct({})".format(
        ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    )
    parsed_df = lines.filter(F.col("file_name") == file_name)
    for name, expr in {
        "pair": wrapped_expr,
        "members": f"IF({is_single_value}, {_cast_variant('pair[0]', _JSON_OBJECT_TYPE)}, NULL)",
        "doc": doc_expr,
    }.items():
        parsed_df = parsed_df.withColumn(name, F.expr(optimizer_barrier(expr)))
    return parsed_df


def _build_reject_conditions(
    required: Mapping[str, str], optional: Mapping[str, str]
) -> dict[str, str]:
    reject_conditions = {"not a JSON object": "members IS NULL"}
    for name in required:
        reject_conditions[f"bad {name}"] = f"doc.{name} IS NULL"
    for name in optional:
        reject_conditions[f"bad {name}"] = (
            f"doc.{name} IS NULL AND schema_of_variant(members['{name}']) != 'VOID'"
        )
    return reject_conditions


def _has_app_prefix(name: str) -> str:
    return f"startswith(doc.{name}, concat(doc.appid, '_'))"


def _strip_app_prefix(name: str) -> str:
    return f"IF({_has_app_prefix(name)}, substring(doc.{name}, length(string(doc.appid)) + 2), doc.{name})"


def _extract_custom_attributes() -> str:
    """Merge string attributes from prefixed top-level fields and the nested object. Nested values take precedence."""

    def filter_string_values(map_expr: str) -> str:
        string_map = f"transform_values({map_expr}, (_, value) -> {_cast_variant('value', 'string')})"
        return (
            f"coalesce(map_filter({string_map}, (_, text) -> text IS NOT NULL), map())"
        )

    prefixed_fields = (
        f"map_filter(members, (name, _) -> startswith(name, '{ATTRIBUTE_PREFIX}'))"
    )
    top_level_attributes = f"transform_keys({prefixed_fields}, (name, _) -> substring(name, {len(ATTRIBUTE_PREFIX) + 1}))"
    return f"map_zip_with({filter_string_values(top_level_attributes)}, {filter_string_values('doc.attributes')}, (_, own, nested) -> coalesce(nested, own))"


def parse_items(lines: DataFrame, file_name: str = "items.json") -> ValidationResult:
    """Parse item documents into catalog rows. Source ids have an app id prefix and coordinates are (lng, lat)."""
    lnglat = _extract_array("lnglat", "double")
    required = {
        "appid": _extract_field("appid", "bigint"),
        "_id": _extract_field("_id", "string"),
        "ct": _extract_timestamp("ct"),
        "itypes": _extract_array("itypes", "string"),
    }
    optional = {
        "starttime": _extract_timestamp("starttime"),
        "endtime": _extract_timestamp("endtime"),
        "price": _extract_field("price", "double"),
        "profit": _extract_field("profit", "double"),
        "lnglat": f"IF(size({lnglat}) = 2, {lnglat}, NULL)",
        "inactive": _extract_field("inactive", "boolean"),
        "attributes": _extract_field("attributes", _JSON_OBJECT_TYPE),
    }
    column_exprs = {
        "appid": "doc.appid",
        "iid": _strip_app_prefix("_id"),
        **{
            name: f"doc.{name}"
            for name in ("ct", "itypes", "starttime", "endtime", "price", "profit")
        },
        "latlng": "IF(doc.lnglat IS NULL, NULL, struct(doc.lnglat[1] AS lat, doc.lnglat[0] AS lng))",
        "inactive": "doc.inactive",
        "attributes": _extract_custom_attributes(),
    }
    reject_conditions = {
        **_build_reject_conditions(required, optional),
        "_id is not of this app": f"NOT {_has_app_prefix('_id')}",
    }
    items, rejects = validate_lines(
        _parse_documents(lines, file_name, required | optional),
        column_exprs,
        reject_conditions,
    )
    return ValidationResult(
        items.withColumn("attributes", null_if_empty(F.col("attributes"))), rejects
    )


def parse_legacy_actions(
    lines: DataFrame, file_name: str = "old_actions.json"
) -> ValidationResult:
    """Parse legacy documents into action rows. A numeric action is cast to a string and also returned as ``code``."""
    required = {
        "appid": _extract_field("appid", "bigint"),
        "action": f"coalesce({_extract_field('action', 'string')}, string({_extract_field('action', 'bigint')}))",
        "uid": _extract_field("uid", "string"),
        "iid": _extract_field("iid", "string"),
        "t": _extract_timestamp("t"),
    }
    optional = {"v": _extract_field("v", "int")}
    column_exprs = {
        "appid": "doc.appid",
        "action": "doc.action",
        "uid": _strip_app_prefix("uid"),
        "iid": _strip_app_prefix("iid"),
        "t": "doc.t",
        "v": "doc.v",
        "code": _extract_field("action", "bigint"),
    }
    return validate_lines(
        _parse_documents(lines, file_name, required | optional),
        column_exprs,
        _build_reject_conditions(required, optional),
    )


def recode_legacy_actions(actions: DataFrame) -> DataFrame:
    """Map each known ``code`` to its action name and flag the row as ``recoded``. Other actions are unchanged."""

    def build_case_expr(column: str, names_by_code: Mapping[int, str]) -> str:
        return (
            f"CASE {column} "
            + " ".join(
                f"WHEN {code} THEN '{name}'" for code, name in names_by_code.items()
            )
            + " END"
        )

    like_or_dislike = F.expr(
        f"IF(code = {LEGACY_LIKE_DISLIKE_CODE}, {build_case_expr('v', LEGACY_LIKE_DISLIKE_ACTIONS)}, NULL)"
    )
    action_name = F.coalesce(
        like_or_dislike, F.expr(build_case_expr("code", LEGACY_ACTIONS))
    )
    action_value = F.when(like_or_dislike.isNull(), F.col("v"))
    recoded_columns = {
        "action": F.coalesce(action_name, "action"),
        "v": action_value,
        "recoded": action_name.isNotNull(),
    }
    return actions.withColumns(recoded_columns).drop("code")
