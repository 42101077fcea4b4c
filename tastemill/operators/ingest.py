"""Validate submitted forms and parse them into typed user, item and action records.

A submission is a row with ``received``, ``resource`` and a ``form`` of text fields. `validate_forms`
validates it; the other functions select the accepted or rejected records from the result. Every step
works row by row, so the same code runs on batch and streaming DataFrames.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions import parsing
from tastemill.functions.catalog import null_if_empty

RESOURCES = ("users", "items", "actions")
ACCEPTED_ACTIONS = ("rate", "like", "dislike", "view", "conversion")

_ACTION_RECORD = (
    "appid",
    "action",
    "uid",
    "iid",
    "coalesce(t, received) AS t",
    "latlng",
    "IF(action = 'rate', rate, NULL) AS v",
    "price",
)
_REJECTION_COLUMNS = ("resource", "appid", "faults", "received", "form")


@dataclass(frozen=True)
class FormField:
    """A form field: the resources it applies to, SQL to parse it (null if invalid) and SQL for when it is required."""

    name: str
    resources: Sequence[str]
    parse: Callable[[str], str]
    required: str = "false"


def _parse_app_time(text: str) -> str:
    # Timestamp validity doesn't depend on the appkey, so fall back to UTC when no app matches.
    return parsing.parse_time(text, "coalesce(timezone, 'UTC')")


def _parse_action(text: str) -> str:
    return parsing.parse_as(text, "|".join(ACCEPTED_ACTIONS), "string")


FORM_FIELDS = (
    FormField("appkey", RESOURCES, lambda _: "appid", required="true"),
    FormField("uid", ("users", "actions"), parsing.parse_id, required="true"),
    FormField("iid", ("items", "actions"), parsing.parse_id, required="true"),
    FormField("itypes", ("items",), parsing.parse_types, required="true"),
    FormField("latlng", RESOURCES, parsing.parse_latlng),
    FormField("inactive", ("users", "items"), parsing.parse_flag),
    FormField("price", ("items", "actions"), parsing.parse_number),
    FormField("profit", ("items",), parsing.parse_number),
    FormField("startT", ("items",), _parse_app_time),
    FormField("endT", ("items",), _parse_app_time),
    FormField("action", ("actions",), _parse_action, required="true"),
    FormField(
        "rate",
        ("actions",),
        lambda text: parsing.parse_as(text, "[1-5]", "int"),
        "form['action'] = 'rate'",
    ),
    FormField("t", ("actions",), _parse_app_time),
)


def _to_sql_literals(names: Sequence[str]) -> str:
    return ", ".join(f"'{name}'" for name in names)


def with_app(calls: DataFrame, apps: DataFrame) -> DataFrame:
    """Add ``appid`` and ``timezone`` by joining on the form's appkey; both are null if no app matches."""
    keyed = calls.withColumn("appkey", F.expr("nullif(form['appkey'], '')"))
    return keyed.join(
        apps.select("appkey", "appid", "timezone"), "appkey", "left"
    ).drop("appkey")


def validate_forms(
    submissions: DataFrame, apps: DataFrame, resources: Sequence[str] = RESOURCES
) -> DataFrame:
    """Validate submissions against the fields of the given resources.

    Adds ``appid``, one typed column per form field, and ``faults``: the sorted names of the fields that
    are required but missing or empty, or provided but invalid.
    """
    fields = [field for field in FORM_FIELDS if set(field.resources) & set(resources)]
    typed_columns = [
        field.parse(f"form['{field.name}']") + f" AS {field.name}" for field in fields
    ]
    checks_sql = ", ".join(
        f"IF(resource IN ({_to_sql_literals(field.resources)}) AND {field.name} IS NULL "
        f"AND ({field.required} OR array_contains(given, '{field.name}')), '{field.name}', '')"
        for field in sorted(fields, key=lambda field: field.name)
    )
    # The lambda also takes this projection out of whole-stage code generation, which would put all the
    # rules in one method that is too large for the JVM to compile.
    provided_fields = "map_keys(map_filter(form, (_, text) -> text != '')) AS given"
    parsed = with_app(submissions, apps).selectExpr(
        "*", provided_fields, *typed_columns
    )
    invalid_fields = parsing.optimizer_barrier(f"array_remove(array({checks_sql}), '')")
    return parsed.withColumn("faults", F.expr(invalid_fields)).drop("given")


def validate_calls(
    calls: DataFrame, apps: DataFrame, resources: Sequence[str] = RESOURCES
) -> DataFrame:
    """Run `validate_forms` on the POST calls in an API log."""
    return validate_forms(
        calls.filter(f"verb = 'POST' AND resource IN ({_to_sql_literals(resources)})"),
        apps,
        resources,
    )


def _filter_accepted(checked: DataFrame, resource: str) -> DataFrame:
    return checked.filter(f"resource = '{resource}' AND size(faults) = 0")


def _custom_attributes(resource: str) -> Column:
    reserved = [
        "ct",
        *(field.name for field in FORM_FIELDS if resource in field.resources),
    ]
    return null_if_empty(
        F.expr(
            f"map_filter(form, (name, _) -> name NOT IN ({_to_sql_literals(reserved)}))"
        )
    )


def user_records(checked: DataFrame, source_id: str = "call_id") -> DataFrame:
    """Return the accepted users with their submission ids. Unreserved fields become attributes."""
    users = _filter_accepted(checked, "users").withColumn(
        "attributes", _custom_attributes("users")
    )
    return users.selectExpr(
        source_id, "appid", "uid", "received AS ct", "latlng", "inactive", "attributes"
    )


def item_records(checked: DataFrame, source_id: str = "call_id") -> DataFrame:
    """Return the accepted items. A missing start time defaults to the received time."""
    items = _filter_accepted(checked, "items").withColumn(
        "attributes", _custom_attributes("items")
    )
    return items.selectExpr(
        source_id,
        "appid",
        "iid",
        "received AS ct",
        "itypes",
        "coalesce(startT, received) AS starttime",
        "endT AS endtime",
        "price",
        "profit",
        "latlng",
        "inactive",
        "attributes",
    )


def action_records(checked: DataFrame, source_id: str = "call_id") -> DataFrame:
    """Return the accepted actions. The referenced users and items need not exist, and only ``rate`` keeps a value."""
    return _filter_accepted(checked, "actions").selectExpr(source_id, *_ACTION_RECORD)


RECORD_BUILDERS = {
    "users": user_records,
    "items": item_records,
    "actions": action_records,
}


def rejected_calls(checked: DataFrame) -> DataFrame:
    """Return the rejected calls with their validation errors and raw form, so they can be fixed and resubmitted."""
    return checked.filter("size(faults) > 0").select("call_id", *_REJECTION_COLUMNS)


def rejection_details() -> Column:
    """Return the details reported by `rejected_calls` as one struct column, which is null for accepted calls."""
    return F.when(F.size("faults") > 0, F.struct(*_REJECTION_COLUMNS))


def action_outcomes(checked: DataFrame, source_id: str, rejection: Column) -> DataFrame:
    """Return accepted actions and rejected submissions together, so one pass over a stream can write both.

    Rows with ``outcome`` set to ``accepted`` have the columns of `action_records`; ``refused`` rows have ``refusal``.
    """
    flagged = checked.withColumn("refusal", rejection).filter(
        "resource = 'actions' OR refusal IS NOT NULL"
    )
    record = F.expr(f"IF(refusal IS NULL, struct({', '.join(_ACTION_RECORD)}), NULL)")
    outcome = "IF(refusal IS NULL, 'accepted', 'refused') AS outcome"
    return flagged.withColumn("record", record).selectExpr(
        source_id, "record.*", "refusal", outcome
    )
