"""Parse tracking-pixel URLs as form submissions: the path identifies the resource and the query string holds the fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.parsing import optimizer_barrier
from tastemill.operators.ingest import RESOURCES, validate_forms

# Pixel paths end in any file extension; an action's name is part of its path.
_ENTITY_PATH = r"\A/p/(users|items)\.[^/.]+\z"
_ACTION_PATH = r"\A/p/actions/u2i/([^/.]+)\.[^/.]+\z"
_MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_REJECTION_COLUMNS = ("resource", "received", "url", "reason")


def _substring_after(expression: str, separator: str) -> str:
    return f"substring({expression}, length(substring_index({expression}, '{separator}', 1)) + 2)"


def parse_urls(hits: DataFrame) -> DataFrame:
    """Add ``resource`` (null for an unknown path) and ``form`` (null if the percent-encoding is malformed).

    Duplicate parameters keep their first value, and the action in the path takes precedence over the query string.
    """
    path = "substring_index(url, '?', 1)"
    query = _substring_after("url", "?")
    action = f"regexp_extract({path}, r'{_ACTION_PATH}', 1)"
    resource = f"IF({action} != '', 'actions', nullif(regexp_extract({path}, r'{_ENTITY_PATH}', 1), ''))"
    path_entry = f"struct(IF({action} != '', 'action', '') AS name, {action} AS value)"
    name = "substring_index(pair, '=', 1)"
    value = _substring_after("pair", "=")
    entry = f"struct(url_decode({name}) AS name, url_decode({value}) AS value)"
    query_entries = f"transform(split({query}, '&'), pair -> {entry})"
    entries = f"IF({query} RLIKE '{_MALFORMED_ESCAPE}', NULL, array_prepend({query_entries}, {path_entry}))"
    deduplicated = "filter(entries, (e, i) -> e.name != '' AND array_position(entries.name, e.name) = i + 1)"
    for column, expression in {
        "resource": resource,
        "entries": entries,
        "form": f"map_from_entries({deduplicated})",
    }.items():
        hits = hits.withColumn(column, F.expr(optimizer_barrier(expression)))
    return hits.drop("entries")


def validate_hits(
    hits: DataFrame, apps: DataFrame, resources: Sequence[str] = RESOURCES
) -> DataFrame:
    """Validate each hit with `validate_forms` and add a rejection ``reason``, which is null for valid hits."""
    reason = """CASE WHEN resource IS NULL THEN 'unknown path'
                     WHEN form IS NULL THEN 'broken percent escape'
                     WHEN size(faults) > 0 THEN concat('invalid fields: ', array_join(faults, ', ')) END"""
    return validate_forms(parse_urls(hits), apps, resources).withColumn(
        "reason", F.expr(reason)
    )


def get_rejected_hits(validated_hits: DataFrame) -> DataFrame:
    """Return the rejected hits with their URL and rejection reason."""
    return validated_hits.filter("reason IS NOT NULL").select(
        "hit_id", *_REJECTION_COLUMNS
    )


def hit_rejection_struct() -> Column:
    """Return a struct of the rejection details that `get_rejected_hits` reports, or null for an accepted hit."""
    return F.when(F.isnotnull("reason"), F.struct(*_REJECTION_COLUMNS))
