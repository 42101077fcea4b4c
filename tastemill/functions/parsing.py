"""Strict string parsers. Input is not trimmed, and anything short of a full match yields null.

These functions take and return Spark SQL strings. Forms and files have many fields, and SQL strings
reach the JVM in one call, whereas Column objects would need thousands.
"""

# Regex patterns for the accepted number and timestamp formats.
NUMBER = r"-?[0-9]+(?:\.[0-9]*)?"
EPOCH_MILLIS = r"-?[0-9]{1,13}"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = r":[0-5][0-9](?:\.[0-9]{3})?"
_OFFSET = rf"(?:Z|[+-]{_CLOCK})"
_ISO_TIME = rf"{_DATE}(?:T{_CLOCK}(?:{_SECONDS})?{_OFFSET}?)?"


def matches(text: str, pattern: str) -> str:
    """Test whether ``text`` fully matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_as(text: str, pattern: str, data_type: str) -> str:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern``."""
    return f"IF({matches(text, pattern)}, try_cast({text} AS {data_type}), NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal number with no exponent."""
    return parse_as(text, NUMBER, "double")


def parse_flag(text: str) -> str:
    """Parse lowercase ``true`` or ``false`` as a boolean."""
    return parse_as(text, "true|false", "boolean")


def parse_id(text: str) -> str:
    """Return the text unchanged, or null if it is empty or contains only spaces."""
    return f"IF({text} RLIKE '[^ ]', {text}, NULL)"


def split_list(text: str) -> str:
    """Split on commas and drop empty elements, preserving order."""
    return f"array_remove(split({text}, ','), '')"


def parse_types(text: str) -> str:
    """Parse one or more comma-separated item types, each non-empty and without tabs. Trailing commas are ignored."""
    return rf"IF({text} RLIKE r'\A,|\A\z|,,[^,]|\t', NULL, {split_list(text)})"


def parse_latlng(text: str) -> str:
    """Parse ``lat,lng`` in degrees, requiring -90 <= lat < 90 and -180 <= lng < 180."""
    lat, lng = (
        f"try_cast(substring_index({text}, ',', {side}) AS double)" for side in (1, -1)
    )
    valid_format = matches(text, f"{NUMBER},{NUMBER}")
    in_range = f"{lat} >= -90 AND {lat} < 90 AND {lng} >= -180 AND {lng} < 180"
    return (
        f"IF({valid_format} AND {in_range}, struct({lat} AS lat, {lng} AS lng), NULL)"
    )


def parse_epoch_millis(text: str) -> str:
    """Parse epoch milliseconds (at most 13 digits) as a timestamp."""
    return f"timestamp_millis({parse_as(text, EPOCH_MILLIS, 'bigint')})"


def parse_time(text: str, zone: str) -> str:
    """Parse epoch milliseconds or ISO 8601 in the format ``yyyy-MM-dd[THH:mm[:ss[.SSS]][Z|+HH:mm|-HH:mm]]``.

    Times without an offset are interpreted in ``zone``. In a DST gap or overlap, the offset before the
    transition applies. The result is independent of the session time zone.
    """
    offset = rf"regexp_extract({text}, r'{_OFFSET}\z', 0)"
    local_time = rf"overlay('0000-00-00T00:00:00.000Z', regexp_replace({text}, r'{_OFFSET}\z', ''), 1)"
    zone_adjusted = f"to_utc_timestamp(try_cast({local_time} AS timestamp), IF({offset} = '', {zone}, 'UTC'))"
    offset_minutes = f"IF(length({offset}) > 1, bigint(CAST({offset} AS INTERVAL HOUR TO MINUTE)), 0)"
    timestamp = (
        f"timestamp_millis(unix_millis({zone_adjusted}) - {offset_minutes} * 60000)"
    )
    return f"IF({matches(text, _ISO_TIME)}, {timestamp}, {parse_epoch_millis(text)})"


def optimizer_barrier(expression: str) -> str:
    """Prevent Catalyst from inlining an expensive expression into downstream filters and projections.

    Catalyst doesn't inline through a generator, and this one yields exactly one row per input row.
    """
    return f"explode(array({expression}))"
