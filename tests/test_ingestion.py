from datetime import datetime

import pytest

from tastemill.functions import parsing
from tastemill.operators import entities, ingest, pixel
from tastemill.plans import catalog, ingestion
from tastemill.sources.appdata import AppData
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    from_epoch_millis,
    session_settings,
    write_tables,
)

# The app key is a dummy test value.
APPS = [
    {"appid": 1, "appkey": "test-key", "display": "shop", "timezone": "America/Chicago"}
]


def make_call(call_id, resource, second=0, verb="POST", entity_id=None, **form):
    return {
        "call_id": call_id,
        "received": from_epoch_millis(1000 * second),
        "verb": verb,
        "resource": resource,
        "entity_id": entity_id,
        "form": {"appkey": "test-key", **form},
    }


def evaluate_parser(spark, expression, cases):
    input_df = create_df(spark, "text string", [(text,) for text in cases])
    return collect_by_key(
        input_df.selectExpr("text", f"{expression} AS value"), "text", "value"
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kathmandu"])
def test_timestamps_are_parsed_in_app_timezone(spark, session_zone):
    cases = {
        "1500": "1970-01-01T00:00:01.500Z",
        "-1": "1969-12-31T23:59:59.999Z",
        "2024-02-29": "2024-02-29T06:00Z",
        "2024-07-01T12:30:15.250": "2024-07-01T17:30:15.250Z",
        "2024-07-01T12:30Z": "2024-07-01T12:30Z",
        "2024-07-01T12:30-00:45": "2024-07-01T13:15Z",
        "2024-07-01T12:30:00+05:30": "2024-07-01T07:00Z",
        "2024-03-10T02:30": "2024-03-10T08:30Z",
        "2024-11-03T01:30": "2024-11-03T06:30Z",
    }
    invalid = [
        "2023-02-29",
        "2024-07-01Z",
        "2024-07-01T24:00",
        "2024-07-01T10:00:60",
        "1\n",
        " 1",
        "1" * 14,
        "",
    ]
    expected = {
        text: datetime.fromisoformat(timestamp) for text, timestamp in cases.items()
    } | dict.fromkeys(invalid)
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert (
            evaluate_parser(
                spark, parsing.parse_time("text", "'America/Chicago'"), expected
            )
            == expected
        )


def test_coordinates_are_validated_against_half_open_ranges(spark):
    expected = {
        "-90,-180": {"lat": -90.0, "lng": -180.0},
        "1.,2.5": {"lat": 1.0, "lng": 2.5},
    }
    expected |= dict.fromkeys(
        ["90,0", "0,180", "-90.1,0", "1", "1,2,3", "1, 2", "1e1,2"]
    )
    assert evaluate_parser(spark, parsing.parse_latlng("text"), expected) == expected


def test_only_trailing_item_types_may_be_empty(spark):
    expected = {"b,a,b": ["b", "a", "b"], "a,,": ["a"], " ": [" "]} | dict.fromkeys(
        ["", ",", ",a", "a,,b", "a\tb"]
    )
    assert evaluate_parser(spark, parsing.parse_types("text"), expected) == expected


def test_validation_reports_every_invalid_field(spark):
    calls = [
        make_call(1, "actions", uid="u", iid="i", action="rate"),
        make_call(2, "actions", uid=" ", iid="i", action="view", rate="9", t="soon"),
        make_call(3, "items", appkey="other", iid="i", startT="2024-01-01", price=""),
        make_call(4, "users", uid="u", price="any text will do for a user"),
        {**make_call(5, "actions"), "form": None},
    ]
    validated = ingest.validate_calls(
        create_df(spark, "api_calls", calls), create_df(spark, "apps", APPS)
    )
    assert collect_by_key(ingest.rejected_calls(validated), "call_id", "faults") == {
        1: ["rate"],
        2: ["rate", "t", "uid"],
        3: ["appkey", "itypes"],
        5: ["action", "appkey", "iid", "uid"],
    }


def test_pixel_query_strings_are_parsed_into_form_fields(spark):
    # The malformed percent-encodings are synthetic test data.
    expected = {
        "/p/users.png?uid=a+b%2Bc&uid=second&=x&flag": [("uid", "a b+c"), ("flag", "")],
        "/p/actions/u2i/like.gif?action=view&q=a?b=c": [
            ("action", "like"),
            ("q", "a?b=c"),
        ],
        "/p/items.png?%78=gr%C3%BCn%FF": [("x", "grün�")],
        "/p/items.png?x=100%": None,
        "/elsewhere": [],
    }
    hits = create_df(
        spark, "pixel_hits", [{"hit_id": 1, "url": url} for url in expected]
    )
    assert collect_by_key(pixel.parse_urls(hits), "url", "form") == expected


def test_rerun_appends_only_new_calls(spark, tmp_path, out):
    initial_calls = [
        make_call(1, "actions", uid="u", iid="i", action="view"),
        make_call(2, "actions"),
    ]
    new_calls = [
        make_call(3, "actions", uid="u", iid="i", action="view"),
        make_call(4, "actions"),
    ]
    ingestion.ingest_actions(
        spark,
        write_tables(tmp_path / "first", apps=APPS, api_calls=initial_calls),
        out.folder,
    )
    updated_dir = write_tables(
        tmp_path / "all", apps=APPS, api_calls=initial_calls + new_calls
    )
    actions = ingestion.ingest_actions(spark, updated_dir, out.folder)
    assert collect_by_key(actions, "call_id", "action") == {1: "view", 3: "view"}
    rejected = collect_by_key(out.table("refused_actions").read(), "call_id", "form")
    assert rejected == dict.fromkeys([2, 4], [("appkey", "test-key")])


def test_latest_received_call_overwrites_entire_user_record(spark, tmp_path):
    user_ids = ("kept", "replaced", "gone", "back")
    existing_users = [
        {"appid": 1, "uid": uid, "ct": from_epoch_millis(10**9), "inactive": True}
        for uid in user_ids
    ]
    calls = [
        make_call(9, "users", second=1, uid="replaced", inactive="false"),
        make_call(1, "users", second=2, uid="replaced"),
        make_call(2, "users", uid="gone"),
        make_call(3, "users", verb="DELETE", entity_id="gone"),
        make_call(4, "users", verb="DELETE", entity_id="back"),
        make_call(5, "users", uid="back", inactive="false"),
        make_call(6, "users", uid="kept", inactive="maybe"),
    ]
    users = ingestion.sync_users(
        spark,
        write_tables(tmp_path, apps=APPS, app_users=existing_users, api_calls=calls),
    )
    assert collect_by_key(users, "uid", "inactive") == {
        "kept": True,
        "replaced": None,
        "back": False,
    }


def test_attributes_round_trip_through_spread_and_gather(spark):
    attribute_maps = [
        None,
        {"ship.from": "a\tb"},
        {"brand": "", "Brand": "x", "ship.from": "y"},
        {"ca_code": "z"},
    ]
    items = create_df(
        spark, "iid int, attributes map<string,string>", enumerate(attribute_maps)
    )
    restored = entities.gather_attributes(
        entities.spread_attributes(items, ["brand", "ship.from"])
    )
    assert_same_rows(restored.toArrow(), items.toArrow())


def test_delete_by_appid_removes_all_app_rows(spark, awkward_dir):
    users = AppData(spark, awkward_dir).users
    remaining = entities.delete_entities(
        users, create_df(spark, "appid bigint", [(1,)])
    )
    assert_same_rows(remaining.toArrow(), users.filter("appid != 1").toArrow())


def test_jobs_can_be_chained_when_data_dir_is_the_warehouse(spark, tmp_path):
    existing_actions = [
        {
            "appid": appid,
            "uid": "u",
            "iid": "i",
            "action": "like",
            "t": from_epoch_millis(0),
        }
        for appid in (1, 2)
    ]
    calls = [
        make_call(1, "users", uid="u"),
        make_call(2, "actions", uid="u", iid="i", action="view"),
    ]
    data_dir = write_tables(
        tmp_path, apps=APPS, user_actions=existing_actions, api_calls=calls
    )
    for job in (
        ingestion.sync_users,
        ingestion.sync_actions,
        catalog.purge_deleted_apps,
        ingestion.sync_actions,
    ):
        job(spark, data_dir, data_dir)
    assert collect_by_key(AppData(spark, data_dir).actions, "action", "appid") == {
        "like": 1,
        "view": 1,
    }
    assert tuple(catalog.app_counts(spark, data_dir).first()) == (1, 1, 0, 2)
