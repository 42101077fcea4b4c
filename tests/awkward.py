"""A small dataset covering the edge cases that the input tables allow.

All data is synthetic, including the app keys and the deliberately malformed forms and URLs.
"""

import math
import random
from datetime import timedelta
from urllib.parse import urlencode

from tastemill.defaults import AS_OF, TEST_START
from tests.support import from_epoch_millis

# Near-identical ids, plus two that sort differently by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "a",
    "A",
    "a ",
    "01",
    "1",
    "",
    "NONE",
    'q"\\',
    "t\tab",
    "n\nl",
    "～",
    "\U0001f33f",
    "x" * 300,
]
USER_IDS = [*EDGE_CASE_IDS, *(f"u{index}" for index in range(17))]
ITEM_IDS = [*EDGE_CASE_IDS, *(f"i{index}" for index in range(27))]
TYPES = ["book", "Book", "toy", "sale", "é", "a,b", ""]
APP_KEYS = {
    1: "test-key-one",
    2: "test-key-two",
    3: "test-key-three",
    4: "test-key-four",
}
DELETED_APP = 9

_MICROSECOND = timedelta(microseconds=1)
_DAY = timedelta(days=1)
_RECENT_TIMESTAMPS = [
    AS_OF - 3 * _DAY,
    AS_OF - 3 * _DAY + _MICROSECOND,
    AS_OF - _DAY - 777 * _MICROSECOND,
    AS_OF - _MICROSECOND,
    AS_OF,
]
_TIMESTAMPS = [
    *_RECENT_TIMESTAMPS,
    from_epoch_millis(-5) + _MICROSECOND,
    TEST_START - 400 * _DAY,
    TEST_START - 9 * _DAY,
    TEST_START,
    AS_OF + _DAY,
]
_COORDINATES = [
    (89.99, 10.0),
    (89.99, -170.0),
    (0.0, 179.999),
    (0.0, -179.999),
    (48.2, 16.37),
    (48.21, 16.38),
    (-90.0, 0.0),
]
_NOT_FINITE = [math.nan, math.inf, -math.inf]

# (valid values, invalid values) for each form field.
_FORM_TIMES = (
    [
        "0",
        "-86400000",
        "2024-02-29",
        "2024-03-10T02:30",
        "2024-03-10T12:00",
        "2024-11-03T01:30:00",
        "",
    ]
    + [
        "2024-10-27T02:30:15.250",
        "2024-06-01T10:00Z",
        "2024-06-01T10:00:00-00:30",
        "2024-06-01T23:59+19:00",
    ],
    [
        "2023-02-29",
        "2024-06-01T24:00",
        "2024-06-01Z",
        "2024-06-01 10:00",
        "12345678901234",
        "5\n",
        "2024-6-1",
    ],
)
_FORM_NUMBERS = (["1", "-0.5", "7.", ""], [".5", "1e3", "1\n", " 1", "NaN", "١"])
_FORM_FIELDS = {
    "uid": (USER_IDS[:5] + ["new"], ["", "  "]),
    "iid": (ITEM_IDS[:5] + ["new", "\t"], ["", " "]),
    "itypes": (
        ["book", "toy,toy,sale", "a, b,,", " "],
        ["", ",", ",a", "a,,b", "a\tb"],
    ),
    "latlng": (
        ["-90,-180", "89.9,179.", "0,0", ""],
        ["90,0", "0,180", "1", "1,2,3", "1, 2"],
    ),
    "inactive": (["true", "false", ""], ["True", "1"]),
    "price": _FORM_NUMBERS,
    "profit": _FORM_NUMBERS,
    "startT": _FORM_TIMES,
    "endT": _FORM_TIMES,
    "t": _FORM_TIMES,
    "action": (
        ["rate", "like", "dislike", "view", "conversion"],
        ["viewDetails", "Like", ""],
    ),
    "rate": (["1", "5"], ["0", "6", "05", ""]),
    "ct": (["ignored"], [""]),
    "colour": (["red", "", "grün & blau=1"], [""]),
}


def _random_location(rng: random.Random) -> dict | None:
    coords = rng.choice(
        [
            *_COORDINATES,
            None,
            (None, 3.0),
            (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        ]
    )
    return coords and {"lat": coords[0], "lng": coords[1]}


def _random_item_types(rng: random.Random) -> list[str]:
    return rng.choices(TYPES, [9, 2, 6, 6, 2, 1, 1], k=rng.choice([0, 1, 1, 2, 3]))


def _random_entity(rng: random.Random, appid: int) -> dict:
    attributes = [
        None,
        {},
        {"brand": None},
        {"brand": ""},
        {"Brand": "x", "title": "a\tb"},
    ]
    return {
        "appid": appid,
        "ct": rng.choice(_TIMESTAMPS),
        "latlng": _random_location(rng),
        "inactive": rng.choice([None, None, None, False, False, True]),
        "attributes": rng.choice(
            [*attributes, *({"brand": brand, "price": "free"} for brand in "xxyyzw")]
        ),
    }


def _random_item(rng: random.Random, appid: int, iid: str) -> dict:
    availability = {
        "starttime": rng.choice([None, *_TIMESTAMPS]),
        "endtime": rng.choice([None] * 12 + _RECENT_TIMESTAMPS),
    }
    return {
        **_random_entity(rng, appid),
        **availability,
        "iid": iid,
        "itypes": _random_item_types(rng) if appid != 3 else [],
        "price": 1.5,
    }


def _random_actions(rng: random.Random, appid: int, count: int) -> list[dict]:
    def make_action(uid: str, iid: str) -> dict:
        action_type = rng.choice(
            ["rate"] * 5
            + ["view", "view", "like", "dislike", "conversion", "share", "View"]
        )
        rating = rng.choice([1, 2, 3, 4, 4, 5, 5, 0, 10, None])
        return {
            "appid": appid,
            "uid": uid,
            "iid": iid,
            "action": action_type,
            "v": rating,
            "t": rng.choice(_TIMESTAMPS),
        }

    user_ids = [*USER_IDS[:-2], "guest"]
    item_ids = [*ITEM_IDS[:-2], "gone"]
    base_actions = [
        make_action(rng.choice(user_ids), rng.choice(item_ids)) for _ in range(count)
    ]
    hot_user_actions = [make_action("u0", iid) for iid in ITEM_IDS[:-1] * 2]
    hot_item_actions = [
        make_action(uid, iid) for uid in USER_IDS[:-1] for iid in ("i0", "i0", "i1")
    ]
    return base_actions + hot_user_actions + hot_item_actions + base_actions[:1] * 40


def _random_form(rng: random.Random) -> dict:
    form = {
        "appkey": rng.choice(
            [APP_KEYS[1]] * 9 + [APP_KEYS[2]] * 6 + ["", "TEST-KEY-ONE"]
        )
    }
    for name, (valid, invalid) in _FORM_FIELDS.items():
        if rng.random() < 0.93:
            form[name] = rng.choice(valid if rng.random() < 0.93 else [*invalid, None])
    return form


def _random_call(rng: random.Random, call_id: int) -> dict:
    return {
        "call_id": call_id,
        "received": rng.choice(_RECENT_TIMESTAMPS),
        "verb": rng.choice(["POST"] * 7 + ["DELETE", "GET", "post"]),
        "resource": rng.choice(["users", "items", "actions"] * 5 + ["apps"]),
        "entity_id": rng.choice([None, "new", *EDGE_CASE_IDS]),
        "form": _random_form(rng) if rng.random() < 0.97 else None,
    }


def _random_url(rng: random.Random) -> str:
    valid_paths = [
        "/p/users.png",
        "/p/items.gif",
        "/p/actions/u2i/rate.png",
        "/p/actions/u2i/view.json",
    ]
    invalid_paths = [
        "/p/users",
        "/p/users.png/",
        "/p/users.a.b",
        "/p/actions/u2i/.png",
        "/p/actions/u2i/%76iew.png",
        "",
    ]
    suffixes = [
        "&uid=second",
        "&=nameless&&flag",
        "&x=%",
        "&x=%zz",
        "&x=%+1",
        "&x=%C3+%FF%E2%82",
    ]
    suffixes += ["&%78=1&x=2", "&q=a?b=c"]
    query = urlencode(
        {name: value for name, value in _random_form(rng).items() if value is not None}
    )
    return (
        rng.choice(valid_paths * 6 + invalid_paths)
        + rng.choice(["?" + query] * 30 + ["", "?"])
        + rng.choice([""] * 6 + suffixes)
    )


def _make_engines() -> list[dict]:
    default_ratings = {
        "view_value": 3,
        "like_value": 4,
        "dislike_value": 1,
        "conversion_value": 5,
    }
    engine_configs = [
        (
            1,
            "itemrec",
            "weighted_sum",
            "rate3",
            {**default_ratings, "unseen_only": True, "seen_actions": ["share"]},
        ),
        (
            1,
            "itemrec",
            "popular",
            "view",
            {"like_value": 9, "itypes": ["toy", "book", "toy"], "serendipity": 2},
        ),
        (
            1,
            "itemsim",
            "similar_items",
            "rate4",
            {**default_ratings, "conflict_policy": "highest", "dedup_attribute": ""},
        ),
        (
            1,
            "itemrank",
            "external",
            None,
            {"freshness": 10, "freshness_unit": 86_400, "seen_actions": []},
        ),
        (
            2,
            "itemrec",
            "weighted_sum",
            "like",
            {
                **default_ratings,
                "conflict_policy": "lowest",
                "dedup_attribute": "brand",
            },
        ),
        (
            2,
            "itemrec",
            "popular",
            "share",
            {"training_disabled": True, "freshness": 4, "freshness_unit": 604_800},
        ),
        (
            2,
            "itemsim",
            None,
            "view",
            {
                "itypes": [],
                "dedup_attribute": "brand",
                "freshness": 1,
                "freshness_unit": 1,
            },
        ),
        (
            2,
            "itemrank",
            "popular",
            "rate5",
            {"itypes": ["none"], "freshness": 11, "freshness_unit": 60},
        ),
        (
            4,
            "itemrec",
            "weighted_sum",
            "conversion",
            {"unseen_only": True, "freshness": 5, "freshness_unit": 0},
        ),
        (
            1,
            "itemrank",
            "weighted_sum",
            None,
            {**default_ratings, "training_disabled": True},
        ),
        (2, "itemrank", "popular", None, {"view_value": 2, "training_disabled": True}),
    ]
    return [
        dict(
            engineid=engineid,
            appid=appid,
            engine_name="e",
            kind=kind,
            algorithm=algorithm,
            goal=goal,
            **options,
        )
        for engineid, (appid, kind, algorithm, goal, options) in enumerate(
            engine_configs, start=1
        )
    ]


def _random_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "received": rng.choice([*_RECENT_TIMESTAMPS, AS_OF - rng.random() * 5 * _DAY]),
        "engineid": rng.choice([*range(1, 13), *range(1, 6), None]),
        "uid": rng.choice([*USER_IDS, None, "guest"]),
        "iids": rng.choice(
            [
                None,
                [],
                *(
                    rng.choices([*ITEM_IDS[:20], "gone"], k=k)
                    for k in (1, 1, 1, 2, 3, 12)
                ),
            ]
        ),
        "n": rng.choice([1, 3, 3, 10, 10, 100, 100, 0, 101, None]),
        "itypes": rng.choice([None, None, None, _random_item_types(rng)]),
        "latlng": rng.choice([None, _random_location(rng)]),
        "radius": rng.choice([None, None, 0.0, -1.0, 3.0, 6000.0, 1e9]),
        "unit": rng.choice([None, "km", "mi", "MI"]),
        "attributes": rng.choice([None, [], ["brand", "brand", "Brand"], ["price"]]),
    }


def _scores(rng: random.Random) -> list[dict]:
    return [
        {
            "engineid": engineid,
            "subject": subject,
            "iid": iid,
            "score": rng.choice(score_values),
            "itypes": _random_item_types(rng),
        }
        for engineid in (1, 2, 3, 4, 5, 6, 7, 77)
        for subject in [*USER_IDS[:20], *ITEM_IDS[13:20], "gone"]
        for score_values in [
            rng.choice(
                [[0.1], [0.0, -0.0, 1.0, 1.0, -2.5, 0.37, 4.75, 1e6, *_NOT_FINITE]]
            )
        ]
        for iid in rng.sample([*ITEM_IDS, "gone"], rng.choice([0, 1, 2, 18, 30]))
    ]


def _random_factors(rng: random.Random) -> list[dict]:
    edge_case_vectors = [
        [],
        [1.0] * 7,
        [1.0] * 9,
        [0.0] * 8,
        [0.5] * 8,
        [0.5] * 8,
        [1.0] * 7 + [math.nan],
        [math.inf] * 8,
    ]
    return [
        {"appid": appid, "side": side, "entity_id": entity_id, "features": features}
        for appid in (1, 2)
        for side, entity_ids in (
            ("user", [*USER_IDS, "guest"]),
            ("item", [*ITEM_IDS, "gone"]),
            ("other", ["a"]),
        )
        for entity_id in entity_ids
        for scale in [rng.choice([0.1, 1, 3])]
        for features in [
            (
                rng.choice(edge_case_vectors)
                if rng.random() < 0.3
                else [rng.gauss(0, scale) for _ in range(8)]
            )
        ]
    ]


def _random_save(rng: random.Random, save_id: int) -> dict:
    evalid = rng.randrange(8)
    return {
        "save_id": save_id,
        "evalid": evalid,
        "metricid": rng.randrange(2),
        "algoid": rng.randrange(3),
        "iteration": rng.choice([0, 1, 1, 2, 2, 3]),
        "splitset": rng.choice(["test", "test", "validation", "Test"]),
        "score": rng.choice([0.25, rng.random()]),
        "iterations": rng.choice([1, 2]) if evalid else 0,
        "tuneid": evalid // 6 if evalid > 2 and rng.random() < 0.9 else None,
        "tune_loop": rng.choice([None, 0, 1, 2]),
        "paramset": rng.choice([None, 1, 2]),
    }


def tables() -> dict[str, list[dict]]:
    """Generate rows for each input table. App 3 is too small to split and has no item types; app 4 has no data."""
    rng = random.Random(1)
    entity_limits = {1: None, 2: None, 3: 1, DELETED_APP: 16}
    small_app_action = {
        "appid": 3,
        "uid": "a",
        "iid": "a",
        "action": "rate",
        "v": 5,
        "t": AS_OF,
    }
    return {
        "apps": [
            {"appid": appid, "appkey": key, "display": "shop", "timezone": timezone}
            for (appid, key), timezone in zip(
                APP_KEYS.items(), ["America/Chicago", "Europe/Vienna", "UTC", "UTC"]
            )
        ],
        "engines": _make_engines(),
        "app_users": [
            {**_random_entity(rng, appid), "uid": uid}
            for appid, limit in entity_limits.items()
            for uid in USER_IDS[:limit]
        ],
        "catalog_items": [
            _random_item(rng, appid, iid)
            for appid, limit in entity_limits.items()
            for iid in ITEM_IDS[:limit]
        ],
        "user_actions": [
            *_random_actions(rng, 1, 330),
            *_random_actions(rng, 2, 150),
            *_random_actions(rng, DELETED_APP, 30),
            small_app_action,
        ],
        "api_calls": [_random_call(rng, call_id) for call_id in range(1500)],
        "pixel_hits": [
            {
                "hit_id": hit_id,
                "received": rng.choice(_RECENT_TIMESTAMPS),
                "url": _random_url(rng),
            }
            for hit_id in range(600)
        ],
        "rec_requests": [_random_request(rng, request_id) for request_id in range(700)],
        "stored_scores": _scores(rng),
        "stored_factors": _random_factors(rng),
        "eval_saves": [_random_save(rng, save_id) for save_id in range(600)],
    }
