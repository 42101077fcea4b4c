import random

import pytest
from pytest import approx

from tastemill.defaults import AS_OF
from tastemill.functions.timeslots import TimeSlots
from tastemill.operators import content
from tastemill.plans import content as jobs
from tests.support import (
    collect_by_key,
    create_df,
    from_epoch_millis,
    collect_ranked_items,
    write_tables,
)

# Sample data: items with their types, and each user's star ratings. u0 is not a known user.
ITEM_TYPES = {
    "i1": "t1 t2",
    "i2": "",
    "i3": "t1 t3",
    "i4": "t1 t2 t3",
    "i5": "t4",
    "i6": "t2 t3",
    "i7": "t2 t4",
}
ITEMS = [
    {"appid": 1, "iid": iid, "itypes": types.split(), "starttime": from_epoch_millis(0)}
    for iid, types in ITEM_TYPES.items()
]
INACTIVE_ITEM = {"appid": 1, "iid": "i9", "itypes": ["t5", "t3"], "inactive": True}
FEATURES = ["t1", "t2", "t3", "t4"]
USERS = [{"appid": 1, "uid": uid} for uid in ("u1", "u2", "u3")]
RATINGS = {
    "u1": [("i1", 4), ("i1", 5), ("i3", 4), ("i5", 3)],
    "u2": [("i5", 4)],
    "u3": [("i2", 5)],
    "u0": [("i1", 4)],
}
ACTIONS = [
    {"appid": 1, "uid": uid, "iid": iid, "action": "rate", "v": v}
    for uid in RATINGS
    for iid, v in RATINGS[uid]
]


def train_content_model(spark, features=None):
    items_df = create_df(spark, "catalog_items", [*ITEMS, INACTIVE_ITEM])
    users_df = create_df(spark, "app_users", USERS)
    actions_df = create_df(spark, "user_actions", ACTIONS)
    return content.fit_model(users_df, items_df, actions_df, features), items_df


def test_profiles_count_types_of_highly_rated_items(spark):
    model, _ = train_content_model(spark, FEATURES)
    expected = {
        ("u1", "t1"): 1 / 2,
        ("u1", "t2"): 1 / 3,
        ("u1", "t3"): 1 / 6,
        ("u2", "t4"): 1,
    }
    expected |= {("u3", itype): 1 / 4 for itype in FEATURES}
    assert collect_by_key(
        content.user_profiles(model), "uid", "itype", "weight"
    ) == approx(expected)


def test_inactive_items_extend_vocabulary_but_are_not_recommended(spark):
    scores = collect_by_key(
        content.recommend(*train_content_model(spark)), "uid", "iid", "score"
    )
    assert len(scores) == 21
    assert [scores["u1", iid] for iid in ITEM_TYPES] == approx(
        [5 / 6, 0, 2 / 3, 1, 0, 1 / 2, 1 / 3]
    )
    assert [scores["u3", iid] for iid in ITEM_TYPES] == approx(
        [0.4, 0, 0.4, 0.6, 0.2, 0.4, 0.4]
    )


def test_items_added_after_training_are_served_from_existing_profiles(
    spark, tmp_path, out
):
    training_dir = write_tables(
        tmp_path / "before", app_users=USERS, catalog_items=ITEMS, user_actions=ACTIONS
    )
    jobs.train_content_profiles(spark, training_dir, out.folder)
    new_types = {"twice": ["t4", "t4"], "alien": ["w", "x", "y", "z"]}
    new_items = [
        {**ITEMS[0], "iid": iid, "itypes": itypes} for iid, itypes in new_types.items()
    ]
    requests = [
        {"request_id": n, "received": AS_OF, "engineid": 1, "uid": f"u{n}", "n": 1}
        for n in (2, 3)
    ]
    engines = [{"engineid": 1, "appid": 1, "kind": "itemrec"}]
    serving_dir = write_tables(
        tmp_path / "after",
        catalog_items=ITEMS + new_items,
        engines=engines,
        rec_requests=requests,
    )
    assert collect_ranked_items(
        jobs.serve_content_live(spark, serving_dir, out.folder), "request_id"
    ) == {2: ["twice"], 3: ["i4"]}


@pytest.mark.parametrize("span", [0, 1, 15, 16, 4095, 10**12])
def test_timestamp_shares_one_slot_with_interval_iff_contained(spark, span):
    rng, start = random.Random(span), -7
    slots = TimeSlots(start, start + span)
    timestamps = {
        start,
        start + span,
        *(start + rng.randint(0, span) for _ in range(12)),
    }
    bounds = {ts + offset for ts in timestamps for offset in (0, 1)} | {
        start - 10**15,
        start + span + 10**15,
    }
    intervals_df = create_df(
        spark,
        "low bigint, high bigint",
        [(low, high) for low in bounds for high in [*bounds, None]],
    )
    slots_by_interval = collect_by_key(
        intervals_df.withColumn("slots", slots.tiling("low", "high")),
        "low",
        "high",
        "slots",
    )
    timestamps_df = create_df(spark, "at bigint", [(ts,) for ts in timestamps])
    slots_by_timestamp = collect_by_key(
        timestamps_df.withColumn("slots", slots.holding("at")), "at", "slots"
    )
    for (low, high), interval_slots in slots_by_interval.items():
        for ts, timestamp_slots in slots_by_timestamp.items():
            assert sum(slot in timestamp_slots for slot in interval_slots) == (
                low <= ts and (high is None or ts < high)
            )
