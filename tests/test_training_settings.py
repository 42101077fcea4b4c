"""Tests for the settings shared by all training jobs and the algorithm registry."""

import math
from dataclasses import replace

import pytest
from pytest import approx
from tastemill.plans.baselines import train_popular
from tests.support import collect_by_key, from_epoch_millis, write_tables


def test_training_applies_item_types_action_values_conflict_policy_and_seen_actions(
    spark, tmp_path
):
    actions = [
        ("ann", "a", "share"),
        ("ann", "a", "view"),
        ("ann", "b", "view"),
        ("bob", "b", "share"),
    ]
    actions += [("bob", "other", "share"), ("bob", "a", "like")]
    data_dir = write_tables(
        tmp_path,
        app_users=[{"appid": 1, "uid": uid} for uid in ("ann", "bob")],
        catalog_items=[
            {"appid": 1, "iid": iid, "itypes": [iid]} for iid in ("a", "b", "other")
        ],
        user_actions=[
            dict(zip(("uid", "iid", "action"), row), appid=1, t=from_epoch_millis(t))
            for t, row in enumerate(actions)
        ],
    )
    settings = {
        "itypes": ["a", "b"],
        "values": {"share": 5, "view": 2},
        "conflict_policy": "highest",
    }
    recommendations_df = train_popular(
        spark, data_dir, seen_actions=["share"], **settings
    )
    assert collect_by_key(recommendations_df, "uid", "iid", "score") == {
        ("ann", "b"): 7,
        ("bob", "a"): 5,
    }
