import random
from datetime import timedelta

import numpy as np
import pytest
from pytest import approx

from tastemill.defaults import AS_OF
from tastemill.plans import catalog, catalog_sql
from tests.support import assert_same_rows, run_sql, write_tables

# Item ages in hours, ordered by descending score; z is not in the catalog.
AGES = {
    "z": None,
    "h": 6,
    "d": 7,
    "g": 4,
    "e": 1,
    "f": 10,
    "x": 2,
    "y": 8,
    "b": 3,
    "c": 10,
    "a": 5,
}
AGED_SCORES = {"me": {iid: 11.0 - rank for rank, iid in enumerate(AGES)}}
AGED_ITEMS = {
    iid: {"starttime": AS_OF - timedelta(hours=age)} for iid, age in AGES.items() if age
}

# A query location and four item locations 1 to 4 km from it.
QUERY_LOCATION = (37.3229978, -122.0321823)
ITEM_LOCATIONS = {
    "hsh": (37.3370801, -122.0493201),
    "mvh": (37.3154153, -122.0566829),
    "lbh": (37.2997029, -122.0034684),
    "dac": (37.3197611, -122.0466141),
}


def test_nearest_items_are_exact_in_deep_unbalanced_tree(spark, tmp_path):
    rng = random.Random(3)
    clusters = [
        (48.2, 16.4, 1e-7),
        (48.2, 16.4, 0.1),
        (89.0, 0.0, 180),
        (0.0, 180.0, 1),
        (5.0, 5.0, 0),
    ]

    def sample_location():
        lat, lng, spread = rng.choice(clusters)
        return (
            lat + rng.uniform(-1, 1) * min(spread, 1),
            (lng + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )

    requests = [
        {
            "request_id": request_id,
            "engineid": 1,
            "n": rng.choice([1, 7, 100]),
            "radius": rng.choice([None, None, 0.0, 9.0]),
            "latlng": rng.choice(
                [sample_location(), (rng.uniform(-90, 90), rng.uniform(-180, 180))]
            ),
        }
        for request_id in range(200)
    ]
    items = [
        {"appid": 1, "iid": str(iid), "latlng": sample_location()}
        for iid in range(6000)
    ]
    data_dir = write_tables(
        tmp_path,
        engines=[{"engineid": 1, "appid": 1}],
        catalog_items=items,
        rec_requests=requests,
    )
    assert_same_rows(
        catalog.items_near(spark, data_dir).toArrow(),
        run_sql(data_dir, catalog_sql.NEAREST_ITEMS),
    )
