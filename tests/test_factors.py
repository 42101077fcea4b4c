"""Test the matrix factorization trainers against dense reference implementations of their objectives."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pytest
from pytest import approx
from tastemill.operators.factors import training
from tastemill.operators.ratings import build_app_ratings
from tastemill.plans.preparation_sql import ELIGIBLE, RATINGS
from tastemill.sources.appdata import AppData
from tastemill.sources.scratch import materialize
from tests.support import collect_by_key, run_as_futures, run_sql, make_training_data

REG = 0.1


@dataclass
class AppRatings:
    """Dense user-item rating matrix for one app, with 0 for missing ratings."""

    appid: int
    users: list[str]
    items: list[str]
    ratings: np.ndarray

    @property
    def rated(self):
        return self.ratings > 0

    def column(self, rows, side, name):
        values_by_id = {
            row["entity_id"]: row[name]
            for row in rows
            if (row["appid"], row["side"]) == (self.appid, side)
        }
        ids = self.users if side == "user" else self.items
        assert sorted(values_by_id) == sorted(ids)
        return np.array([values_by_id[entity_id] for entity_id in ids])

    def both(self, rows, name="features"):
        return self.column(rows, "user", name), self.column(rows, "item", name)

    def penalty(self, user_factors, item_factors):
        return REG * (
            self.rated.sum(1) @ (user_factors**2).sum(1)
            + self.rated.sum(0) @ (item_factors**2).sum(1)
        )


def load_apps(data_dir):
    apps = []
    for appid, rows in run_sql(data_dir, RATINGS).to_pandas().groupby("appid"):
        matrix = rows.pivot(index="uid", columns="iid", values="rating").fillna(0)
        apps.append(
            AppRatings(
                appid, list(matrix.index), list(matrix.columns), matrix.to_numpy(float)
            )
        )
    return apps


def solve_least_squares(target, weight, rated_mask, fixed_factors):
    """Solve weighted ridge regression exactly for each row, scaling the penalty by the row's rating count."""
    ridge_terms = (
        REG * rated_mask.sum(1)[:, None, None] * np.eye(fixed_factors.shape[1])
    )
    gram_matrices = (
        np.einsum("ro,oi,oj->rij", weight.astype(float), fixed_factors, fixed_factors)
        + ridge_terms
    )
    return np.linalg.solve(
        gram_matrices, ((weight * target) @ fixed_factors)[..., None]
    )[..., 0]


def sweep(app, target, weight, item_factors):
    user_factors = solve_least_squares(target, weight, app.rated, item_factors)
    return user_factors, solve_least_squares(
        target.T, weight.T, app.rated.T, user_factors
    )


def loss(app, target, weight, user_factors, item_factors):
    return (weight * (target - user_factors @ item_factors.T) ** 2).sum() + app.penalty(
        user_factors, item_factors
    )


def biased_predictions(app, rows, y=None):
    (p, q), (user_bias, item_bias) = app.both(rows), app.both(rows, "bias")
    implicit_feedback = (
        0 if y is None else app.rated @ y / np.sqrt(app.rated.sum(1))[:, None]
    )
    return (
        app.ratings[app.rated].mean()
        + user_bias[:, None]
        + item_bias
        + (p + implicit_feedback) @ q.T
    )


def biased_loss(app, rows, y=None):
    user_params, item_params = (
        np.column_stack(parts) for parts in zip(app.both(rows), app.both(rows, "bias"))
    )
    errors = (app.ratings - biased_predictions(app, rows, y))[app.rated]
    return (errors**2).sum() + app.penalty(
        user_params, item_params if y is None else np.hstack([item_params, y])
    )


def min_bias_only_loss(app):
    user_indices, item_indices = np.nonzero(app.rated)
    design = np.hstack(
        [np.eye(len(app.users))[user_indices], np.eye(len(app.items))[item_indices]]
    )
    centred = app.ratings[app.rated] - app.ratings[app.rated].mean()
    biases = np.linalg.solve(
        design.T @ design + REG * np.diag(design.sum(0)), design.T @ centred
    )
    return ((centred - design @ biases) ** 2).sum() + REG * design.sum(0) @ biases**2


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_top_n_matches_predictions(out, model_name, data_dir, predict):
    eligible = {
        (row["appid"], row["iid"]) for row in run_sql(data_dir, ELIGIBLE).to_pylist()
    }
    recommendations = collect_by_key(
        out.table(f"{model_name}_model").read(), "appid", "uid", "entries"
    )
    for app in load_apps(data_dir):
        for uid, scores, rated_mask in zip(app.users, predict(app), app.rated):
            unrated = {
                iid: score
                for iid, score, is_rated in zip(app.items, scores, rated_mask)
                if not is_rated
            }
            candidates = {
                iid: score
                for iid, score in unrated.items()
                if (app.appid, iid) in eligible
            }
            actual_scores = {
                entry["iid"]: entry["score"]
                for entry in recommendations.pop((app.appid, uid), [])
            }
            assert list(actual_scores.values()) == approx(
                sorted(candidates.values(), reverse=True)[:10], abs=1e-8
            )
            assert actual_scores == approx(
                {iid: candidates[iid] for iid in actual_scores}, abs=1e-8
            )
    assert not recommendations


@pytest.fixture(scope="module")
def planted(spark):
    """Generate four user clusters that rate their own 15 items high and others low, with one held-out positive per user."""
    rng = np.random.default_rng(0)
    ratings_by_user = {}
    held_out = {}
    for user in range(120):
        positives = rng.permutation(15) * 4 + user % 4
        negatives = rng.choice(
            np.setdiff1d(np.arange(60), positives), 12, replace=False
        )
        ratings_by_user[f"u{user}"] = {f"i{item}": 5 for item in positives[:9]} | {
            f"i{item}": 1 for item in negatives
        }
        held_out[f"u{user}"] = f"i{positives[9]}"
    return make_training_data(spark, ratings_by_user), held_out


def test_climf_objective_increases_with_iterations(spark, sample_dir):
    data = AppData(spark, sample_dir)
    apps = load_apps(sample_dir)
    ratings_df = materialize(build_app_ratings(data.users, data.items, data.actions))

    def compute_objective(iterations):
        rows = (
            training.climf(ratings_df, min_relevant=1, sweeps=iterations)
            .toArrow()
            .to_pylist()
        )
        total = 0
        for app in apps:
            user_factors, item_factors = app.both(rows)
            total -= REG / 2 * ((user_factors**2).sum() + (item_factors**2).sum())
            for scores in (
                row[rated_mask]
                for row, rated_mask in zip(user_factors @ item_factors.T, app.rated)
            ):
                total -= (
                    np.logaddexp(0, -scores).sum()
                    + np.logaddexp(0, scores - scores[:, None]).sum()
                )
        return total

    futures = run_as_futures(
        {
            iterations: partial(compute_objective, iterations)
            for iterations in (0, 1, 2, 6)
        }
    )
    assert np.all(np.diff([future.result() for future in futures.values()]) > 0)


def test_climf_returns_factors_for_all_users_and_items_with_ratings(spark):
    data = make_training_data(
        spark, {"fan": {"a": 5, "b": 4}, "other": {"b": 5}, "grump": {"a": 1, "dud": 2}}
    )
    factors = collect_by_key(
        training.climf(data.ratings, rank=2, reg=0.1), "entity_id", "features"
    )
    assert factors["grump"] == approx(
        np.mean([factors["fan"], factors["other"]], axis=0)
    ) and factors["dud"] == [0, 0]
