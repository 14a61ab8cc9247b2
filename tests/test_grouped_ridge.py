"""Test that grouped ridge stays accurate while solving only the shared coefficients centrally."""

import random

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from jobmart.models import grouped_ridge, pay, ridge
from tests.helpers import table


def test_solver_excludes_employer_coefficients(spark, monkeypatch):
    rng = random.Random(13)
    rows = [
        {
            "row_id": n,
            "job_id": f"{n}x",
            "company": f"c{n % 5000}",
            "industry": f"i{n % 7}",
            "salary_avg": rng.uniform(30000, 60000) + 5000 * (n % 7),
        }
        for n in range(10_000)
    ]
    postings = table(spark, "postings", rows)
    system_sizes = []

    def collect_predictions():
        return dict(
            pay.estimate_pay(postings).select("job_id", "predicted_salary").collect()
        )

    def solve_spy(matvec, target, **options):
        system_sizes.append(len(target))
        return ridge.solve(matvec, target, **options)

    with monkeypatch.context() as patch:
        patch.setattr(
            LinearRegression, "fit", lambda *_: pytest.fail("collects every slot")
        )
        patch.setattr(grouped_ridge, "solve", solve_spy)
        actual = collect_predictions()
    assert len(system_sizes) == 1 and system_sizes[0] < 20
    monkeypatch.setattr(pay, "NARROW_SLOTS", pay.IMPUTATION_SLOTS)
    assert actual == pytest.approx(collect_predictions(), rel=1e-3)


def test_matches_closed_form_with_large_null_and_colliding_groups(spark, monkeypatch):
    monkeypatch.setattr(grouped_ridge, "LARGEST_GROUP", 20)
    monkeypatch.setattr(grouped_ridge, "_COMMONEST_SLOTS", 5)
    rng = random.Random(14)
    groups = [
        rng.choice([None, 2, 9, *[rng.randrange(10, 50)] * 3]) for _ in range(300)
    ]
    slots = [
        sorted({group, *rng.sample(range(6), rng.randrange(3))} - {None})
        for group in groups
    ]
    labels = [rng.gauss(10, 1) for _ in groups]
    df = spark.createDataFrame(
        list(zip(range(300), labels, slots, groups)),
        "id int, label double, slots array<int>, group int",
    )
    design = np.array(
        [[1, *(slot in active for slot in range(50))] for active in slots], float
    )
    coefs = np.linalg.solve(
        design.T @ design + np.diag([0] + [3] * 50), design.T @ labels
    )
    predict = grouped_ridge.fit_grouped_ridge(df, 50, 3.0)
    actual = dict(df.select("id", predict("slots")).collect())
    assert actual == pytest.approx(dict(enumerate(design @ coefs)), abs=1e-6)
