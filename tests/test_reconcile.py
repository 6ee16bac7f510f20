"""Reconciliation reports against their SQL statements, on three data sets."""

from __future__ import annotations

import os

import pytest

from stockroom.plans import reconcile as plans
from tests.checking import assert_same_bag, duck
from tests.conftest import data_root

CASES = [
    (plans.current_catalog, plans.CURRENT_CATALOG_SQL),
    (plans.brand_listings, plans.BRAND_LISTINGS_SQL),
    (plans.inventory_actions, plans.INVENTORY_ACTIONS_SQL),
    (plans.listings_to_delist, plans.LISTINGS_TO_DELIST_SQL),
    (plans.listings_to_reactivate, plans.LISTINGS_TO_REACTIVATE_SQL),
    (plans.products_not_posted, plans.PRODUCTS_NOT_POSTED_SQL),
    (plans.inventory_status, plans.INVENTORY_STATUS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data, job, sql):
    folder = os.path.join(data_root(), data)
    assert_same_bag(job(spark, folder), duck(folder), sql)


def test_action_laws(spark, sf_mid):
    actions = plans.inventory_actions(spark, sf_mid)
    status = plans.inventory_status(spark, sf_mid)
    not_posted = plans.products_not_posted(spark, sf_mid)
    for kind in ("OOS", "Not Active"):
        assert actions.filter(actions.action_type == kind).count() == status.filter(status.action_type == kind).count()
    assert status.filter(status.action_type == "Not Posted").count() == not_posted.count()
