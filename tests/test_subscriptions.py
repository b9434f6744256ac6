"""Subscriptions against deposits and visits: equal to SQL, and the sums that must hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlet.functions.columns import conversion_flag
from martlet.plans import deposit_jobs, subscription_jobs
from martlet.sources.tables import read_table
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_subscriptions_and_deposits_add_up(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = subscription_jobs.reconcile_subscriptions(spark, root)
    assert_matches_sql(out, root, subscription_jobs.RECONCILE_SUBSCRIPTIONS_SQL)
    calls = read_table(spark, root, "contact_raw").distinct().where(conversion_flag("y") == 1)
    deposits = deposit_jobs.deduplicate_deposit_terms(spark, root)
    sums = out.agg(F.sum("subscribed_calls"), F.sum("deposits")).first()
    assert tuple(sums) == tuple(t.where("client_ref is not null").count() for t in (calls, deposits))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_call_has_one_campaign(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = subscription_jobs.campaign_call_response(spark, root)
    assert_matches_sql(out, root, subscription_jobs.CAMPAIGN_CALL_RESPONSE_SQL)
    assert out.agg(F.sum("calls")).first()[0] == read_table(spark, root, "contact_raw").distinct().count()
    assert out.agg(F.sum("warm_calls")).first()[0] > 0
