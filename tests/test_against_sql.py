"""Each job against a DuckDB statement of what it returns, on whole tables.

Runs on sf0.01 and on the small "odd" copy with nulls, repeats and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from venue_analytics.operators import recommend as rec
from venue_analytics.plans import reports as r


@pytest.mark.parametrize("candidates", [1, 3])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pruned_top_k_is_exact(spark, data_root, folder, candidates):
    """Few candidates per (cell, category) list force the exact fallback path."""
    from venue_analytics.sources import tables as src

    d = os.path.join(data_root, folder)
    r, b = src.location_requests(spark, d), src.businesses(spark, d)
    con = duck(d)
    assert_same(rec.recommend(r, b, 3, candidates, prune_above=0), con, rec.BUSINESS_RECOMMENDATION_SQL)
    assert_same(rec.recommend_per_request(r, b, 3, candidates, prune_above=0), con,
                rec.BUSINESS_RECOMMENDATION_CORRECTED_SQL)
    assert_same(rec.ranked_candidates(r, b, 3, candidates, prune_above=0), con, rec.RANKED_CANDIDATES_SQL)
