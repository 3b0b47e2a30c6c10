"""The plate price model beats a constant guess on held-out plates."""

from __future__ import annotations

from plateledger.operators import estimate
from plateledger.plans.cleaning import snapshots


def test_model_beats_mean_on_held_out_plates(spark, medium_tables):
    scored, fitted = estimate.plate_price_estimate(snapshots(spark, medium_tables))
    assert fitted.holdout_rmse_log < fitted.baseline_rmse_log
    rows = scored.collect()
    assert len({r.plate_number for r in rows}) == len(rows)
    assert all(r.estimated_price is not None and r.estimated_price > 0 for r in rows)
