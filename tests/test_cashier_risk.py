"""Tests for cashier window aggregations, risk models and model training."""

import random
from datetime import timedelta
from decimal import Decimal

import pandas as pd
import pytest

from tests.support import make_checkout, append_to_table, collect_tuples, utc
from tillhouse.plans import risk


def make_edge_case_checkouts():
    """Build checkouts within a microsecond of five-minute boundaries around midnight, with ties, gaps and returns."""
    rng, rows = random.Random(7), []
    for index in range(160):
        event_time = utc("2026-09-09 22:00") + timedelta(
            minutes=5 * rng.randrange(48), microseconds=rng.choice([-1, 0, 0, 1])
        )
        amounts = {
            "discount": rng.choice([None, 0, 0, Decimal("12.34"), -5]),
            "subtotal_amount": rng.choice([None, 0, 100, -100]),
            "manual_discount_flag": rng.choice([None, True, False]),
        }
        publish_time = event_time + timedelta(minutes=rng.choice([0, 6, 7, 36, 66, 67]))
        rows.append(
            make_checkout(
                f"t{index}",
                event_timestamp=event_time,
                publish_time=publish_time,
                store_id=rng.choice("AB"),
                **amounts,
            )
        )
    return rows


@pytest.mark.parametrize("verdict, expected_risk", [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_scores_all_rows_with_single_class_or_unlabelled_training_data(
    spark, tmp_path, verdict, expected_risk
):
    rows = [
        make_checkout("old", "2026-09-01", label_order_anomaly=verdict),
        make_checkout("odd", "2026-09-01", label_order_anomaly=7),
    ]
    append_to_table(tmp_path, "pos_transactions", [*rows, make_checkout("new")])
    scores = risk.train_order_anomaly_model(spark, str(tmp_path))
    assert collect_tuples(scores, "transaction_id", "risk_score") == [
        ("new", expected_risk)
    ]
