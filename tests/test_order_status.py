"""The streamed view of orders by status equals a batch run over the rows read so far."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.plans.documents import ORDERS, Sources, current_documents
from tessera.streaming import order_status


def view_rows(df):
    return {r["status"]: (r["n_orders"], r["n_items"], pytest.approx(r["amount"])) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_view_equals_current_orders(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = view_rows(order_status.status_view(Sources(spark, data_dir, ORDERS).current()))
    assert len(want) > 3
    assert view_rows(order_status.order_status_view_stream(spark, data_dir)) == want
