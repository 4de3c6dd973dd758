"""Fixtures that force large-table join strategies on small test tables."""

import pytest

from shelfcast.operators import joins, sizing


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    monkeypatch.setattr(joins, "MIN_SALTED_BYTES", 0)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
