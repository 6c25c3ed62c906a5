"""Tests for publishing over JDBC."""

from __future__ import annotations

import pytest
from yieldmart.plans import marts, publish


def test_database_is_configured_from_session_conf(spark):
    with pytest.raises(RuntimeError, match="spark.yieldmart.jdbc.url"):
        publish.get_configured_database(spark)
    session = spark.newSession()
    # The URL and password are dummy test values.
    session.conf.set("spark.yieldmart.jdbc.url", "jdbc:postgresql://db.example/marts")
    session.conf.set("spark.yieldmart.jdbc.password", "made-up")
    database = publish.get_configured_database(session)
    assert database.url.endswith("/marts") and database.options == {
        "password": "made-up"
    }
    assert "made-up" not in repr(database)
