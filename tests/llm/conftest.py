import pytest

from plyworks.operators.lookup import BROADCAST_ROWS_SETTING


@pytest.fixture
def nothing_broadcast(configure):
    """Disable broadcast joins to exercise the code paths for large tables."""
    configure(BROADCAST_ROWS_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
