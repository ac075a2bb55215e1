import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from voltfleet.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the fleet tables at one scale (``sf0.01``, ``odd``, ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("voltfleet-tests", cores="*", shuffle_partitions=8,
                            extra={"spark.sql.session.timeZone": "UTC"})
    yield session
    session.stop()
