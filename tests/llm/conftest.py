import os
from pathlib import Path

import pytest

from tests.support import Dataset


@pytest.fixture(scope="session")
def sample() -> Dataset:
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
