import os

import pytest


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to enough labelled documents to train a toxicity model in four languages."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
