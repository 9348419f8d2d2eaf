import os
import random
from pathlib import Path

import pytest

from tests.llm.corpora import generate_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def built_corpora(spark, tmp_path_factory) -> dict[str, Path]:
    return {
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd_corpus"), **generate_edge_case_tables()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty_corpus")),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, built_corpora) -> Path:
    """Return the directory of the realistic (``sample``), edge-case (``odd``) or ``empty`` corpus."""
    return built_corpora.get(request.param) or request.getfixturevalue("sample")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)
