import os
from pathlib import Path

import pytest

from tests.support import read_rows


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(corpus_dir) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]


@pytest.fixture(scope="session")
def labels(corpus_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_rows(corpus_dir, "labels")}


@pytest.fixture
def no_broadcasts(monkeypatch, settings):
    """Disable broadcast joins so that every lookup uses its large-table code path."""
    monkeypatch.setattr("wordkin.operators.partitioning.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("wordkin.operators.partitioning.ROWS_PER_SALT", 2)
    settings(autoBroadcastJoinThreshold="-1")
