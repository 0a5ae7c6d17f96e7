import os

import pytest

from tests.support import session_settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use three shuffle partitions and small Arrow batches: overhead is low but groups still span tasks and batches."""
    if "spark" not in request.fixturenames:
        yield
        return
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
    }
    with session_settings(request.getfixturevalue("spark"), settings):
        yield


@pytest.fixture(scope="session")
def small_corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files.",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)
