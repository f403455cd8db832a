import os
import tempfile

import pytest

from gridiron.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="gridiron-llm-test-"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture
def odd_docs(spark):
    """Null, empty, blank and repeated rows, one long text, and a column named like a result."""
    long = " ".join(f"word{k % 977}" for k in range(30_000))
    rows = [(1, None), (2, ""), (3, " \t"), (4, "Same text here. It goes on."), (5, "Same  text\nhere. It goes on."),
            (5, "Same  text\nhere. It goes on."), (6, long), (7, long + " more"), (None, "no id at all"), (8, "12 !?")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
