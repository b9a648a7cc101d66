import os
import tempfile

import pytest

from tidemark.session import build_session


def data_root(scale: str) -> str:
    """The folder of one scale of the test tables, below TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-test-")


def rows(df, *cols):
    """Collected rows as tuples, sorted, for exact comparisons."""
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
