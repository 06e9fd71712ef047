import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from termloom.session import local_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
