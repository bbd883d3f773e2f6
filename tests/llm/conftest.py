from __future__ import annotations

import pytest


@pytest.fixture(autouse=True, scope="session")
def checkpoint_folder(spark, tmp_path_factory):
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
