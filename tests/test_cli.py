"""The command line runs a job and stores its result without overwriting."""

import os
import uuid

import pytest

from petroframe.__main__ import main


def test_cli_writes_result(spark, small_dir, scratch):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    assert main(["well_kpis", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["well_kpis", small_dir, out])
