"""Steps of a job that are written to the shared folder."""

from __future__ import annotations

import os
import posixpath

from tillroll.sources.sinks import discard, materialise, shared_dir


def test_finished_steps_are_deleted(spark):
    step = materialise(spark.range(3), "finished_step")
    folder = posixpath.join(shared_dir(spark), "tillroll", "finished_step").removeprefix("file:")
    assert len(os.listdir(folder)) == 1
    discard(step, spark.range(1))
    assert os.listdir(folder) == []
