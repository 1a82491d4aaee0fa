"""Jobs that keep tables in a folder go on from them when they are called again."""

import pytest

from martlet.plans import jobs
from martlet.session import new_work_dir
from martlet.sources.tables import TableStore


def rows(df):
    return sorted(map(str, df.collect()))


def test_second_load_adds_nothing(spark, data_dir):
    folder, state = str(data_dir / "sf0.001"), new_work_dir(spark, "kept-load")
    first = rows(jobs.load_new_files_once(spark, folder, state))
    version = TableStore(spark, state).manifest("load_log")
    assert rows(jobs.load_new_files_once(spark, folder, state)) == first
    assert TableStore(spark, state).manifest("load_log") == version
