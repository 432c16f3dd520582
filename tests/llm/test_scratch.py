"""Stored tables and what their queries leave on disk."""

import time

from glowcast.llm.scratch import CLEANUP_KEY, stored


def shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_stored_query_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP_KEY, None)
    counts = spark.range(1000).selectExpr("id % 10 as k").groupBy("k").count()
    table = stored(counts, "counts")
    until = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(CLEANUP_KEY, None) == setting
    # The query itself can run again.
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, counts.collect())) == [(k, 100) for k in range(10)]
