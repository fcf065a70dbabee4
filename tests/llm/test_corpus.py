import time

from rill.llm.corpus import SHUFFLE_CLEANUP, stored


def test_storing_a_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        blocks = disk.getAllBlocks()
        return {name for i in range(blocks.size()) if (name := blocks.apply(i).toString()).startswith("shuffle_")}

    before, setting = shuffled(), spark.conf.get(SHUFFLE_CLEANUP)
    numbers = stored(spark.range(1000).repartition(4, "id"), "numbers")
    end = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < end:  # Spark removes them in the background
        time.sleep(0.2)
    assert not shuffled() - before
    assert numbers.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
