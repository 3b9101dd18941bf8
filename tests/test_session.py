"""Where jobs keep what they stage, in a fresh Python process with no settings of its own."""

import os
import subprocess
import sys

PROGRAM = """
from pyspark.sql import SparkSession
from batchwise.session import checkpointed, fresh_path, work_root
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = work_root(spark)
assert work_root(spark) == root and fresh_path(spark, "x").startswith(root)
spark.range(3).write.parquet(fresh_path(spark, "x"))
assert checkpointed(spark.range(3)).count() == 3
"""


def test_a_plain_local_session_gets_a_folder_of_its_own(tmp_path):
    settings = {**os.environ, "SPARK_CONF_DIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", PROGRAM], env=settings, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
