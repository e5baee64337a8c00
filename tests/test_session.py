"""The shared work folder comes from the session's checkpoint setting."""

from brokerstat.session import checkpoint_root, work_dir
from brokerstat.sources.tables import samples


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/brokerstat/job/")


def test_reading_samples_limits_what_a_task_reads(spark, sf0001):
    """Tasks sort the samples they read, so the size of their input decides their memory."""
    files, shuffles = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session = spark.newSession()
    session.conf.unset(files)
    session.conf.set(shuffles, "48m")
    samples(session, sf0001)
    assert (session.conf.get(files), session.conf.get(shuffles)) == ("32m", "48m")
