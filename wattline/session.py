"""A local SparkSession configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, checkpoint_dir: str | None = None,
                  app: str = "wattline") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` is used for ``spark.checkpoint.dir`` only when the session does not
    already name one.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(cores))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g"))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
