"""SparkSession factory with default settings for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# None of these affect results, so the library also works with an externally created session.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tagloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the defaults."""
    overrides = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    if master:
        overrides.setMaster(master)
    # SparkConf only picks up spark-submit options once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=overrides)
    conf = SparkConf().setAll(overrides.getAll())
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
