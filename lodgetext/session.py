"""A SparkSession configured for this library's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution (runtime coalescing of small
# shuffles, broadcast of sides that turn out small, splitting of skewed join partitions),
# Arrow for the few Python stages and an off-heap state store for the streams.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication state is keyed by message id and grows with the feed;
    # RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "lodgetext",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _workers_import_library(spark: SparkSession) -> bool:
    """True if a Python worker can already import this package (installed or shipped)."""

    def probe(_):
        import importlib.util

        return importlib.util.find_spec("lodgetext") is not None

    return all(spark.sparkContext.parallelize([0], 1).map(probe).collect())


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Called before any stage that runs Python code on executors.  Nothing happens when the
    workers can already import the package (installed on the cluster or shipped with the
    application); otherwise it is zipped once per SparkContext on the driver and handed to
    ``addPyFile``, which distributes it to every executor.
    """
    import os
    import tempfile
    import zipfile

    import lodgetext

    sc = spark.sparkContext
    if getattr(sc, "_lodgetext_shipped", False):
        return
    if _workers_import_library(spark):
        sc._lodgetext_shipped = True
        return
    root = os.path.dirname(os.path.abspath(lodgetext.__file__))
    staging = tempfile.mkdtemp(prefix="lodgetext-pyfiles-")
    archive = os.path.join(staging, "lodgetext.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    sc._lodgetext_shipped = True
