"""SparkSession creation and temporary config overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Results do not depend on these settings, so the library also works in a session built elsewhere.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "repotally",
    master: str | None = None,
    *,
    settings: Mapping[str, str] | None = None,
    lasting_catalog: bool = False,
    metastore_uri: str | None = None,
) -> SparkSession:
    """Get or create a session, with ``settings`` overriding :data:`SESSION_DEFAULTS`.

    With ``lasting_catalog``, tables persist across sessions in the Hive metastore at
    ``metastore_uri``, or in Spark's configured metastore if no URI is given.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if lasting_catalog:
        builder = builder.enableHiveSupport()
        if metastore_uri:
            builder = builder.config("hive.metastore.uris", metastore_uri)
    else:
        builder = builder.config("spark.sql.catalogImplementation", "in-memory")
    return builder.getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config and no cached table metadata."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def session_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a config value. Streaming queries started in the block retain it."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
