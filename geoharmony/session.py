"""Session helpers: reliable checkpoint folder and local sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the context if one is set, else from ``spark.checkpoint.dir``,
    which is then installed on the context. Raises when neither is set,
    because a machine-local fallback would not survive the loss of an
    executor on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint: str | None = None, app: str = "geoharmony") -> SparkSession:
    """A local session for tests and single-machine runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint:
        builder = builder.config(CHECKPOINT_CONF, checkpoint)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and cut its lineage.

    Used before a table is read several times. Without a configured
    checkpoint folder the lazy plan is returned and Spark recomputes it.
    """
    try:
        checkpoint_dir(df.sparkSession)
    except RuntimeError:
        return df
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out by ``columns`` to as many tasks as the session shuffles to, however small they are.

    Used before rows that take long to decode, which adaptive execution would
    otherwise put into few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def ship_with_tasks(*modules) -> None:
    """Send the code of ``modules`` with every Python task instead of importing it there.

    Executors then need only pyspark, pyarrow and numpy, not this package;
    used by the file scans whose decoders run in Python workers.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
