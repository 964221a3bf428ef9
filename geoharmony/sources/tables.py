"""Named input tables stored as one Parquet file (or folder) per table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geoharmony.session import checkpoint_dir

# The raw inputs of the school map, by table name.
INPUT_TABLES: tuple[str, ...] = (
    "postcodes",
    "eng_deprivation",
    "eng_schools",
    "eng_pupils",
    "eng_ks5",
    "scot_deprivation",
    "scot_contact",
    "wales_lookup",
    "wales_schools",
    "wales_scores",
    "boundaries",
    "feedback",
)


class PartlyReplaced(str):
    """A data folder of which some tables are read from elsewhere; ``replaced`` has their paths by name."""

    replaced: dict[str, str]

    def __new__(cls, data_dir: str, replaced: dict[str, str]):
        folder = super().__new__(cls, data_dir)
        folder.replaced = replaced
        return folder


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    if isinstance(data_dir, PartlyReplaced) and name in data_dir.replaced:
        return data_dir.replaced[name]
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Schemas of input tables already read in this process, by path. A query
# reads the same inputs many times (checks, lookups, reports); giving the
# reader the known schema skips the footer-reading job Spark otherwise runs
# for every read. A replaced table has another version and is read anew.
_SCHEMAS: dict[tuple[str, str], StructType] = {}


def path_version(spark: SparkSession, path: str) -> str:
    """Modification time and length of a file or folder, which change when it is replaced."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def forget_schemas() -> None:
    """Drop the remembered input schemas, so the next reads infer them again."""
    _SCHEMAS.clear()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one input table; Spark prunes columns and pushes filters into the scan."""
    path = table_path(data_dir, name)
    key = (path, path_version(spark, path))
    known = _SCHEMAS.get(key)
    if known is not None:
        return spark.read.schema(known).parquet(path)
    df = spark.read.parquet(path)
    _SCHEMAS[key] = df.schema
    return df


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def stored_table(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the checkpoint folder and read it back."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid4()}"
    (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
