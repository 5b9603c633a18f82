"""Reading corpus tables and keeping intermediate ones where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.session import new_work_path
from quillspark.sources.tables import table_path


#: A text's name in intermediate tables: its id (nulls as the smallest number) and a checksum, since ids may repeat.
KEY = ["doc", "check"]
NO_ID = -(2**63)
#: Entries up to which a table is sent to every executor: at most about 200 MB there.
ENTRIES_TO_SEND = 3_000_000


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the columns of ``KEY`` in front."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                       F.xxhash64(text_col).alias("check"), *docs.columns)


def beside(docs: DataFrame, found: DataFrame, entries: int, how: str) -> DataFrame:
    """Join texts with what was found in them: ``found`` goes to every executor if it has few entries, else both are shuffled."""
    return docs.join(F.broadcast(found) if entries <= ENTRIES_TO_SEND else found, KEY, how)


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """Table ``name`` under ``root`` as written."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared work folder and read it from there.

    Later stages then start from files that outlive any executor, and a value
    that depends on partitioning (a row's place in its partition) is fixed.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
