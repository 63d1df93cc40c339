"""Read downloaded statistics stored as one JSON file per fetch, named by gameweek and `seq`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.resources import LIVE
from touchline.sources.responses import decode

FILE_NAME_TEMPLATE = "gameweek_{gameweek}_seq_{seq}.json"

_NAME_PATTERN = r"\Agameweek_(-?[0-9]+)_seq_(-?[0-9]+)\.json\z"


def read_stats_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each file as a live response, returning one row per file with `reason` set if invalid.

    Spark skips empty files and files whose names begin with `.` or `_`.
    """
    file_name = F.col("_metadata.file_name")
    files_df = spark.read.text(folder, wholetext=True).select(
        file_name,
        F.regexp_extract(file_name, _NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("gameweek"),
        F.regexp_extract(file_name, _NAME_PATTERN, 2).try_cast("bigint").alias("seq"),
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
    )
    file_name_error = F.when(F.isnull("gameweek") | F.isnull("seq"), "bad_file_name")
    decoded_df = decode(files_df, LIVE).withColumn(
        "reason", F.coalesce(file_name_error, "reason")
    )
    elements = F.when(F.isnull("reason"), F.col("elements")).alias("elements")
    return decoded_df.select("file_name", "seq", "gameweek", "reason", elements)
