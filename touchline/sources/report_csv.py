"""Write and read downloadable CSV exports of the standings."""

from pyspark.sql import DataFrame, SparkSession

# Report columns mapped to their user-facing headers, in display order.
DISPLAY_HEADERS = {
    "pos": "POS.",
    "league_name": "L.",
    "team_name": "TEAM NAME",
    "manager": "MANAGER",
    "gw_points": "GW",
    "pts": "PTS",
    "dif": "DIF",
    "minutes": "MP",
    "goals_scored": "GS",
    "assists": "A",
    "clean_sheets": "CS",
    "best_gw": "BEST GW",
    "worst_gw": "WORST GW",
    "avg_gw": "AVG GW",
}

# Override Spark's defaults, which escape quotes with a backslash and trim whitespace from values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(sorted_standings_df: DataFrame, folder: str) -> None:
    """Write one CSV file per partition to a new folder. File name order preserves row order."""
    report_df = sorted_standings_df.select(*DISPLAY_HEADERS).toDF(
        *DISPLAY_HEADERS.values()
    )
    report_df.write.csv(folder, **_CSV_OPTIONS)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export with all columns as strings. Null and empty values both become ''."""
    schema = ", ".join(f"{column} string" for column in DISPLAY_HEADERS)
    return spark.read.csv(folder, schema, multiLine=True, **_CSV_OPTIONS).na.fill("")
