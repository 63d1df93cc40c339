from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import season_timestamp, create_bigint_df, collect_sorted
from touchline.functions.gameweeks import gameweek_series
from touchline.functions.numbers import parse_performance_index, rounded_ratio
from touchline.functions.text import (
    parse_rfc3339,
    manager_label,
    typed_id,
    id_validation_error,
)


def evaluate(spark, texts, expression):
    df = spark.createDataFrame(pa.table({"text": list(texts)}))
    return dict(collect_sorted(df.select("text", expression.alias("value"))))


def test_typed_id_parses_strictly(spark):
    valid_ids = {"7": 7, "+7": 7, "007": 7, "-7": -7} | {
        str(n): n for n in (2**63 - 1, -(2**63))
    }
    errors = {
        None: "empty",
        "": "empty",
        str(2**63): "out_of_range",
        **dict.fromkeys(
            [" 7", "7\n", "7.0", "1e3", "７", "+", "--7", "7L"], "not_a_number"
        ),
    }
    texts = [*valid_ids, *errors]
    assert evaluate(spark, texts, typed_id(F.col("text"))) == valid_ids | dict.fromkeys(
        errors
    )
    assert (
        evaluate(spark, texts, id_validation_error(F.col("text")))
        == dict.fromkeys(valid_ids) | errors
    )


def test_parse_rfc3339_requires_full_timestamp_and_offset(spark):
    expected = {
        "2025-08-01T00:00:01Z": season_timestamp(1),
        "2025-08-01t00:00:01z": season_timestamp(1),
        "2025-08-01T05:30:00.250000999+05:30": season_timestamp(0.25),
        "2025-07-31T16:00:00-08:00": season_timestamp(0),
        "2025-07-31T00:01:00-23:59": season_timestamp(0),
        "2025-07-31T23:30:00-00:30": season_timestamp(0),
        "2025-08-01T19:00:02+19:00": season_timestamp(2),
        "2025-07-31T23:59:60.5Z": season_timestamp(0.5),
        **dict.fromkeys(["2025-08-01T00:00:00+24:00", "2025-08-01T00:00:00+01:60"]),
        **dict.fromkeys(["2025-08-01T24:00:00Z", "2025-08-01T00:00:61Z"]),
        **dict.fromkeys(["2025-08-01", "2025-08-01T00:00:00", "2025-02-30T00:00:00Z"]),
        **dict.fromkeys(["17", "", None]),
    }
    assert evaluate(spark, expected, parse_rfc3339(F.col("text"))) == expected


def test_malformed_performance_index_defaults_to_zero(spark):
    expected = {"12.4": Decimal("12.4"), "-3": -3}
    expected |= dict.fromkeys(["", None, "1.25", "1\n", "+1"], 0)
    assert evaluate(spark, expected, parse_performance_index("text")) == expected


def test_manager_label_uses_first_code_point_of_last_name(spark):
    expected = {"𠮷da": "𠮷DA 𠮷", "éa": "ÉA É", "": " ", None: None}
    assert evaluate(spark, expected, manager_label("text", "text")) == expected


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    expected = {
        (6, 11): "0.545",
        (1, 16): "0.063",
        (-1, 16): "-0.063",
        (100, 2): "50.000",
    }
    df = create_bigint_df(spark, "a b", expected).withColumn(
        "r", rounded_ratio(F.col("a"), F.col("b"))
    )
    assert {(a, b): str(ratio) for a, b, ratio in collect_sorted(df)} == expected


def test_gameweek_series_is_empty_before_the_season(spark):
    series = spark.range(1).select(
        *(gameweek_series(n).alias(str(n)) for n in (-1, 0, 3))
    )
    assert collect_sorted(series) == [([], [], [1, 2, 3])]
