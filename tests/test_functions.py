import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from retail_mart import schemas
from retail_mart.functions import geo, numeric, timestamps
from retail_mart.functions.timestamps import timestamp_ntz_literal
from retail_mart.operators.frames import create_local_df
from retail_mart.schemas import BIGINT, TEXT
from tests.support import parse_ts


def evaluate(spark, *expressions):
    return tuple(spark.range(1).select(*expressions).first())


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_rounds_exact_quotient_half_away_from_zero(spark, places):
    pairs = [(n, d) for n in range(-41, 42) for d in (1, 2, 3, 8, 20, 200)]
    pairs += [(5 * 10**15 - 1, 10**17), (5 * 10**15, 10**17), (1 - 5 * 10**15, 10**18)]
    df = create_local_df(spark, pairs, schemas.columns(n=BIGINT, d=BIGINT))

    for n, d, ratio in df.select(
        "n", "d", numeric.rounded_ratio("n", "d", places)
    ).collect():
        unscaled_value = math.floor(abs(Fraction(n, d)) * 10**places + Fraction(1, 2))
        assert ratio == Decimal(unscaled_value if n > 0 else -unscaled_value).scaleb(
            -places
        ), (n, d)


def test_ratios_are_null_for_zero_denominator(spark):
    one, zero = lit(1), lit(0)
    ratios = numeric.percentage(one, zero), numeric.safe_divide(one, zero)
    assert evaluate(spark, *ratios) == (None, None)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_ts = timestamp_ntz_literal(parse_ts("2017-10-15 00:30:00.000001"))
    previous_day = timestamp_ntz_literal(date(2017, 10, 14))
    assert evaluate(
        spark,
        timestamps.micros_between(previous_day, gap_ts),
        timestamps.seconds_between(previous_day, gap_ts),
        timestamps.truncate_to_hour(gap_ts),
        timestamps.month_of(gap_ts),
        previous_day + timestamps.duration(hours=24, minutes=5),
    ) == (
        88_200_000_001,
        88_200,
        parse_ts("2017-10-15"),
        date(2017, 10, 1),
        parse_ts("2017-10-15 00:05"),
    )


def test_fractional_days_round_trip_preserves_microseconds(spark):
    start = timestamp_ntz_literal(parse_ts("2001-01-01 00:00:00.000003"))
    end = timestamp_ntz_literal(parse_ts("2022-03-04 05:06:07"))
    round_trip_micros = timestamps.days_to_micros(timestamps.days_between(start, end))
    assert (
        len(
            set(
                evaluate(
                    spark, round_trip_micros, timestamps.micros_between(start, end)
                )
            )
        )
        == 1
    )


def test_is_date_in_handles_null_and_ancient_dates(spark):
    ancient_ts = timestamp_ntz_literal(date(201, 1, 1))
    null_date = lit(None).cast("date")
    assert evaluate(
        spark,
        timestamps.is_date_in(ancient_ts, [date(201, 1, 1)]),
        timestamps.is_date_in(null_date, [None]),
        timestamps.is_date_in(null_date, [date(2022, 1, 1)]),
        timestamps.is_date_in(ancient_ts, []),
    ) == (True, True, False, False)


def test_zip_prefixes_are_padded_without_truncation(spark):
    padded = (geo.pad_zip_prefix(lit(prefix)) for prefix in ("1037", "", "1234567"))
    assert evaluate(spark, *padded) == ("01037", "00000", "1234567")


def test_great_circle_distance(spark):
    def distance_km(*coords):
        return geo.great_circle_km(*(lit(coord).cast("double") for coord in coords))

    same_point_km, equator_to_pole_km, null_input_km = evaluate(
        spark,
        distance_km(-23.5, -46.6, -23.5, -46.6),
        distance_km(0, 0, 90, 0),
        distance_km(None, 0, 0, 0),
    )
    assert (same_point_km, null_input_km) == (0.0, None)
    assert equator_to_pole_km == pytest.approx(math.pi * geo.EARTH_RADIUS_KM / 2)
