"""Unit tests for column expressions. All inputs are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from collections.abc import Callable, Mapping
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from gigledger.functions import csv_line, geo, respelling, schedule, tags, text, values
from gigledger.settings import DEFAULT_NAMING, NamingConfig


@pytest.fixture
def check(spark) -> Callable[[Callable[[Column], Column], Mapping], None]:
    """Return a helper that asserts an expression maps each input string to its expected value."""

    def assert_expression(
        expression: Callable[[Column], Column], expected: Mapping
    ) -> None:
        input_df = spark.createDataFrame(
            pa.table({"text": pa.array(list(expected), pa.string())})
        )
        assert (
            dict(input_df.select("text", expression(F.col("text"))).collect())
            == expected
        )

    return assert_expression


def test_is_event_rejects_placeholder_and_null_names(check):
    cases = {
        None: False,
        " PLACEHOLDER nights ": False,
        "Placeholder night 2": True,
        "": True,
    }
    check(lambda name: text.is_event(name, DEFAULT_NAMING), cases)
    check(
        lambda name: text.is_event(name, NamingConfig(excluded_names=())),
        {None: False, "x": True},
    )


def test_event_name_normalization(check):
    cases = {
        "  fest Deep Night ": "DEEP NIGHT",
        "FEST: Deep Night FEST": "DEEP NIGHT",
        "FEST FEST: Night FEST FEST": "NIGHT",
        "FEST FEST Night": "FEST NIGHT",
        "FEST ": "FEST",
        "Festival of Fog": "FESTIVAL OF FOG",
        "Night FEST @ The Hall @ Two": "NIGHT FEST",
        "*** Later (afterparty)": "LATER (AFTERPARTY",
        "Één nacht à": "N NACHT",
        "Straße_": "STRASSE_",
        "@ The Hall": "",
    }
    check(lambda name: text.event_name(name, DEFAULT_NAMING), cases)


def test_series_tag_is_matched_literally(check):
    naming = NamingConfig(series_tag="n.o+")
    check(
        lambda name: text.event_name(name, naming),
        {"N.O+ Fog": "FOG", "NXOO Fog": "NXOO FOG"},
    )


def test_place_normalization(check):
    cases = {
        " the HALL (rear) and (front) ": "The Hall",
        "'s-GRAVEN lane  12B": "'s-graven Lane  12b",
        "élan (open": "Élan (open",
        "(gone)": "",
        None: None,
    }
    check(text.tidy_place, cases)


def test_date_and_time_are_parsed_independently(check):
    leap_day = dt.date(2020, 2, 29)
    cases = {
        " 2020-02-29T23:59:59 ": (leap_day, "23:59"),
        "2020-02-29": (leap_day, None),
        "2020-02-29T--:--": (leap_day, None),
        "2020-02-29T24:00": (leap_day, None),
        "2020-02-29T10:00T": (leap_day, None),
        "2019-02-29T10:00": (None, "10:00"),
        "2020-2-29T1:00": (None, None),
        "2020-02-29t10:00": (None, None),
        "0000-00-00T00:00": (None, "00:00"),
        None: (None, None),
    }
    check(
        lambda timestamp: F.struct(
            schedule.parse_date(timestamp), schedule.parse_time(timestamp)
        ),
        cases,
    )


def test_elapsed_minutes_handles_dst_transitions(check):
    def minutes_since_midnight(timestamp: Column) -> Column:
        date = schedule.parse_date(timestamp)
        start = schedule.to_local_epoch_minutes(date, F.lit("00:00"))
        end = schedule.to_local_epoch_minutes(date, schedule.parse_time(timestamp))
        return schedule.elapsed_minutes(start, end, "Europe/Brussels")

    cases = {
        "2019-10-27T02:30": 150,
        "2019-10-27T05:00": 360,
        "2019-03-31T02:30": 150,
        "2019-03-31T05:00": 240,
        "2019-03-31": None,
    }
    check(minutes_since_midnight, cases)


def test_price_extraction(check):
    low = Decimal("12.50")
    high = Decimal("15.00")
    free = Decimal(0)
    cases = {
        "Presale: 12,50 plus feeDoor:  15,00": [low, high],
        "Door:\t15,009": [high, high],
        "Presale: soon Presale:012,50": [low, low],
        "Presale: 135,00Door: 15,00": [None, high],
        "Presale: 1250,00Door: 15,00": [high, high],
        "Door: 100,00": [None, None],
        " Free entrance ": [free, free],
        "free entrance": [None, None],
        "Door:\u00a015,00": [None, None],
        None: [None, None],
    }

    def extract_prices(price: Column) -> Column:
        presale = values.extract_amount(price, values.PRESALE_LABEL)
        door = values.extract_amount(price, values.DOOR_LABEL)
        return F.array(
            values.coalesce_price(presale, door), values.coalesce_price(door, presale)
        )

    check(extract_prices, cases)


def test_unparseable_numbers_are_null(check):
    int_cases = {
        "\t+007\n": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "٣": None,
    }
    check(values.whole_number, int_cases)
    float_cases = {
        " -.5e1 ": -5.0,
        "52.": 52.0,
        "52,3": None,
        "NaN": None,
        "1d": None,
        "": None,
    }
    check(values.real_number, float_cases)


def test_sale_status(check):
    cases = {
        None: "on_sale",
        "nearly Sold out": "sold_out",
        "SOLD OUT/cancelled": "cancelled",
    }
    check(values.sale_status, cases)


def test_shape_returns_format_pattern(check):
    check(values.shape, {" Door:  12,50 ": "a: 9,9", "a9\té": "a9\té", "  ": ""})


def test_genre_list(check):
    cases = {
        "Dub, \u00a0fog step !.dub": ["DUB", "FOG STEP ", "DUB"],
        "R&B, é, ! !": ["RB", " "],
        " ,. ": [],
        None: None,
    }
    check(tags.genre_list, cases)


def test_standard_and_strict_lineup_lists(check):
    cases = {
        "Vo (live) VS O’Zar B2B Kay (UK), Vo": [["VO", "OZAR", "KAY", "VO"]] * 2,
        "Vo Enzar": [["VO", "ZAR"], ["VO ENZAR"]],
        "Vo vs. Zar": [["VO", ". ZAR"], ["VO", "ZAR"]],
        "Vo (a (b) c), Zar (open": [["VO  C)", "ZAR (OPEN"]] * 2,
        "Vo (a\nb)": [["VO (A\nB)"], ["VO"]],
        "Vo|-|Zar\u0092s\u00a0en": [["VO|-|ZAR\u0092S\u00a0EN"], ["VO", "ZARS"]],
        " en Vo": [["EN VO"]] * 2,
        " , ": [[], []],
        None: [None, None],
    }
    check(
        lambda lineup: F.array(
            tags.lineup_list(lineup), tags.strict_lineup_list(lineup)
        ),
        cases,
    )


def test_csv_lines_round_trip(check):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a ,"\\é\r', k=rng.randrange(5))) for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        cases[buffer.getvalue()] = True, [field or None for field in fields]

    def parse_line(line: Column) -> Column:
        fields = F.transform(csv_line.split_raw_fields(line), csv_line.field_value)
        return F.struct(csv_line.is_well_quoted(line), fields)

    check(parse_line, cases)


def test_malformed_quoting_is_detected_in_short_and_long_lines(check):
    long_field = '"' + 'a"",' * 100_000
    cases = {
        'a,"b': False,
        'a"b': False,
        '"a"b': False,
        ' "a"': False,
        long_field: False,
    }
    check(
        csv_line.is_well_quoted, {**cases, long_field + '"': True, "a," * 100_000: True}
    )


def test_header_detection(check):
    header = csv_line.HEADER
    cases = {
        "\ufeff" + header.upper(): True,
        header + ",extra": False,
        " " + header: False,
    }
    check(csv_line.is_header, {**cases, None: False})


def test_haversine_distance(spark):
    points = spark.sql("VALUES (0D, 0D, 1D, 0D), (8D, 0D, -8D, 180D)").toDF(
        "a", "b", "c", "d"
    )
    distances = [
        row[0]
        for row in points.select(geo.haversine_distance_m(*points.columns)).collect()
    ]
    assert distances == pytest.approx([111_194.93, 20_015_086.8])


def test_nonstandard_formats_are_normalized(check):
    timestamp_cases = {
        "31-12-2019T24:00": "2020-01-01T00:00",
        "2019-02-30T24:00": "2019-02-30T24:00",
    }
    check(respelling.usual_moment, timestamp_cases)
    check(
        respelling.usual_price,
        {"presale: € 9.50 DOOR:12,-": "Presale: 9,50 Door: 12,00"},
    )
    check(
        respelling.usual_count,
        {"about 130 people": "130", "100 to 200": None, "-1": None},
    )
    check(
        lambda text: respelling.usual_degrees(text, -33.9),
        {"3386": "-33.86", "n/a": None},
    )
