"""Tests for message decoding and station file parsing. Payloads are synthetic, some malformed."""

from datetime import date

from rainledger.functions.text import parse_double
from rainledger.operators.observations import (
    OBSERVATION_COLUMNS,
    get_clean_readings,
    decode_observations,
    with_year,
)
from rainledger.sources.messages import BrokerSource, decode_kafka_records
from rainledger.sources.stations import StationLayout, read_stations, with_coordinates
from rainledger.streaming.batches import run_stream
from rainledger.streaming.replay import replay_table
from rainledger.tables import MESSAGES
from tests import odd_tables
from tests.compare import assert_rows_equal, get_physical_plan, to_sorted_tuples
from tests.odd_tables import RECEIVED_AT, create_dataframe, messages, payload


def decode_payloads(spark, payloads):
    decoded_df = decode_observations(
        create_dataframe(spark, MESSAGES, messages(payloads))
    ).sort("msg_offset")
    return [tuple(row) for row in decoded_df.select(*OBSERVATION_COLUMNS).collect()]


def test_decodes_all_eight_fields(spark):
    text = payload(
        "TZ1", 19991231, -3, "TMIN", ObsTime="0700", S_Flag="s", Q_Flag="", M_Flag="m"
    )
    assert decode_payloads(spark, [text]) == [
        ("TZ1", 19991231, "TMIN", -3, "m", "", "s", "0700")
    ]


def test_invalid_number_nulls_only_that_field(spark):
    invalid_values = ["7", 7.5, 7.0, 2**31, -(2**31) - 1, True, [1], {"a": 1}, ""]
    rows = decode_payloads(
        spark, [payload(value=value, S_Flag="s") for value in invalid_values]
    )
    assert set(rows) == {("CA000000001", 20200101, "PRCP", None, None, None, "s", None)}


def test_truncated_or_non_object_payload_decodes_to_nulls(spark):
    full_payload = payload(date="quoted", extra={"a": [1, "b"]})
    payloads = [
        None,
        "null",
        "5",
        f"[{full_payload}]",
        *(full_payload[:end] for end in range(len(full_payload))),
    ]
    assert decode_payloads(spark, payloads) == [(None,) * 8] * len(payloads)


def test_year_extraction_matches_python_datetime(spark):
    def get_expected_year(date_int):
        try:
            parsed_date = date(date_int // 10000, date_int // 100 % 100, date_int % 100)
        except ValueError:
            return None
        return parsed_date.year if parsed_date.year >= 1000 else None

    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000, -2024)
    date_ints = [
        y * 10000 + m * 100 + d for y in years for m in range(14) for d in range(33)
    ]
    result_df = with_year(
        create_dataframe(spark, "obs_date int", [(n,) for n in [*date_ints, None]])
    )
    assert_rows_equal(
        result_df, [(None, None), *((n, get_expected_year(n)) for n in date_ints)]
    )


def test_keeps_only_unflagged_precipitation_regardless_of_json_escaping(spark):
    escaped = payload("tz9", value=2).replace("PRCP", "PR" + "\\" + "u0043P")
    excluded = [
        payload(Q_Flag=""),
        payload(variable="prcp"),
        payload(variable="PRCP "),
        payload(variable="SNOW", note="PRCP"),
    ]
    messages_df = create_dataframe(
        spark, MESSAGES, messages([payload(None, 20210230, None), escaped, *excluded])
    )
    readings_df = get_clean_readings(messages_df).select(
        "country", "obs_year", "obs_value"
    )
    assert_rows_equal(readings_df, [(None, None, None), ("tz", 2020, 2)])


def test_batch_plan_parses_payload_once_and_prunes_columns(odd):
    plan = get_physical_plan(
        get_clean_readings(odd.read(MESSAGES)).select(
            "country", "obs_year", "obs_value"
        )
    )
    assert plan.count("from_json") == 1
    assert "ObsTime" not in plan
    assert "ReadSchema: struct<payload:string>" in plan


def test_streaming_plan_parses_payload_once(spark, odd, tmp_path):
    stream_df = replay_table(spark, odd.path(MESSAGES), MESSAGES, batches=1).stream(
        spark, MESSAGES
    )
    queries = []
    run_stream(
        get_clean_readings(stream_df).writeStream.format("noop"),
        str(tmp_path),
        on_start=queries.append,
    )
    assert get_physical_plan(queries[0]).count("from_json") == 1


def test_decodes_kafka_records_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    text = payload(note="雨")
    records_df = create_dataframe(
        spark, schema, [(b"k", text.encode(), "CA", 3, 7, RECEIVED_AT)]
    )
    assert decode_kafka_records(records_df).dtypes == list(MESSAGES.types.items())
    assert_rows_equal(
        decode_kafka_records(records_df), [("CA", 3, 7, RECEIVED_AT, "k", text)]
    )


def test_kafka_source_defaults_to_earliest_offsets_and_million_messages_per_second():
    source = BrokerSource(
        "broker.invalid:9092", options={"kafka.security.protocol": "SSL"}
    )
    assert source.interval == "1 second"
    assert source.reader_options(["CA", "TZ"]) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "CA,TZ",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000000",
    }


def test_station_text_file_matches_table(spark, odd, tmp_path):
    path = tmp_path / "stations.txt"
    path.write_text(
        "".join(f"{line}\r\n" for line in odd_tables.STATION_LINES), encoding="utf-8"
    )
    assert_rows_equal(read_stations(spark, str(path)), to_sorted_tuples(odd.stations()))


def test_parses_station_fields_using_fixed_width_layout(spark, tmp_path):
    path = tmp_path / "stations.txt"
    path.write_text(
        f"{odd_tables.STATION_LINES[0]}\nXB000000001  12.5\n", encoding="utf-8"
    )
    assert_rows_equal(
        with_coordinates(read_stations(spark, str(path))),
        [
            ("CA000000001", " 49.2500", "-123.456", " 199.9", 49.25, -123.456, 199.9),
            ("XB000000001", " 12.5", "", "", 12.5, None, None),
        ],
    )
    wide_layout_df = read_stations(spark, str(path), StationLayout(longitude=(22, 9)))
    assert_rows_equal(wide_layout_df.select("longitude"), [("-123.4567",), ("",)])


def test_parse_double_accepts_only_finite_decimals(spark):
    valid_cases = {" -999.9 ": -999.9, "+1.": 1.0, ".5": 0.5, "1e3": 1000.0}
    invalid_cases = [
        "",
        " ",
        ".",
        "-",
        "n/a",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1 2",
        "1\n",
        "9e999",
        None,
    ]
    texts_df = create_dataframe(
        spark, "text string", [(text,) for text in [*valid_cases, *invalid_cases]]
    )
    expected = [*valid_cases.items(), *((text, None) for text in invalid_cases)]
    assert_rows_equal(texts_df.select("text", parse_double("text")), expected)
