"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
HALF_HOUR = timedelta(minutes=30)
TIMESTAMP_TYPE = pa.timestamp("us")

METERS = [
    ("hot", "consumption", 1, "a", 9.0),
    ("flat", "consumption", 2, None, None),
    ("sunny", "solar_production", 1, "B", 3.0),
    ("nowhere", "consumption", None, "outside", 1.0),
    ("windy", "wind/farm", 3, "C", 2.0),
    ("silent", "consumption", 9, "", 1.0),
    ("newcomer", "consumption", 2, "C", 1.0),
]
# Rows are skewed towards the "hot" key, and "stray" has no matching row in METERS.
WEIGHTED_METER_IDS = ["hot"] * 4 + [
    "flat",
    "flat",
    "sunny",
    "nowhere",
    "windy",
    "stray",
]

INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30 10:00",
    "2024-05-01 24:00",
    "2024-05-01 10:00:60",
    "2024-5-1 10:00",
    "2024-05-01T10:00+02:00",
    "01/05/2024T10:00",
    "2024-05-01 10:00:00.5",
    "2024-05-01",
    "\t2024-05-01 10:00",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 7 ",
    "+.5",
    "1e3",
    "5.",
    "-0",
    "-12",
    "2e4",
    "12,5",
    "7d",
    "NaN",
    "inf",
    "1e999",
    "0x1F",
    "٣",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    factory = EdgeCaseTableFactory(random.Random(seed))
    for name, build_table in vars(EdgeCaseTableFactory).items():
        if not name.startswith("_"):
            pq.write_table(build_table(factory), output_dir / f"{name}.parquet")


def _make_arrow_table(rows: list[tuple], **column_types: pa.DataType | str) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types.items()),
    )


class EdgeCaseTableFactory:
    """Generate edge-case test data. Each public method builds the table of the same name."""

    def __init__(self, rng: random.Random):
        self._chance = rng
        self._pick = rng.choice

    def _mostly(self, default, *alternatives, share: float = 0.1):
        return self._pick(alternatives) if self._chance.random() < share else default

    def _number(self, low: float, high: float, share: float = 0.04) -> float | None:
        return self._mostly(
            round(self._chance.uniform(low, high), 1), None, NAN, INF, -INF, share=share
        )

    def _moment(self, start: datetime, n_slots: int) -> datetime:
        return (
            start
            + self._chance.randrange(n_slots) * HALF_HOUR
            + timedelta(seconds=self._mostly(0, 7, 600, 1799))
        )

    def _time_text(self, timestamp: datetime, share: float = 0.1) -> str | None:
        fmt = self._pick(
            [
                "%Y-%m-%d %H:%M",
                " %Y-%m-%dT%H:%M:%S ",
                " %d/%m/%Y %H:%M:%S  ",
                "%Y-%m-%d %H:%M:%S",
            ]
        )
        return self._mostly(timestamp.strftime(fmt), *INVALID_TIMESTAMPS, share=share)

    def _number_text(self) -> str | None:
        return self._mostly(
            str(self._chance.randrange(900)), *EDGE_CASE_NUMBERS, share=0.25
        )

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._chance.choices(rows, k=len(rows) // 5) + rows[:1] * 30
        return self._chance.sample(rows, len(rows))

    def meters(self) -> pa.Table:
        string_fields = {"entity_id": "string", "energy_domain": "string"}
        return _make_arrow_table(
            METERS,
            **string_fields,
            location_id="int64",
            school_zone="string",
            rated_kw="double",
        )

    def meter_readings(self) -> pa.Table:
        starts = [
            datetime(2024, 5, 5),
            datetime(2024, 5, 5),
            datetime(2024, 3, 30, 12),
            datetime(1969, 12, 31),
        ]
        rows = [
            (
                reading_id,
                self._mostly(self._pick(WEIGHTED_METER_IDS), None),
                self._time_text(self._moment(self._pick(starts), 80)),
            )
            for reading_id in range(900)
        ]
        rows = [(*row, self._number_text(), datetime(2024, 5, 7)) for row in rows]
        rows.append((1000, "once", "2024-05-06 10:00", "1", datetime(2024, 5, 7)))
        string_fields = dict.fromkeys(["entity_id", "horodate", "valeur"], "string")
        return _make_arrow_table(
            self._with_copies(rows),
            reading_id="int64",
            **string_fields,
            received_at=TIMESTAMP_TYPE,
        )

    def drop_files(self) -> pa.Table:
        headers = ["Horodate;Valeur"] * 5 + [
            "Valeur;Pas; Pas;Horodate;Valeur",
            "Unnamed: 0; a   b ;Horodate;;Valeur; ",
            "horodate;Valeur",
            "Horodate,Valeur",
        ]
        rows = []
        for file_id in range(70):
            header, lines = self._pick(headers), []
            for _ in range(self._pick([0, 3, 25, 25])):
                overrides = {
                    "Horodate": self._time_text(
                        self._moment(datetime(2024, 5, 5, 20), 24)
                    ),
                    "Pas": "",
                }
                fields = [
                    overrides.get(column, self._number_text()) or ""
                    for column in header.split(";")
                ]
                lines.append(
                    self._mostly(
                        ";".join(self._mostly(fields, fields[:1], [*fields, "more"])),
                        "",
                        " ",
                        ";",
                    )
                )
            text = self._pick(["", "", "\ufeff", "\ufeff\r\n\n"]) + self._pick(
                ["\n", "\r\n"]
            ).join([header, *lines, ""])
            file_name = f"file {file_id}" + self._mostly(
                ".csv", ".CSV", ".txt", ".csv.tmp"
            )
            arrived_at = datetime(2024, 5, 6) + file_id * HALF_HOUR
            meter_id = self._pick([*WEIGHTED_METER_IDS, "newcomer", "newcomer"])
            rows.append(
                (
                    file_id,
                    meter_id,
                    file_name,
                    arrived_at,
                    self._mostly(text, None, "", "\n", text[:-4], share=0.2),
                )
            )
        return _make_arrow_table(
            rows,
            file_id="int64",
            entity_id="string",
            file_name="string",
            arrived_at=TIMESTAMP_TYPE,
            file_text="string",
        )

    def weather_hours(self) -> pa.Table:
        rows = [(4, datetime(2024, 5, 1), 60.0, 101.0, None, None, None)]
        for location_id, step_hours, invalid_rate in (
            (1, 1, 0.02),
            (2, 3, 0.2),
            (3, 24, 0.0),
        ):
            times = [
                datetime(2024, 4, 29) + timedelta(hours=hour)
                for hour in range(0, 192, step_hours)
            ]
            for timestamp in [
                *times,
                *self._chance.choices(times, k=20),
                datetime(2024, 5, 5, 10, 30),
            ]:
                bounds = ((-8, 12), (0, 100), (-1, 1), (0, 800), (0, 100))
                rows.append(
                    (
                        location_id,
                        timestamp,
                        *(self._number(*pair, invalid_rate) for pair in bounds),
                    )
                )
        numeric_columns = [
            "temperature_2m_mean",
            "relative_humidity_mean",
            "precipitation_sum",
            "solar_radiation",
            "cloud_cover",
        ]
        rows_with_ids = [(weather_id, *row) for weather_id, row in enumerate(rows)]
        return _make_arrow_table(
            rows_with_ids,
            weather_id="int64",
            location_id="int64",
            horodate=TIMESTAMP_TYPE,
            **dict.fromkeys(numeric_columns, "double"),
        )

    def weather_payloads(self) -> pa.Table:
        def make_time_series(times: list, *names: str) -> dict:
            values = {
                name: [
                    self._mostly(self._number(0, 40, 0), None, " 1e1 ", 3)
                    for _ in times
                ]
                for name in names
            }
            return {"time": times, **values}

        rows = []
        for payload_id in range(60):
            times = [
                self._time_text(self._moment(datetime(2024, 5, 7), 200), 0)
                for _ in range(60)
            ]
            hourly = make_time_series(
                times, "temperature_2m", "relative_humidity_2m", "precipitation"
            )
            daily = make_time_series(
                ["2024-04-01", "2024-04-02"],
                "temperature_2m_mean",
                "relative_humidity_2m_mean",
                "precipitation_sum",
            )
            valid_body = json.dumps(
                {"other": [1, {"hourly": 2}], "hourly": hourly, "daily": 4}
            )
            invalid_hourly = [
                {**hourly, "precipitation": invalid_value}
                for invalid_value in (
                    None,
                    3,
                    [1],
                    {"a": 1},
                    ["wet"] * 60,
                    [True] * 60,
                    [[1]] * 60,
                )
            ]
            bodies = [
                *(
                    json.dumps({"hourly": variant, "daily": daily})
                    for variant in (
                        *invalid_hourly,
                        5,
                        [],
                        {**hourly, "time": [None] * 60},
                    )
                ),
                *(
                    json.dumps({"daily": variant})
                    for variant in (
                        daily,
                        {**daily, "time": ["2024-02-30", "2024-04-02"]},
                    )
                ),
                *(
                    None,
                    "",
                    "[]",
                    valid_body[:-1],
                    valid_body + " more",
                    f"[{valid_body}]",
                    valid_body.replace('"', "'"),
                ),
                '{"hourly": 1, ' + valid_body[1:],
                json.dumps({"hourly": dict.fromkeys(hourly, [])}),
            ]
            body = bodies[payload_id % len(bodies)] if payload_id % 3 else valid_body
            rows.append(
                (
                    payload_id,
                    self._pick([1, 2, 3]),
                    self._mostly("forecast", "archive", share=0.3),
                    body,
                )
            )
        past_hourly = {
            "time": [
                f"2024-05-{5 + hour // 24 % 2:02d}T{hour % 24:02d}:00"
                for hour in range(60)
            ]
        }
        past_hourly |= {
            name: [hour if hour % 13 else None for hour in range(60)]
            for name in hourly
            if name != "time"
        }
        rows += [
            (-i, 1 + i % 2, "forecast", json.dumps({"hourly": past_hourly}))
            for i in (1, 2, 3)
        ]
        timestamped_rows = [
            (*row, datetime(2024, 5, 5, 9) + timedelta(hours=7 * row[0] + 7))
            for row in rows
        ]
        string_fields = {"payload_kind": "string", "body_json": "string"}
        return _make_arrow_table(
            timestamped_rows,
            payload_id="int64",
            location_id="int64",
            **string_fields,
            fetched_at=TIMESTAMP_TYPE,
        )

    def school_days(self) -> pa.Table:
        days = [
            date(2024, 3, 25) + timedelta(offset)
            for offset in range(48)
            if self._chance.random() < 0.85
        ]
        flags = [True, True, False, None]
        rows = [
            (
                day,
                self._pick(flags),
                self._pick(flags),
                True,
                self._pick([None, "", "Spring", " "]),
            )
            for day in days
        ]
        zone_fields = {f"vacances_zone_{zone}": "bool" for zone in "abc"}
        return _make_arrow_table(
            rows, cal_date="date32", **zone_fields, nom_vacances="string"
        )

    def holiday_payloads(self) -> pa.Table:
        raw_dates = [
            "1er mai",
            " 6  MAI ",
            "Ascension",
            "ascension",
            "29 février",
            "31 avril",
            "15 aout",
            "2024-05-08",
            "2024-13-01",
            "Lundi de Pâques",
            "Pentecôte",
            "Noël",
            "",
            None,
            7,
            ["1er mai"],
            "1ermai",
        ]
        body = json.dumps(
            {f"fête {i}": raw_date for i, raw_date in enumerate(raw_dates)}
        )
        duplicate_key_body = (
            '{"day": "1er mai", "day": "Toussaint", "other": "Toussaint"}'
        )
        bodies = [
            None,
            "[]",
            body[:-1],
            body + "x",
            "{}",
            duplicate_key_body,
            body,
            body,
        ]
        return _make_arrow_table(
            list(enumerate(bodies, 2017)), cal_year="int64", body_json="string"
        )

    def prediction_store(self) -> pa.Table:
        starts = [
            datetime(2024, 4, 21),
            datetime(2024, 4, 29, 12),
            datetime(2024, 5, 5, 12),
        ]
        keys = {
            (
                self._pick(WEIGHTED_METER_IDS),
                self._moment(self._pick(starts), 100),
            ): None
            for _ in range(2500)
        }
        keys["hot", datetime(2024, 5, 6, 23, 59, 59, 999999)] = keys[
            "hot", datetime(2024, 3, 31, 2, 30)
        ] = None
        rows = []
        for i, (meter_id, timestamp) in enumerate(keys):
            forecast, actual = (
                (0.1, 0.1)
                if meter_id == "flat"
                else (self._number(-300, 6000), self._number(0, 900))
            )
            forecast = (
                forecast
                if meter_id == "flat"
                else self._mostly(forecast, 0.0, 10000.0, 1e7, share=0.03)
            )
            version_and_run = self._pick(["1", "2", None, "unknown"]), self._pick(
                ["a", "b", None]
            )
            rows.append(
                (
                    i * 2,
                    timestamp,
                    forecast,
                    version_and_run[0],
                    meter_id,
                    version_and_run[1],
                    None,
                    self._mostly(actual, None),
                )
            )
        leading_fields = {
            "prediction_id": "int64",
            "target_timestamp": TIMESTAMP_TYPE,
            "prediction": "double",
        }
        string_fields = dict.fromkeys(
            ["model_version", "entity_id", "run_id"], "string"
        )
        self._stored = self._chance.sample(rows, 40)
        return _make_arrow_table(
            rows,
            **leading_fields,
            **string_fields,
            created_at=TIMESTAMP_TYPE,
            actual_value="double",
        )

    def store_writes(self) -> pa.Table:
        rows = []
        for write_id in range(260):
            target_row = self._pick(self._stored)
            write_kind = self._mostly(
                self._pick(["prediction", "actual", "actual_by_id"]),
                "delete",
                "delete",
                "other",
                share=0.2,
            )
            timestamp = self._mostly(
                target_row[1], None, datetime(2030, 1, 1, 0, 0, 1), share=0.15
            )
            merge_keys = (
                self._mostly(target_row[0], None, 99999),
                self._mostly(target_row[4], None),
                timestamp,
            )
            value = self._number(0, 500, 0.3)
            rows.append(
                (
                    write_id,
                    write_kind,
                    *merge_keys,
                    value,
                    self._pick(["7", None]),
                    self._pick(["z", None]),
                )
            )
        leading_fields = {
            "write_id": "int64",
            "write_kind": "string",
            "prediction_id": "int64",
            "entity_id": "string",
        }
        trailing_fields = {
            "target_timestamp": TIMESTAMP_TYPE,
            "new_value": "double",
            "model_version": "string",
            "run_id": "string",
        }
        return _make_arrow_table(
            self._with_copies(rows), **leading_fields, **trailing_fields
        )

    def train_history(self) -> pa.Table:
        rows = [
            ("timeless", None, 1.0, 1.0, 1.0, 0.0, None, None, 0, "Monday", 0),
            (
                "nowhere",
                datetime(2024, 5, 6, 23, 30),
                1.0,
                1.0,
                1.0,
                0.0,
                None,
                None,
                0,
                "unseen",
                0,
            ),
        ]
        for _ in range(1600):
            meter_id = self._pick(WEIGHTED_METER_IDS)
            value = (
                0.1
                if meter_id == "flat"
                else self._mostly(self._number(0, 900), 0.0, -0.0)
            )
            weather = (
                self._number(0, 1),
                self._number(20, 100),
                self._mostly(0.0, 0.3, NAN, share=0.05),
            )
            solar_features = (
                (self._number(0, 800), self._number(0, 100))
                if meter_id == "sunny"
                else (None, None)
            )
            weekday = self._mostly(
                self._pick(["Monday", "Sunday"]), None, "", "monday", "Été", "Ａ", "😀"
            )
            timestamp = self._mostly(
                self._moment(datetime(2024, 3, 22), 960), None, share=0.02
            )
            rows.append(
                (
                    meter_id,
                    timestamp,
                    value,
                    *weather,
                    *solar_features,
                    self._mostly(0, 1, 1, None),
                    weekday,
                    self._mostly(0, 1),
                )
            )
        numeric_columns = [
            "valeur",
            "temperature_2m_mean",
            "relative_humidity_mean",
            "precipitation_sum",
            "solar_radiation",
        ]
        leading_fields = {
            "row_id": "int64",
            "entity_id": "string",
            "horodate": TIMESTAMP_TYPE,
            **dict.fromkeys(numeric_columns, "double"),
        }
        trailing_fields = {
            "cloud_cover": "double",
            "is_vacances": "int32",
            "jour_de_la_semaine": "string",
            "jour_ferie": "int32",
        }
        return _make_arrow_table(
            [(row_id, *row) for row_id, row in enumerate(rows + rows[:40])],
            **leading_fields,
            **trailing_fields,
        )

    def scoring_requests(self) -> pa.Table:
        def make_request_item():
            base_item = {
                "Horodate": self._time_text(
                    self._moment(datetime(2024, 3, 31), 60), 0.03
                ),
                "temperature_2m_mean": self._mostly(
                    self._number(-0.2, 1.2, 0), " 0.5", 50, 50.1, -30
                ),
                "relative_humidity_mean": self._mostly(self._number(0, 100, 0), 100.5),
                "jour_de_la_semaine": self._mostly("Lundi", "", 3, {"a": 1}),
                **self._pick(
                    [
                        {},
                        {
                            "precipitation_sum": None,
                            "is_vacances": "1",
                            "jour_ferie": 0.5,
                            "note": [{}],
                        },
                    ]
                ),
            }
            overrides = [
                {"jour_ferie": True},
                {"temperature_2m_mean": None},
                {"is_vacances": "x"},
                {"Horodate": 5},
            ]
            invalid_items = [
                {**base_item, **override}
                for override in (
                    *overrides,
                    {"jour_de_la_semaine": None},
                    {"jour_ferie": NAN},
                )
            ]
            lowercase_key_item = {
                name.lower(): value for name, value in base_item.items()
            }
            return self._mostly(
                base_item,
                *invalid_items,
                lowercase_key_item,
                None,
                3,
                [base_item],
                json.dumps(base_item),
                {},
            )

        rows = []
        for request_id in range(220):
            body = json.dumps(
                [make_request_item() for _ in range(self._pick([1, 2, 4]))]
            )
            duplicate_key_body = body.replace(
                '{"Horodate"', '{"Horodate": "never", "Horodate"'
            )
            body = self._mostly(
                body,
                None,
                "",
                "[]",
                body[:-1],
                body + "]",
                body[1:-1],
                duplicate_key_body,
                f" {body}\n",
                share=0.3,
            )
            rows.append(
                (
                    request_id,
                    self._mostly(self._pick(WEIGHTED_METER_IDS), None),
                    self._moment(datetime(2024, 5, 1), 140),
                    body,
                )
            )
        return _make_arrow_table(
            self._with_copies(rows),
            request_id="int64",
            entity_id="string",
            received_at=TIMESTAMP_TYPE,
            body_json="string",
        )

    def model_versions(self) -> pa.Table:
        metrics = ["mae", "rmse", "accuracy", "overall_drift_detected", None]
        features = [
            "temperature_2m_mean",
            "precipitation_sum",
            "jour",
            "cloud_cover",
            "jour_ferie",
            "valeur",
            None,
        ]
        format_dated_key = "x/prepared/2024-01-01_to_2024-02-{}_train.parquet".format
        data_keys = [
            format_dated_key(10),
            format_dated_key(30),
            "x/prepared/zz_train.parquet",
            "x/reference/train.parquet",
            "x/other.csv",
            None,
        ]
        rows = []
        for meter_id, n_versions in {
            "hot": 150,
            "flat": 3,
            "sunny": 6,
            "windy": 2,
            "silent": 4,
            "stray": 1,
            "newcomer": 2,
        }.items():
            for version_no in self._chance.sample(range(-5, 400), n_versions):
                run_metrics = [
                    (
                        self._pick(metrics),
                        self._pick([0.0, 1.0, 1.02, 2.0, -3.0, NAN, None]),
                    )
                    for _ in range(5)
                ]
                hour_levels = [
                    self._number(-50, 500) for _ in range(self._mostly(24, 3, 30))
                ]
                weights = [
                    self._mostly((self._pick(features), self._number(-9, 9, 0.2)), None)
                    for _ in range(6)
                ]
                trained_at = datetime(2024, 5, 7, 3) - timedelta(
                    hours=self._pick([-1, 47, 48, 167, 168, 1000])
                )
                array_values = (
                    self._mostly(value, None, [])
                    for value in (
                        run_metrics,
                        hour_levels,
                        weights,
                        self._chance.sample(data_keys, 1),
                    )
                )
                rows.append(
                    (
                        f"{meter_id}-{version_no}",
                        meter_id,
                        version_no,
                        trained_at,
                        self._pick(["prod", "prod", "staging", None]),
                        *array_values,
                    )
                )
        return _make_arrow_table(
            rows,
            **{
                "run_id": "string",
                "entity_id": "string",
                "version_no": "int64",
                "trained_at": TIMESTAMP_TYPE,
                "stage_alias": "string",
            },
            run_metrics=pa.list_(
                pa.struct([("metric_name", "string"), ("metric_value", "double")])
            ),
            hour_levels=pa.list_(pa.float64()),
            weights=pa.list_(pa.struct([("feature", "string"), ("weight", "double")])),
            data_keys=pa.list_(pa.string()),
        )
