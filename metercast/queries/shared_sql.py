"""Shared DuckDB SQL fragments for the query definitions. They favour readability over performance.

Each `*_CTES` constant is a tuple of common table expressions (CTEs), with dependencies first and the main CTE last.
"""

BASE_FEATURES = (
    "temperature_2m_mean",
    "relative_humidity_mean",
    "precipitation_sum",
    "is_vacances",
    "jour_ferie",
)
NUMERIC_COLUMNS = ("valeur", "solar_radiation", "cloud_cover", *BASE_FEATURES)
IS_CURRENT_HISTORY = "horodate >= TIMESTAMP '2024-04-01'"
IS_CURRENT_STORE = "target_timestamp >= TIMESTAMP '2024-04-24'"
NOW = "TIMESTAMP '2024-05-07 03:00:00'"


def build_query(*parts: str | tuple[str, ...]) -> str:
    """Build a query from CTEs or tuples of CTEs followed by a final SELECT, deduplicating the CTEs."""
    *cte_groups, final_select = parts
    unique_ctes = dict.fromkeys(
        cte
        for group in cte_groups
        for cte in ((group,) if isinstance(group, str) else group)
    )
    return "WITH RECURSIVE " + ",\n".join(unique_ctes) + "\n" + final_select


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value} END"


def parse_timestamp_sql(text: str) -> str:
    date_formats = ("%Y-%m-%d ", "%Y-%m-%dT", "%d/%m/%Y ")
    time_formats = ("%H:%M", "%H:%M:%S")
    pattern = (
        r"(\d{4}-\d\d-\d\d[ T]|\d\d/\d\d/\d{4} )([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?"
    )
    parsed = f"try_strptime(trim({text}, ' '), {[date_fmt + time_fmt for date_fmt in date_formats for time_fmt in time_formats]})"
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def parse_date_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match(trim({text}, ' '), '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({text} AS DATE) END"


def parse_number_sql(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN {finite_or_null(f'TRY_CAST({text} AS DOUBLE)')} END"


def slot(timestamp: str) -> str:
    return f"time_bucket(INTERVAL 30 MINUTE, {timestamp})"


def stddev_sql(value: str) -> str:
    return f"CASE WHEN min({value}) = max({value}) THEN 0 ELSE stddev_pop({value}) END"


def r2(actual: str, predicted: str) -> str:
    squared_error = f"sum(pow({actual} - {predicted}, 2))"
    return f"""CASE WHEN min({actual}) = max({actual}) THEN ({squared_error} = 0)::DOUBLE
        ELSE 1 - {squared_error} / (var_pop({actual}) * count({actual})) END"""


def relative_change_sql(metric: str) -> str:
    """Return SQL for the absolute relative change in `metric` from reference row `r` to current row `c`."""
    return f"(abs(c.{metric} - r.{metric}) / (abs(r.{metric}) + 1e-10))"


def prediction_metrics_sql(actual: str) -> str:
    return f"""count(*) AS n, avg(prediction) AS mean, {stddev_sql("prediction")} AS std,
        avg(abs({actual} - prediction)) AS mae, avg(pow({actual} - prediction, 2)) AS mse,
        {r2(actual, "prediction")} AS r2"""


def logged_metric_sql(metric: str, version_alias: str) -> str:
    entries = f"list_filter({version_alias}.run_metrics, lambda m: m.metric_name = {metric} AND isfinite(m.metric_value))"
    return f"{entries}[-1].metric_value"


def feature_value(features: tuple[str, ...]) -> str:
    """Return SQL that looks up the row's value for the feature named by weight entry `t`."""
    cases = " ".join(f"WHEN '{name}' THEN {finite_or_null(name)}" for name in features)
    return f"CASE t.feature {cases} WHEN 'jour' THEN day(horodate) END"


def score(features: tuple[str, ...] = NUMERIC_COLUMNS[1:]) -> str:
    weighted_terms = f"list_transform(weights, lambda t: {finite_or_null('t.weight')} * {feature_value(features)})"
    return f"(coalesce({finite_or_null('hour_levels[hour(horodate) + 1]')}, 0) + coalesce(list_sum({weighted_terms}), 0))"


def unpivot_sql(source: str, keys: str, columns: tuple[str, ...]) -> str:
    """Return SQL that unpivots `columns` into (`feature`, `x`) rows; `x` is null for missing or non-finite values."""
    return " UNION ALL ".join(
        f"SELECT {keys}, '{name}' AS feature, ({finite_or_null(name)})::DOUBLE AS x FROM {source}"
        for name in columns
    )


ALERT_LEVEL = """CASE WHEN r2 < CASE energy_domain WHEN 'solar_production' THEN 0.88 ELSE 0.85 END THEN 'critical'
    WHEN r2 < CASE energy_domain WHEN 'solar_production' THEN 0.90 ELSE 0.88 END THEN 'warning' ELSE 'ok' END"""
BIN = " + ".join(
    f"(x >= low + {edge} * ((high - low) / 10))::INT" for edge in range(1, 10)
)
HISTOGRAM = f"[{', '.join(f'count(*) FILTER (bin = {bin_index})' for bin_index in range(10))}] AS counts, count(*) AS n"
PSI = """list_sum(list_transform(
    list_transform(range(1, 11), lambda i: [coalesce(nullif(r.counts[i], 0) / r.n, 0.0001),
                                           coalesce(nullif(c.counts[i], 0) / c.n, 0.0001)]),
    lambda s: (s[2] - s[1]) * ln(s[2] / s[1])))"""


def psi_ctes(key: str, source: str, columns: tuple[str, ...]) -> tuple[str, ...]:
    """Return the CTEs for `psi`, the population stability index. `source` must have an `is_current` column."""
    return (
        f"psi_values AS (SELECT * FROM ({unpivot_sql(source, f'{key}, is_current', columns)}) WHERE x IS NOT NULL)",
        f"""psi_bins AS (
            SELECT *, {BIN} AS bin
            FROM (SELECT *, min(x) OVER own AS low, max(x) OVER own AS high FROM psi_values
                  WINDOW own AS (PARTITION BY {key}, feature)))""",
        f"psi_counts AS (SELECT {key}, feature, is_current, {HISTOGRAM} FROM psi_bins GROUP BY 1, 2, 3)",
        f"""psi AS (
            SELECT {key}, feature, r.n AS n_reference, c.n AS n_current, {PSI} AS psi
            FROM psi_counts r JOIN psi_counts c USING ({key}, feature) WHERE c.is_current AND NOT r.is_current)""",
    )


def calendar_columns(school_zone: str, timestamp: str) -> tuple[str, str, str]:
    """Return SQL for the school holiday flag, day name and public holiday flag. Requires `CALENDAR_CTES`."""
    in_period = f"p.school_zone = upper(coalesce({school_zone}, 'C')) AND {timestamp} BETWEEN p.start_date AND p.end_date"
    return (
        f"(EXISTS (SELECT 1 FROM periods p WHERE {in_period}))::INT",
        f"dayname({timestamp})",
        f"(EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = ({timestamp})::DATE))::INT",
    )


PARSED_READINGS_CTES = (
    f"""parsed_readings AS (
        SELECT DISTINCT reading_id, entity_id, {parse_timestamp_sql("horodate")} AS horodate, {parse_number_sql("valeur")} AS valeur
        FROM meter_readings WHERE entity_id IS NOT NULL)""",
)
READINGS_CTES = (
    *PARSED_READINGS_CTES,
    f"""readings AS (
        SELECT *, {slot("horodate")} AS slot_start FROM parsed_readings
        WHERE horodate IS NOT NULL AND valeur IS NOT NULL)""",
)

FILES_CTES = (
    r"""files AS (
        SELECT *, string_split(lines[1], separator) AS header
        FROM (SELECT *, CASE WHEN suffix(file_name, '.csv') THEN ';' ELSE ',' END AS separator,
                     list_filter(string_split_regex(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
                                 lambda line: line <> '') AS lines
              FROM drop_files))""",
    """data_lines AS (
        SELECT file_id, entity_id, separator, header, line_no, string_split(line, separator) AS fields
        FROM (SELECT file_id, entity_id, separator, header, unnest(lines[2:]) AS line,
                     generate_subscripts(lines[2:], 1) AS line_no FROM files))""",
)
DROP_READINGS_CTES = (
    *FILES_CTES,
    f"""drop_readings AS (
        SELECT *, {slot("horodate")} AS target_timestamp, min(horodate) OVER (PARTITION BY file_id) AS earliest
        FROM (SELECT file_id, line_no, entity_id, {parse_timestamp_sql("fields[list_position(header, 'Horodate')]")} AS horodate,
                     {parse_number_sql("fields[list_position(header, 'Valeur')]")} AS valeur
              FROM data_lines WHERE separator = ';')
        WHERE horodate IS NOT NULL AND valeur IS NOT NULL)""",
)
DROP_MATCHES_CTES = (
    *DROP_READINGS_CTES,
    """drop_matches AS (
        SELECT d.*, prediction_id FROM drop_readings d JOIN prediction_store USING (entity_id, target_timestamp)
        WHERE target_timestamp >= earliest)""",
    """last_matches AS (
        SELECT *, count(DISTINCT file_id) OVER (PARTITION BY prediction_id) AS n_files FROM drop_matches
        QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY file_id DESC, line_no DESC) = 1)""",
)


def ingested_store(yesterday: str = "2024-05-06") -> tuple[str, ...]:
    """Return the CTEs for `ingested_store` and `unforecast` (readings from meters with no store rows yesterday)."""
    return (
        *DROP_MATCHES_CTES,
        f"""unforecast AS (
            SELECT * FROM drop_readings WHERE target_timestamp::DATE = DATE '{yesterday}' AND entity_id NOT IN (
                SELECT entity_id FROM prediction_store WHERE target_timestamp::DATE = DATE '{yesterday}'))""",
        """ingested_store AS (
            SELECT s.entity_id, s.target_timestamp, prediction, model_version,
                   coalesce(m.valeur, actual_value) AS actual_value,
                   CASE WHEN m.valeur IS NULL THEN 'unchanged' ELSE 'updated' END AS outcome
            FROM prediction_store s LEFT JOIN last_matches m USING (prediction_id)
            UNION ALL
            SELECT entity_id, target_timestamp, NULL, NULL, valeur, 'inserted' FROM unforecast
            QUALIFY row_number() OVER (
                PARTITION BY entity_id, target_timestamp ORDER BY file_id DESC, line_no DESC) = 1)""",
    )


INGESTED_STORE_CTES = ingested_store()

WEATHER_CTES = (
    f"""weather AS (
        SELECT location_id, horodate, {", ".join(f"{finite_or_null(name)} AS {name}" for name in NUMERIC_COLUMNS[1:6])}
        FROM weather_hours
        QUALIFY row_number() OVER (PARTITION BY location_id, horodate ORDER BY weather_id DESC) = 1)""",
)


def members(source: str, key: str, json_column: str) -> str:
    """Return SQL that explodes each JSON object into `name`, `kind` and `content`; the last duplicate name wins."""
    is_object = f"CASE WHEN json_valid({json_column}) THEN json_type({json_column}) = 'OBJECT' END"
    return f"""SELECT {key}, m.key AS name, m.type AS kind, m.value AS content
        FROM (SELECT {key}, CASE WHEN {is_object} THEN {json_column} END AS document FROM {source}), json_each(document) m
        QUALIFY row_number() OVER (PARTITION BY {key}, m.key ORDER BY m.id DESC) = 1"""


def _payload_array(hourly_field: str, daily_field: str) -> str:
    name_matches = f"name = CASE grain WHEN 'hourly' THEN '{hourly_field}' ELSE '{daily_field}' END"
    return f"any_value(content ->> '$[*]') FILTER ({name_matches} AND kind = 'ARRAY')"


def _all_parseable(values: str) -> str:
    unparseable = f"list_filter({values}, lambda v: v IS NOT NULL AND ({parse_number_sql('v')}) IS NULL)"
    return f"len({values}) = len(times) AND len({unparseable}) = 0"


PAYLOAD_ENTRIES_CTES = (
    f"payload_members AS ({members('weather_payloads', 'payload_id', 'body_json')})",
    """payload_grains AS (
        SELECT payload_id, name AS grain, content::VARCHAR AS body FROM payload_members
        WHERE name IN ('hourly', 'daily')
        QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY name DESC) = 1)""",
    f"""payload_arrays AS (
        SELECT payload_id, grain, {_payload_array("time", "time")} AS time_texts,
               {_payload_array("temperature_2m", "temperature_2m_mean")} AS temperatures,
               {_payload_array("relative_humidity_2m", "relative_humidity_2m_mean")} AS humidities,
               {_payload_array("precipitation", "precipitation_sum")} AS precipitations
        FROM ({members("payload_grains", "payload_id, grain", "body")}) GROUP BY 1, 2)""",
    f"""sound_payloads AS (
        SELECT * FROM (
            SELECT *, list_transform(time_texts, lambda v: CASE grain WHEN 'hourly' THEN {parse_timestamp_sql("v")}
                                                           ELSE ({parse_date_sql("v")})::TIMESTAMP END) AS times
            FROM payload_arrays JOIN weather_payloads USING (payload_id))
        WHERE list_count(times) = len(times) AND {_all_parseable("temperatures")} AND {_all_parseable("humidities")}
              AND {_all_parseable("precipitations")})""",
    f"""payload_entries AS (
        SELECT location_id, payload_kind, grain, horodate, {parse_number_sql("t")} AS temperature_2m_mean,
               {parse_number_sql("h")} AS relative_humidity_mean, {parse_number_sql("p")} AS precipitation_sum, payload_id, place
        FROM (SELECT location_id, payload_kind, grain, payload_id, generate_subscripts(times, 1) AS place,
                     unnest(times) AS horodate, unnest(temperatures) AS t, unnest(humidities) AS h,
                     unnest(precipitations) AS p FROM sound_payloads))""",
)
WEATHER_FORECAST_CTES = (
    *PAYLOAD_ENTRIES_CTES,
    """forecast AS (
        SELECT * FROM payload_entries WHERE payload_id IN (
            SELECT max(payload_id) FROM sound_payloads WHERE payload_kind = 'forecast' AND grain = 'hourly'
            GROUP BY location_id)
        QUALIFY row_number() OVER (PARTITION BY location_id, horodate ORDER BY place DESC) = 1)""",
)

SCHOOL_PERIODS_CTES = (
    """zone_days AS (
        SELECT *, lag(is_holiday, 1, false) OVER (PARTITION BY school_zone ORDER BY cal_date) AS was_holiday
        FROM (SELECT cal_date, nom_vacances, unnest(['A', 'B', 'C']) AS school_zone,
                     unnest([vacances_zone_a IS TRUE, vacances_zone_b IS TRUE, vacances_zone_c IS TRUE]) AS is_holiday
              FROM school_days))""",
    """periods AS (
        SELECT school_zone, cal_date AS start_date, coalesce(back, (SELECT max(cal_date) FROM school_days)) AS end_date,
               coalesce(nullif(nom_vacances, ''), 'Vacances') AS period_name,
               (SELECT count(*) FROM school_days d
                WHERE d.cal_date >= s.cal_date AND (back IS NULL OR d.cal_date < back)) AS n_days,
               back IS NULL AS still_open
        FROM (SELECT *, (SELECT min(b.cal_date) FROM zone_days b
                         WHERE b.school_zone = z.school_zone AND b.cal_date > z.cal_date AND NOT b.is_holiday) AS back
              FROM zone_days z WHERE is_holiday AND NOT was_holiday) s)""",
)
# Easter is computed with Lichtenberg's variant of Gauss's algorithm; the library uses a different algorithm.
HOLIDAYS_CTES = (
    f"""holiday_texts AS (
        SELECT cal_year, name AS holiday_name, trim(content ->> '$', ' ') AS text, cal_year // 100 AS k,
               (19 * (cal_year % 19) + 15 + (3 * k + 3) // 4 - (8 * k + 13) // 25) % 30 AS d,
               21 + d - (d + cal_year % 19 // 11) // 29 AS full_moon,
               7 - (cal_year + cal_year // 4 + 2 - (3 * k + 3) // 4) % 7 AS first_sunday,
               make_date(cal_year, 3, 1) + (full_moon + 6 - (full_moon - first_sunday) % 7)::INT AS easter
        FROM ({members("holiday_payloads", "cal_year", "body_json")}))""",
    rf"""holidays AS (
        SELECT cal_year, holiday_name, CASE
            WHEN text = 'Assomption' THEN make_date(cal_year, 8, 15)
            WHEN text = 'Toussaint' THEN make_date(cal_year, 11, 1)
            WHEN text = 'Armistice' THEN make_date(cal_year, 11, 11)
            WHEN text IN ('Noël', 'Jour de Noël') THEN make_date(cal_year, 12, 25)
            WHEN text = 'Lundi de Pâques' THEN easter + 1
            WHEN text IN ('Ascension', 'Jeudi de l''Ascension') THEN easter + 39
            WHEN text IN ('Pentecôte', 'Lundi de Pentecôte') THEN easter + 50
            ELSE coalesce({parse_date_sql("text")}, TRY_CAST(
                cal_year || '-' || list_position(
                    ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', 'septembre', 'octobre',
                     'novembre', 'décembre'], lower(regexp_extract(text, '^\d+(?:er)? +(.+)$', 1))
                ) || '-' || TRY_CAST(regexp_extract(text, '^\d+') AS INT) AS DATE))
            END AS holiday_date
        FROM holiday_texts)""",
)
CALENDAR_CTES = (*SCHOOL_PERIODS_CTES, *HOLIDAYS_CTES)

PREDICTION_ACTUAL_CTES = (
    "pairs AS (SELECT * FROM prediction_store WHERE isfinite(prediction) AND isfinite(actual_value))",
)
IS_COMPLETE = "horodate IS NOT NULL AND jour_de_la_semaine IS NOT NULL" + "".join(
    f" AND isfinite({name}::DOUBLE)" for name in ("valeur", *BASE_FEATURES)
)
COMPLETE_ROWS_CTES = (
    f"complete AS (SELECT *, {IS_CURRENT_HISTORY} AS is_current FROM train_history WHERE {IS_COMPLETE})",
)
REFERENCE_CURRENT_CTES = (
    f"sides AS (SELECT *, {IS_CURRENT_HISTORY} AS is_current FROM train_history WHERE horodate IS NOT NULL)",
)
PROD_MODEL_CTES = (
    """prod AS (
        SELECT * FROM model_versions WHERE stage_alias = 'prod'
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY version_no DESC) = 1)""",
)


def _item_text(name: str) -> str:
    return f"any_value(content ->> '$') FILTER (name = '{name}')"


def _item_number(name: str) -> str:
    return (
        parse_number_sql(
            _item_text(name)
            if name in BASE_FEATURES[:2]
            else f"coalesce({_item_text(name)}, '0')"
        )
        + f" AS {name}"
    )


REQUEST_ITEMS_CTES = (
    """requests AS (
        SELECT *, coalesce(CASE WHEN json_valid(body_json) THEN json_type(body_json) = 'ARRAY' END, false) AS is_array
        FROM (SELECT DISTINCT * FROM scoring_requests))""",
    """raw_items AS (
        SELECT request_id, item.key::INT + 1 AS item_no, item.value::VARCHAR AS body
        FROM (SELECT request_id, CASE WHEN is_array THEN body_json END AS items FROM requests),
               json_each(items) item)""",
    f"""request_items AS (
        SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in ("horodate", "day_label", *BASE_FEATURES))} AS is_valid
        FROM (SELECT request_id, item_no, {parse_timestamp_sql(_item_text("Horodate"))} AS horodate,
                     {_item_text("jour_de_la_semaine")} AS day_label, {", ".join(map(_item_number, BASE_FEATURES))}
              FROM raw_items LEFT JOIN ({members("raw_items", "request_id, item_no", "body")})
                     USING (request_id, item_no)
              GROUP BY 1, 2))""",
)
RESPONSES_CTES = (
    *REQUEST_ITEMS_CTES,
    *PROD_MODEL_CTES,
    """request_statuses AS (
        SELECT request_id, entity_id, CASE
            WHEN NOT is_array OR request_id IN (SELECT request_id FROM request_items WHERE NOT is_valid) THEN 'invalid'
            WHEN version_no IS NULL THEN 'no_model' ELSE 'ok' END AS status
        FROM requests LEFT JOIN prod USING (entity_id))""",
    f"""answers AS (
        SELECT request_id, item_no, entity_id, status, horodate, {score(BASE_FEATURES)} AS prediction,
               version_no::VARCHAR AS model_version
        FROM request_statuses JOIN request_items USING (request_id) JOIN prod USING (entity_id) WHERE status = 'ok'
        UNION ALL
        SELECT request_id, 0, entity_id, status, NULL, NULL, NULL FROM request_statuses WHERE status <> 'ok')""",
)


def latest_writes_cte(write_kind: str) -> str:
    """Return the `last_<write_kind>` CTE: the latest valid write of that kind per meter and target timestamp."""
    return f"""last_{write_kind} AS (
        SELECT * FROM store_writes
        WHERE write_kind = '{write_kind}' AND entity_id IS NOT NULL AND target_timestamp IS NOT NULL
              AND (write_kind = 'actual' OR new_value IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY entity_id, target_timestamp ORDER BY write_id DESC) = 1)"""
