"""Input table schemas and column groups shared across jobs."""

TABLE_SCHEMAS = {
    "meters": "entity_id string, energy_domain string, location_id bigint, school_zone string, rated_kw double",
    "meter_readings": """
        reading_id bigint, entity_id string, date_debut string, date_fin string, grandeur_physique string,
        grandeur_metier string, etape_metier string, unite string, horodate string, valeur string, nature string,
        pas string, indice_vraisemblance string, etat_complementaire string, received_at timestamp_ntz""",
    "drop_files": "file_id bigint, entity_id string, file_name string, arrived_at timestamp_ntz, file_text string",
    "weather_hours": """
        weather_id bigint, location_id bigint, horodate timestamp_ntz, temperature_2m_mean double,
        relative_humidity_mean double, precipitation_sum double, solar_radiation double, cloud_cover double,
        fetched_at timestamp_ntz""",
    "weather_payloads": """
        payload_id bigint, location_id bigint, payload_kind string, fetched_at timestamp_ntz, body_json string""",
    "school_days": """
        cal_date date, vacances_zone_a boolean, vacances_zone_b boolean, vacances_zone_c boolean,
        nom_vacances string""",
    "holiday_payloads": "cal_year bigint, body_json string",
    "prediction_store": """
        prediction_id bigint, target_timestamp timestamp_ntz, prediction double, model_version string,
        entity_id string, run_id string, created_at timestamp_ntz, actual_value double""",
    "store_writes": """
        write_id bigint, write_kind string, prediction_id bigint, entity_id string, target_timestamp timestamp_ntz,
        new_value double, model_version string, run_id string, submitted_at timestamp_ntz""",
    "train_history": """
        row_id bigint, entity_id string, horodate timestamp_ntz, valeur double, temperature_2m_mean double,
        relative_humidity_mean double, precipitation_sum double, solar_radiation double, cloud_cover double,
        is_vacances int, jour_de_la_semaine string, jour_ferie int""",
    "scoring_requests": "request_id bigint, entity_id string, received_at timestamp_ntz, body_json string",
    "model_versions": """
        run_id string, entity_id string, version_no bigint, trained_at timestamp_ntz, stage_alias string,
        run_metrics array<struct<metric_name: string, metric_value: double>>, hour_levels array<double>,
        weights array<struct<feature: string, weight: double>>, data_keys array<string>""",
}

METER_KEY = ("entity_id",)
STORE_KEY = ("entity_id", "target_timestamp")
METER_DAY_KEY = ("entity_id", "target_date")

WEATHER_FEATURES = (
    "temperature_2m_mean",
    "relative_humidity_mean",
    "precipitation_sum",
)
SOLAR_WEATHER_FEATURES = ("solar_radiation", "cloud_cover")
CALENDAR_FLAGS = ("is_vacances", "jour_ferie")
CALENDAR_COLUMNS = ("is_vacances", "jour_de_la_semaine", "jour_ferie")
BASE_FEATURES = (*WEATHER_FEATURES, *CALENDAR_FLAGS)

# A training row is complete when none of the core columns is missing.
CORE_COLUMNS = ("horodate", "valeur", "jour_de_la_semaine", *BASE_FEATURES)
NUMERIC_COLUMNS = ("valeur", *SOLAR_WEATHER_FEATURES, *BASE_FEATURES)

# Maps meter export headers, in file order, to table column names.
EXPORT_HEADER = {
    "Identifiant PRM": "entity_id",
    "Date de début": "date_debut",
    "Date de fin": "date_fin",
    "Grandeur physique": "grandeur_physique",
    "Grandeur métier": "grandeur_metier",
    "Etape métier": "etape_metier",
    "Unité": "unite",
    "Horodate": "horodate",
    "Valeur": "valeur",
    "Nature": "nature",
    "Pas": "pas",
    "Indice de vraisemblance": "indice_vraisemblance",
    "Etat complémentaire": "etat_complementaire",
}
REQUIRED_HEADER = ("Horodate", "Valeur")
DESCRIPTIVE_HEADER = tuple(
    name for name in EXPORT_HEADER if name not in REQUIRED_HEADER
)

# Columns that an input table may omit because not every job needs them.
OPTIONAL_COLUMNS = {
    "meters": ("rated_kw",),
    "meter_readings": (
        *(EXPORT_HEADER[header_name] for header_name in DESCRIPTIVE_HEADER[1:]),
        "received_at",
    ),
    "weather_hours": (*WEATHER_FEATURES, *SOLAR_WEATHER_FEATURES, "fetched_at"),
    "weather_payloads": ("fetched_at",),
    "store_writes": ("submitted_at",),
    "train_history": (*NUMERIC_COLUMNS, "jour_de_la_semaine"),
}

# Plausible value ranges (inclusive), in degrees Celsius, percent and watts respectively.
TEMPERATURE_RANGE = (-30.0, 50.0)
HUMIDITY_RANGE = (0.0, 100.0)
POWER_RANGE = (0.0, 10000.0)
