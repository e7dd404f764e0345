"""Settings that differ between energy domains."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from metercast.schemas import CALENDAR_COLUMNS, CALENDAR_FLAGS


@dataclass(frozen=True)
class WeatherRule:
    """Configuration for joining weather features onto rows.

    `defaults` maps each weather column to the fill value for absent or missing data (None disables filling).
    If `hold_hour` is set, the hh:00 value applies to the whole hour; otherwise timestamps must match exactly.
    """

    defaults: Mapping[str, float | None]
    hold_hour: bool


TRAINING_WEATHER = WeatherRule(
    {
        "temperature_2m_mean": 15.0,
        "relative_humidity_mean": 70.0,
        "precipitation_sum": 0.0,
    },
    hold_hour=False,
)
SERVING_WEATHER = WeatherRule(
    {
        "temperature_2m_mean": 20.0,
        "relative_humidity_mean": 50.0,
        "precipitation_sum": 0.0,
    },
    hold_hour=True,
)
BACKFILL_WEATHER = WeatherRule(
    {**SERVING_WEATHER.defaults, "solar_radiation": 0.0, "cloud_cover": 0.0},
    hold_hour=True,
)
SOLAR_WEATHER = WeatherRule(
    {
        "temperature_2m_mean": 15.0,
        "relative_humidity_mean": 70.0,
        "solar_radiation": None,
        "cloud_cover": None,
    },
    hold_hour=True,
)
SOLAR_SERVING_WEATHER = WeatherRule(
    {"temperature_2m_mean": 20.0, "relative_humidity_mean": 50.0}, hold_hour=True
)
OBSERVED_WEATHER = WeatherRule(
    dict.fromkeys(TRAINING_WEATHER.defaults), hold_hour=False
)


@dataclass(frozen=True)
class Domain:
    """Configuration for an energy domain.

    `weather` applies to training data, and `serving_weather` to the weather service data used for inference.
    `leading_weather` is the weather column with the strongest effect on the target. If `hold_calendar` is set,
    a slot's calendar values apply to every timestamp in that slot.
    """

    name: str
    weather: WeatherRule
    serving_weather: WeatherRule
    leading_weather: str
    hold_calendar: bool
    r2_target: float
    r2_warning: float
    r2_critical: float

    @property
    def numeric_features(self) -> tuple[str, ...]:
        return (*self.weather.defaults, *CALENDAR_FLAGS)

    @property
    def training_columns(self) -> tuple[str, ...]:
        return ("horodate", "valeur", *self.weather.defaults, *CALENDAR_COLUMNS)

    @property
    def unforetold_weather(self) -> tuple[str, ...]:
        return tuple(
            name
            for name in self.weather.defaults
            if name not in self.serving_weather.defaults
        )

    @property
    def model_name(self) -> str:
        return f"{self.name}_model"


CONSUMPTION = Domain(
    "consumption",
    TRAINING_WEATHER,
    SERVING_WEATHER,
    leading_weather="temperature_2m_mean",
    hold_calendar=False,
    r2_target=0.90,
    r2_warning=0.88,
    r2_critical=0.85,
)
SOLAR = Domain(
    "solar_production",
    SOLAR_WEATHER,
    SOLAR_SERVING_WEATHER,
    leading_weather="solar_radiation",
    hold_calendar=True,
    r2_target=0.92,
    r2_warning=0.90,
    r2_critical=0.88,
)
DOMAINS = (CONSUMPTION, SOLAR)


def domain_named(name: str) -> Domain:
    """Return the settings for a domain, falling back to the consumption settings for unknown names."""
    return SOLAR if name == SOLAR.name else replace(CONSUMPTION, name=name)


def get_domain_setting(setting: str, domains: Sequence[Domain] = DOMAINS) -> Column:
    """Look up a setting by each row's `energy_domain`, defaulting to the first domain if none matches."""

    def to_literal(domain: Domain) -> Column:
        value = getattr(domain, setting)
        return lit(list(value) if isinstance(value, tuple) else value)

    overrides = (
        when(col("energy_domain") == domain.name, to_literal(domain))
        for domain in domains[1:]
    )
    return coalesce(*overrides, to_literal(domains[0]))
