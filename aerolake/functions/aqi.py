"""Ozone air-quality index and the daily health-risk band.

Two unrelated scales are used and both are kept:

* the ozone AQI maps an O3 concentration in micrograms per cubic metre to an
  index with *inclusive* upper band limits, a category and a health message;
* the daily health-risk band labels a day's maximum reading with *exclusive*
  upper limits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ozone AQI bands: (upper limit in µg/m³, inclusive; index at the band's lower
# edge; slope of the index inside the band; category).
OZONE_BANDS = [
    (108.0, 0.0, 50.0 / 108.0, "Good"),
    (140.0, 51.0, 49.0 / 32.0, "Moderate"),
    (170.0, 101.0, 49.0 / 30.0, "Unhealthy for Sensitive Groups"),
    (210.0, 151.0, 49.0 / 40.0, "Unhealthy"),
    (400.0, 201.0, 99.0 / 190.0, "Very Unhealthy"),
]
OZONE_CAP_INDEX = 300.0
OZONE_CAP_CATEGORY = "Hazardous"

# Health message per AQI category.
HEALTH_MESSAGES = {
    "Good": "Air quality is satisfactory. No health concerns.",
    "Moderate": "Acceptable for most. Unusually sensitive people should consider limiting prolonged outdoor exertion.",
    "Unhealthy for Sensitive Groups": "Sensitive groups may experience health effects.",
    "Unhealthy": "Everyone may begin to experience health effects.",
    "Very Unhealthy": "Health alert: everyone may experience serious health effects.",
    "Hazardous": "Health alert: everyone may experience serious health effects.",
}

# Daily health-risk band from the day's maximum: (exclusive upper limit, label).
RISK_BANDS = [(60.0, "Low (Good)"), (100.0, "Moderate"), (180.0, "High (Unhealthy)")]
RISK_TOP = "Hazardous"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_exact(x: Column, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value, halves to even.

    ``format_number`` rounds the exact binary value with HALF_EVEN (0.35 is
    stored just below .35 and becomes 0.3); ``round``/``bround`` would first
    convert to the shortest decimal string and round that instead.
    """
    text = F.regexp_replace(F.format_number(x, digits), ",", "")
    return F.when(F.isnan(x), x).otherwise(text.try_cast("double"))


def ozone_aqi_raw(c: Column | str) -> Column:
    """Unrounded ozone index; NaN stays NaN, NULL stays NULL, negatives stay negative."""
    c = _col(c)
    expr = None
    prev_upper = 0.0
    for i, (upper, base, slope, _) in enumerate(OZONE_BANDS):
        value = F.lit(slope) * c if i == 0 else F.lit(base) + F.lit(slope) * (c - F.lit(prev_upper))
        expr = F.when(c <= F.lit(upper), value) if expr is None else expr.when(c <= F.lit(upper), value)
        prev_upper = upper
    expr = expr.otherwise(F.lit(OZONE_CAP_INDEX))
    return F.when(c.isNull(), F.lit(None).cast("double")).when(F.isnan(c), c).otherwise(expr)


def ozone_aqi(c: Column | str) -> Column:
    """Ozone index rounded to one decimal."""
    return round_half_even_exact(ozone_aqi_raw(c), 1)


def ozone_category(c: Column | str) -> Column:
    """AQI category of a concentration; NaN is ``Hazardous``, NULL stays NULL."""
    c = _col(c)
    expr = None
    for upper, _, _, label in OZONE_BANDS:
        expr = F.when(c <= F.lit(upper), F.lit(label)) if expr is None else expr.when(c <= F.lit(upper), F.lit(label))
    expr = expr.otherwise(F.lit(OZONE_CAP_CATEGORY))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr)


def health_message(category: Column | str) -> Column:
    """Health message of an AQI category."""
    category = _col(category)
    expr = None
    for label, message in HEALTH_MESSAGES.items():
        expr = F.when(category == F.lit(label), F.lit(message)) if expr is None else expr.when(category == F.lit(label), F.lit(message))
    return expr


def health_risk(max_value: Column | str) -> Column:
    """Daily risk band of a maximum reading; NULL and NaN fall in the top band."""
    m = _col(max_value)
    expr = None
    for upper, label in RISK_BANDS:
        expr = F.when(m < F.lit(upper), F.lit(label)) if expr is None else expr.when(m < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(RISK_TOP))
