"""Building blocks for the reference SQL that states what reports return.

The reference SQL is written for DuckDB over the raw tables registered as views
under their own names (``weather_obs``, ``locations``, ...). It restates each
report's rules independently of the Spark code, with integer arithmetic for
exact sums and half-up rounding, so tests can compare the two.
"""

from __future__ import annotations

# DuckDB: the white-space characters removed by trimming.
WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# DuckDB: English month names and month ordinals, indexed by month number.
MONTH_NAMES_LIST = ("['January','February','March','April','May','June','July','August',"
                    "'September','October','November','December']")
ORDINALS_LIST = "['1st','2nd','3rd','4th','5th','6th','7th','8th','9th','10th','11th','12th']"


def micro(x: str) -> str:
    """DuckDB: a DOUBLE as an exact HUGEINT count of millionths."""
    return f"CAST(round({x} * 1000000) AS HUGEINT)"


def round_ratio(num: str, den: str, scale: int = 2) -> str:
    """DuckDB: num / den (HUGEINT) rounded half away from zero to ``scale`` decimals, as DOUBLE."""
    f = 10 ** scale
    return (f"(CASE WHEN {den} = 0 THEN NULL ELSE sign({num}) * "
            f"((abs({num}) * {f} * 2 + {den}) // ({den} * 2)) END / {float(f)})")


def micro_mean_rounded(sum_micro: str, n: str, scale: int = 2) -> str:
    """DuckDB: the mean of values summed in millionths, rounded half up to ``scale`` decimals."""
    return round_ratio(sum_micro, f"({n}) * 1000000", scale)


def fixed2(x: str) -> str:
    """DuckDB: a 2-decimal DOUBLE as text with exactly two decimals."""
    return f"printf('%.2f', {x})"


# DuckDB: every raw feed record with its id and date readings (id_read, obs_date).
FEED_READINGS_SQL = f"""
SELECT r.*,
  CASE WHEN regexp_full_match(trim(r.location_id, {WS}), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(r.location_id, {WS}) AS INTEGER) END AS id_read,
  CASE WHEN p.y >= 1 THEN least(make_date(p.y, p.m, 1) + (p.d - 1), last_day(make_date(p.y, p.m, 1))) END
    AS obs_date
FROM weather_obs r, LATERAL (
  SELECT
    CASE WHEN s.a BETWEEN 1 AND 12 AND s.b BETWEEN 1 AND 31 THEN s.a
         WHEN s.b BETWEEN 1 AND 12 AND s.a BETWEEN 1 AND 31 THEN s.b
         WHEN s.im BETWEEN 1 AND 12 AND s.id BETWEEN 1 AND 31 THEN s.im END AS m,
    CASE WHEN s.a BETWEEN 1 AND 12 AND s.b BETWEEN 1 AND 31 THEN s.b
         WHEN s.b BETWEEN 1 AND 12 AND s.a BETWEEN 1 AND 31 THEN s.a
         WHEN s.im BETWEEN 1 AND 12 AND s.id BETWEEN 1 AND 31 THEN s.id END AS d,
    CASE WHEN (s.a BETWEEN 1 AND 12 AND s.b BETWEEN 1 AND 31)
           OR (s.b BETWEEN 1 AND 12 AND s.a BETWEEN 1 AND 31) THEN s.y
         WHEN s.im BETWEEN 1 AND 12 AND s.id BETWEEN 1 AND 31 THEN s.iy END AS y
  FROM (SELECT
    TRY_CAST(regexp_extract(t, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', 1) AS INTEGER) AS a,
    TRY_CAST(regexp_extract(t, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', 2) AS INTEGER) AS b,
    TRY_CAST(regexp_extract(t, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', 3) AS INTEGER) AS y,
    TRY_CAST(regexp_extract(t, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})$', 1) AS INTEGER) AS iy,
    TRY_CAST(regexp_extract(t, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})$', 2) AS INTEGER) AS im,
    TRY_CAST(regexp_extract(t, '^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})$', 3) AS INTEGER) AS id
    FROM (SELECT trim(r.date, {WS}) AS t)) s) p
"""


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_MEASURES = [
    "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
    "apparent_temperature_max", "apparent_temperature_min", "apparent_temperature_mean",
    "daylight_duration", "sunshine_duration", "precipitation_sum", "rain_sum", "precipitation_hours",
    "wind_speed_10m_max", "wind_gusts_10m_max", "wind_direction_10m_dominant",
    "shortwave_radiation_sum", "et0_fao_evapotranspiration",
]

# DuckDB: curated rows (id and date both read), with calendar parts and NaN-free measures.
CURATED_SQL = (
    "SELECT id_read AS location_id, obs_date, CAST(year(obs_date) AS INTEGER) AS year, "
    "CAST(month(obs_date) AS INTEGER) AS month, CAST(dayofyear(obs_date) AS INTEGER) AS day_of_year, "
    "CAST((dayofyear(obs_date) - 1) // 7 + 1 AS INTEGER) AS week_of_year, weather_code, "
    + ", ".join(f"{nan_null(m)} AS {m}" for m in _MEASURES)
    + ", sunrise, sunset, src_file, src_line, loaded_at "
    f"FROM ({FEED_READINGS_SQL}) WHERE id_read IS NOT NULL AND obs_date IS NOT NULL"
)

# DuckDB: the station dimension (first registry line wins per integer id; names trimmed).
STATIONS_SQL = f"""
SELECT location_id, district, latitude, longitude, elevation, utc_offset_seconds, timezone FROM (
  SELECT TRY_CAST(trim(location_id, {WS}) AS INTEGER) AS location_id, trim(city_name, {WS}) AS district,
    latitude, longitude, elevation, utc_offset_seconds, timezone,
    row_number() OVER (PARTITION BY TRY_CAST(trim(location_id, {WS}) AS INTEGER)
                       ORDER BY src_file, src_line) AS rn
  FROM locations WHERE regexp_full_match(trim(location_id, {WS}), '[+-]?[0-9]+')
) WHERE rn = 1
"""

# DuckDB: the district of a station id column ``{id}`` given a joined stations alias ``s``.
DISTRICT_OF = "CASE WHEN s.district IS NULL THEN 'Unknown_' || CAST({id} AS VARCHAR) ELSE s.district END"


def standard_date(t: str) -> str:
    """DuckDB: the standard date reading of a trimmed text expression ``t``."""
    slashed = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
    dashed = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$'"
    a, b, y = (f"TRY_CAST(regexp_extract({t}, {slashed}, {i}) AS INTEGER)" for i in (1, 2, 3))
    iy, im, iday = (f"TRY_CAST(regexp_extract({t}, {dashed}, {i}) AS INTEGER)" for i in (1, 2, 3))
    mf = f"({a} BETWEEN 1 AND 12 AND {b} BETWEEN 1 AND 31)"
    df = f"({b} BETWEEN 1 AND 12 AND {a} BETWEEN 1 AND 31)"
    iso = f"({im} BETWEEN 1 AND 12 AND {iday} BETWEEN 1 AND 31)"
    month = f"CASE WHEN {mf} THEN {a} WHEN {df} THEN {b} WHEN {iso} THEN {im} END"
    day = f"CASE WHEN {mf} THEN {b} WHEN {df} THEN {a} WHEN {iso} THEN {iday} END"
    year = f"CASE WHEN {mf} OR {df} THEN {y} WHEN {iso} THEN {iy} END"
    first = f"make_date({year}, {month}, 1)"
    return f"CASE WHEN ({year}) >= 1 THEN least({first} + (({day}) - 1), last_day({first})) END"


def finite_number(x: str) -> str:
    """DuckDB: text as a finite decimal number after trimming, else NULL."""
    t = f"trim({x}, {WS})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")


def integer_text(x: str) -> str:
    """DuckDB: text as an INTEGER when it is a base-10 integer after trimming, else NULL."""
    t = f"trim({x}, {WS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"
