"""DuckDB statements for the reading-level jobs, used as independent tests.

``READINGS`` is a common table expression that flattens ``meter_documents``
the way the readings are defined: one row per line with a non-empty
property list, the first non-null value of each name, the null tokens
removed, plain decimals (and ``NaN``) as doubles and ISO period text read as
UTC.
"""

from __future__ import annotations

from lampyris.config import EXTRA_TEXT, IDENTIFIERS, MEASURES

_TEXT = IDENTIFIERS + EXTRA_TEXT
_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _ts(text: str) -> str:
    return (f"CASE WHEN NOT regexp_matches({text}, '{_SHAPE}') THEN NULL "
            f"WHEN regexp_matches({text}, '{_OFFSET}') "
            f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) "
            f"ELSE TRY_CAST({text} AS TIMESTAMP) END")


def _pick(name: str) -> str:
    return f"list_filter(line.property, lambda p: p.name = '{name}' AND p.val IS NOT NULL)[1].val AS \"{name}\""


def _clean(name: str) -> str:
    return f"CASE WHEN \"{name}\" IN ('', 'null') THEN NULL ELSE \"{name}\" END"


def _measure(name: str) -> str:
    return (f"CASE WHEN regexp_matches(\"{name}\", '{_DECIMAL}') THEN CAST(\"{name}\" AS DOUBLE) "
            f"WHEN \"{name}\" = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS \"{name}\"")


def readings_cte(extra_doc_cols: str = "") -> str:
    picks = ",\n      ".join(_pick(n) for n in _TEXT + MEASURES)
    ids = ", ".join(f"{_clean(n)} AS \"{n}\"" for n in IDENTIFIERS)
    extra = ", ".join(f"{_clean(n)} AS \"{n}\"" for n in EXTRA_TEXT)
    measures = ",\n      ".join(_measure(n) for n in MEASURES)
    return f"""
_doc_lines AS (
  SELECT doc_id{extra_doc_cols}, UrbanDataset."values".line AS arr,
         generate_subscripts(UrbanDataset."values".line, 1) AS i
  FROM meter_documents
),
_lines AS (
  SELECT doc_id{extra_doc_cols}, CAST(i - 1 AS INTEGER) AS line_no, arr[i] AS line
  FROM _doc_lines WHERE len(arr[i].property) > 0
),
_picked AS (
  SELECT doc_id{extra_doc_cols}, line_no,
      line.coordinates.latitude AS latitude, line.coordinates.longitude AS longitude,
      line.coordinates.height AS height,
      line.period.start_ts AS start_text, line.period.end_ts AS end_text,
      {picks}
  FROM _lines
),
readings AS (
  SELECT doc_id, line_no, latitude, longitude, height,
      {_ts('start_text')} AS start_ts, {_ts('end_text')} AS end_ts,
      {ids},
      {measures},
      {extra},
      CAST(month({_ts('start_text')}) AS INTEGER) AS month,
      start_text, end_text{extra_doc_cols}
  FROM _picked
)"""


READING_COLUMNS = ", ".join(
    ["doc_id", "line_no", "latitude", "longitude", "height", "start_ts", "end_ts"]
    + [f'"{n}"' for n in IDENTIFIERS + MEASURES + EXTRA_TEXT] + ["month"])

LOAD_READINGS = f"WITH {readings_cte()}\nSELECT {READING_COLUMNS} FROM readings"

TOWNS = """
towns_coded AS (
  SELECT istat,
         CASE WHEN regexp_matches(istat, '^[0-9]+$') THEN TRY_CAST(istat AS BIGINT) END AS istat_code,
         town_name, province, population, surface_km2
  FROM towns
)"""

LOAD_TOWNS = f"WITH {TOWNS}\nSELECT * FROM towns_coded"

JOINED = f"""{readings_cte()},
{TOWNS},
joined AS (
  SELECT r.*, t.population,
         CASE WHEN t.population IS NULL OR t.population = 0 THEN NULL
              ELSE r."TotalActiveEnergy" / t.population END AS energy
  FROM readings r JOIN towns_coded t
    ON t.istat_code = CASE WHEN regexp_matches(r."TownCode", '^[0-9]+$')
                           THEN TRY_CAST(r."TownCode" AS BIGINT) END
)"""

MONTHLY_ENERGY = f"""WITH {JOINED}
SELECT "PODID", month, sum(energy) AS energy_sum, avg(energy) AS energy_mean, count(*) AS readings
FROM joined WHERE month IS NOT NULL GROUP BY "PODID", month"""

DISTINCT_MONTHS = f"""WITH {JOINED}
SELECT month, count(*) AS rows FROM joined WHERE month IS NOT NULL GROUP BY month ORDER BY month"""

MONTH_COVERAGE = f"""WITH {JOINED},
m AS (SELECT count(DISTINCT month) AS total FROM joined WHERE month IS NOT NULL)
SELECT "PODID", count(DISTINCT month) AS months, (SELECT total FROM m) AS total_months,
       count(DISTINCT month) = (SELECT total FROM m) AS complete
FROM joined WHERE month IS NOT NULL AND "PODID" IS NOT NULL GROUP BY "PODID" """


MONTHLY_ENERGY_CHANGE = f"""WITH {JOINED},
m AS (SELECT "PODID", month, sum(energy) AS energy_sum FROM joined
      WHERE month IS NOT NULL AND "PODID" IS NOT NULL GROUP BY "PODID", month)
SELECT "PODID", month, energy_sum,
       lag(month) OVER w AS prev_month, lag(energy_sum) OVER w AS prev_energy_sum,
       energy_sum - lag(energy_sum) OVER w AS change,
       CASE WHEN lag(energy_sum) OVER w <> 0
            THEN (energy_sum - lag(energy_sum) OVER w) / abs(lag(energy_sum) OVER w) END AS relative_change
FROM m WINDOW w AS (PARTITION BY "PODID" ORDER BY month)"""

POD_MISSING_MONTHS = f"""WITH {JOINED},
every AS (SELECT DISTINCT month FROM joined WHERE month IS NOT NULL),
per AS (SELECT "PODID", list(DISTINCT month) AS have FROM joined
        WHERE month IS NOT NULL AND "PODID" IS NOT NULL GROUP BY "PODID")
SELECT "PODID", len(have) AS months, (SELECT count(*) FROM every) - len(have) AS missing,
       list_sort(list_filter((SELECT list(month) FROM every), lambda x: NOT list_contains(have, x))) AS missing_months
FROM per WHERE len(have) < (SELECT count(*) FROM every)"""

def _features(required: str | None) -> str:
    sums = ", ".join(f"max(energy_sum) FILTER (WHERE month = {m}) AS \"TotalActiveEnergy_sum_{m}\""
                     for m in range(1, 13))
    means = ", ".join(f"max(energy_mean) FILTER (WHERE month = {m}) AS \"TotalActiveEnergy_mean_{m}\""
                      for m in range(1, 13))
    if required is None:
        keep = ("(SELECT count(*) FROM monthly WHERE \"PODID\" = g.\"PODID\") = "
                "(SELECT count(DISTINCT month) FROM monthly)")
    else:
        keep = (f"(SELECT count(*) FROM monthly WHERE \"PODID\" = g.\"PODID\" AND month IN ({required})) = "
                f"{len(required.split(','))}")
    return f"""WITH {JOINED},
monthly AS (
  SELECT "PODID", month, sum(energy) AS energy_sum, avg(energy) AS energy_mean
  FROM joined WHERE month IS NOT NULL GROUP BY "PODID", month
)
SELECT "PODID", {sums}, {means}
FROM monthly g WHERE "PODID" IS NOT NULL AND {keep}
GROUP BY "PODID" """


BUILD_FEATURES = _features(None)
BUILD_FEATURES_REQUIRED_MONTHS = _features(",".join(str(m) for m in range(1, 13)))

UNMATCHED_TOWN_CODES = f"""WITH {readings_cte()},
{TOWNS}
SELECT "TownCode", count(*) AS readings, count(DISTINCT "PODID") AS pods
FROM readings r
WHERE NOT EXISTS (
  SELECT 1 FROM towns_coded t
  WHERE t.istat_code = CASE WHEN regexp_matches(r."TownCode", '^[0-9]+$')
                            THEN TRY_CAST(r."TownCode" AS BIGINT) END)
GROUP BY "TownCode" """

TOWNS_KEY_CHECK = """
SELECT istat, count(*) AS rows,
       count(DISTINCT (istat, town_name, province, population, surface_km2)) AS distinct_rows,
       count(DISTINCT population) AS populations,
       count(*) FILTER (WHERE population IS NULL OR population = 0) AS bad_population
FROM towns GROUP BY istat
HAVING count(*) > 1 OR count(*) FILTER (WHERE population IS NULL OR population = 0) > 0"""

UNPARSEABLE_PERIODS = f"""WITH {readings_cte()}
SELECT doc_id, line_no, "PODID", start_text, end_text
FROM readings WHERE start_ts IS NULL OR end_ts IS NULL"""

DUPLICATE_READINGS = f"""WITH {readings_cte()}
SELECT "PODID", start_ts, end_ts, count(*) AS copies, count(DISTINCT doc_id) AS documents,
       count(DISTINCT "TotalActiveEnergy") AS energy_values,
       count(DISTINCT "TotalActiveEnergy") > 1 AS conflicting
FROM readings WHERE "PODID" IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
GROUP BY "PODID", start_ts, end_ts HAVING count(*) > 1"""

DEDUPE_READINGS = f"""WITH {readings_cte(', received_at')}
SELECT {READING_COLUMNS}, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY "PODID", start_ts, end_ts
                               ORDER BY received_at DESC, doc_id DESC, line_no ASC) AS rn
  FROM readings WHERE "PODID" IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
) WHERE rn = 1"""

POD_POSITIONS = f"""WITH {readings_cte()}
SELECT "PODID", count(*) AS readings,
       count(DISTINCT (latitude, longitude)) FILTER (
         WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)) AS positions,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing,
       count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero,
       count(DISTINCT height) AS heights
FROM readings WHERE "PODID" IS NOT NULL GROUP BY "PODID" """

PANEL_MONTHLY_ENERGY = f"""WITH {readings_cte()}
SELECT "ElectricPanelID", CAST(year(start_ts) AS INTEGER) AS year, CAST(month(start_ts) AS INTEGER) AS month,
       sum("TotalActiveEnergy") AS energy, count(*) AS readings, count(DISTINCT "PODID") AS pods
FROM readings WHERE "ElectricPanelID" IS NOT NULL AND start_ts IS NOT NULL
GROUP BY ALL"""

TOWN_MONTHLY_ENERGY = f"""WITH {readings_cte()},
{TOWNS},
pairs AS (SELECT DISTINCT istat_code, istat FROM towns_coded WHERE istat_code IS NOT NULL),
pops AS (SELECT istat, max(population) AS population FROM towns_coded WHERE istat_code IS NOT NULL GROUP BY istat),
g AS (
  SELECT p.istat, CAST(year(r.start_ts) AS INTEGER) AS year, CAST(month(r.start_ts) AS INTEGER) AS month,
         sum(r."TotalActiveEnergy") AS energy, count(*) AS readings, count(DISTINCT r."PODID") AS pods
  FROM readings r JOIN pairs p
    ON p.istat_code = CASE WHEN regexp_matches(r."TownCode", '^[0-9]+$') THEN TRY_CAST(r."TownCode" AS BIGINT) END
  WHERE r.start_ts IS NOT NULL GROUP BY ALL
)
SELECT g.*, pops.population,
       CASE WHEN pops.population IS NULL OR pops.population = 0 THEN NULL ELSE energy / pops.population END AS per_capita
FROM g LEFT JOIN pops USING (istat)"""

MEASURE_CAST_FAILURES = f"""WITH {readings_cte().replace("_picked AS (", "picked_raw AS (", 1).split("readings AS (")[0].rstrip().rstrip(",")}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure,
       count(*) FILTER (WHERE "{m}" IS NULL) AS absent,
       count(*) FILTER (WHERE "{m}" IN ('', 'null')) AS null_token,
       count(*) FILTER (WHERE "{m}" IS NOT NULL AND "{m}" NOT IN ('', 'null', 'NaN')
                          AND NOT regexp_matches("{m}", '{_DECIMAL}')) AS not_numeric,
       count(*) FILTER (WHERE "{m}" = 'NaN') AS nan,
       count(*) FILTER (WHERE regexp_matches("{m}", '{_DECIMAL}')) AS valid
FROM picked_raw""" for m in MEASURES)

_AGREE = "(abs({a} - ({b})) <= 0.01 + 0.01 * greatest(abs({a}), abs({b})))"
_FACTORS = " AND ".join(
    _AGREE.format(a=f"k.Phase{p}ActivePower", b=f"k.Phase{p}PowerFactor * k.Phase{p}ApparentPower") for p in (1, 2, 3))
_CHECKED = ["TotalActiveEnergy", "TotalActivePower"] + [
    f"Phase{p}{m}" for p in (1, 2, 3) for m in ("ActivePower", "PowerFactor", "ApparentPower")]
_KNOWN = ", ".join(f"CASE WHEN NOT isnan({m}) THEN {m} END AS {m}" for m in _CHECKED)

VALIDATE_READINGS = f"""WITH {readings_cte()},
known AS (SELECT doc_id, line_no, "PODID", start_ts, TotalActiveEnergy AS energy,
                 (epoch_us(end_ts) - epoch_us(start_ts)) / 3.6e9 AS hours, {_KNOWN} FROM readings),
checked AS (
  SELECT k.*, {_AGREE.format(a="k.TotalActiveEnergy", b="k.TotalActivePower * k.hours")} AS energy_ok,
         {_AGREE.format(a="k.TotalActivePower", b="k.Phase1ActivePower + k.Phase2ActivePower + k.Phase3ActivePower")} AS power_ok,
         {_FACTORS} AS factor_ok
  FROM known k WHERE true)
SELECT doc_id, line_no, "PODID", start_ts, energy AS "TotalActiveEnergy", energy_ok, power_ok, factor_ok,
       coalesce(energy_ok AND power_ok AND factor_ok, true) AS trusted FROM checked"""

INSPECTION_LIST = f"""WITH {readings_cte()},
runs AS (SELECT insertion_time AS t, row_number() OVER (ORDER BY insertion_time DESC) AS back
         FROM (SELECT DISTINCT insertion_time FROM flag_history)),
flags AS (SELECT DISTINCT "PODID" AS pod, back, t FROM flag_history JOIN runs ON insertion_time = t),
-- The streak ends before the first run, going back, that does not flag the POD.
streaks AS (SELECT pod, min(t) AS since, count(*) AS n FROM flags f
            WHERE back = (SELECT count(*) FROM flags g WHERE g.pod = f.pod AND g.back <= f.back) GROUP BY pod),
places AS (SELECT "PODID" AS pod, latitude, longitude,
                  row_number() OVER (PARTITION BY "PODID" ORDER BY start_ts DESC, doc_id DESC, line_no) AS nth
           FROM readings WHERE start_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
             AND NOT (latitude = 0 AND longitude = 0)),
seen AS (SELECT "PODID" AS pod, max(start_ts) AS last_reading,
                list_sort(list(DISTINCT "ElectricPanelID") FILTER (WHERE "ElectricPanelID" IS NOT NULL)) AS panels
         FROM readings GROUP BY 1)
SELECT s.pod AS "PODID", s.since AS flagged_since, s.n AS runs_in_row, coalesce(r.panels, []) AS panels,
       r.last_reading, p.latitude, p.longitude
FROM streaks s LEFT JOIN seen r ON r.pod = s.pod LEFT JOIN places p ON p.pod = s.pod AND p.nth = 1"""

DOCUMENT_VALIDITY = """
WITH d AS (SELECT * FROM meter_documents),
l AS (SELECT unnest(UrbanDataset."values".line) AS line FROM meter_documents)
SELECT (SELECT count(*) FROM d) AS documents,
       (SELECT count(*) FROM d WHERE UrbanDataset IS NULL OR UrbanDataset."values" IS NULL) AS null_values,
       (SELECT count(*) FROM d WHERE UrbanDataset."values" IS NOT NULL AND UrbanDataset."values".line IS NULL) AS null_line,
       (SELECT count(*) FROM d WHERE len(UrbanDataset."values".line) = 0) AS empty_line,
       (SELECT count(*) FROM l) AS lines,
       (SELECT count(*) FROM l WHERE line.property IS NULL OR len(line.property) = 0) AS lines_without_properties,
       (SELECT count(*) FROM l WHERE len(line.property) > 0) AS readings,
       (SELECT count(*) FROM d) - (SELECT count(*) FROM (SELECT DISTINCT * FROM d)) AS duplicate_rows"""

PROPERTY_NAME_INVENTORY = """
WITH l AS (SELECT row_number() OVER () AS line_id, line
           FROM (SELECT unnest(UrbanDataset."values".line) AS line FROM meter_documents)),
p AS (SELECT line_id, unnest(line.property) AS prop FROM l),
per_line AS (SELECT line_id, prop.name AS name, count(*) AS occ, count(*) FILTER (WHERE prop.val IS NULL) AS nulls
             FROM p WHERE prop.name IS NOT NULL GROUP BY line_id, prop.name)
SELECT name, count(*) AS lines, sum(occ) AS occurrences, count(*) FILTER (WHERE occ > 1) AS repeated_lines,
       sum(nulls) AS null_vals
FROM per_line GROUP BY name"""
