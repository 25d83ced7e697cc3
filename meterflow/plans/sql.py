"""Reference SQL shared by the per-report SQL texts.

Each report in the plans modules carries a DuckDB SQL text that states what
it returns over the landed tables, registered as views ``meter_readings``,
``site_registry`` and ``landing_files``.  The tests run both and compare.
The fragments below are the common derived tables, written once.
"""

# Strict two-layout parse of AESTTime as a SQL expression.
PARSED_TIME = """
  CASE
    WHEN regexp_full_match(AESTTime, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(AESTTime, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(AESTTime, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN try_strptime(AESTTime, '%d/%m/%Y %H:%M:%S')
  END"""

# Site id from the file URI: last '/' segment up to its first dot.
SITE_ID = "split_part(regexp_extract(source_file_name, '[^/]*$'), '.', 1)"

# Job unit rule.
JOB_KWH = "CASE WHEN Unit = 'Mwh' THEN Quantity * 1000 ELSE Quantity END"
JOB_UNIT = "CASE WHEN Unit = 'Mwh' THEN 'Kwh' ELSE Unit END"

# Canonical unit rule.
NORMAL_UNIT = "lower(trim(Unit, ' \t\n\r' || chr(12) || chr(11)))"
CANONICAL_KWH = f"""CASE {NORMAL_UNIT}
    WHEN 'wh' THEN Quantity * 0.001 WHEN 'kwh' THEN Quantity * 1.0
    WHEN 'mwh' THEN Quantity * 1000.0 END"""

CLEAN_READINGS = f"""
SELECT nmi_id, aest_time,
       arg_max(kwh, (source_file_name, line_no)) AS kwh,
       max(source_file_name) AS source_file_name,
       arg_max(line_no, (source_file_name, line_no)) AS line_no
FROM (
  SELECT {SITE_ID} AS nmi_id, {PARSED_TIME} AS aest_time,
         {CANONICAL_KWH} AS kwh, source_file_name, line_no
  FROM meter_readings)
WHERE aest_time IS NOT NULL AND kwh IS NOT NULL
GROUP BY nmi_id, aest_time"""

REGISTRY_RESOLVED = """
SELECT Nmi, min(State) AS State,
       min(CASE WHEN Interval > 0 THEN Interval END) AS Interval,
       count(*) AS registry_rows,
       count(DISTINCT (State, Interval)) > 1 AS conflicting
FROM site_registry GROUP BY Nmi"""


def with_clean(body: str, *, registry: bool = False) -> str:
    """Prefix a query body with ``clean`` (and ``reg``) common table expressions."""
    ctes = [f"clean AS ({CLEAN_READINGS})"]
    if registry:
        ctes.append(f"reg AS ({REGISTRY_RESOLVED})")
    return "WITH " + ",\n".join(ctes) + "\n" + body


def operating_rule(source: str, keys: list[str], value: str, hour: str = "hour") -> str:
    """The operating-hours rule over ``source`` (one row per group and hour).

    Active hours are listed twice (``h`` and ``h + 24``) so that runs across
    midnight become plain runs; only runs starting before 24 count.
    """
    k = ", ".join(keys)
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in keys)
    return f"""
WITH p AS ({source})
, g AS (SELECT {k}, min({value}) AS base, max({value}) AS peak, count({value}) AS n
        FROM p GROUP BY {k})
, act AS (SELECT a.*, a.{hour} AS h FROM p a JOIN g b ON {on}
          WHERE b.n > 0 AND NOT (round(b.peak - b.base, 9) <= round(0.2 * abs(b.peak), 9))
            AND round(a.{value}, 9) > round(b.base + 0.5 * (b.peak - b.base), 9))
, dbl AS (SELECT {k}, h FROM act UNION ALL SELECT {k}, h + 24 FROM act)
, isl AS (SELECT {k}, h, h - row_number() OVER (PARTITION BY {k} ORDER BY h) AS grp FROM dbl)
, runs AS (SELECT {k}, min(h) AS s, count(*) AS len FROM isl GROUP BY {k}, grp)
, best AS (SELECT {k}, arg_max(s, (len, -s)) AS s, max(len) AS len FROM runs WHERE s < 24
           GROUP BY {k})
SELECT {", ".join("a." + c for c in keys)},
       CASE WHEN a.n = 0 THEN 'no_data' WHEN round(a.peak - a.base, 9) <= round(0.2 * abs(a.peak), 9) THEN 'flat'
            ELSE 'ok' END AS status,
       CAST(b.s AS INTEGER) AS open_hour, CAST((b.s + b.len) % 24 AS INTEGER) AS close_hour,
       CAST(b.len AS INTEGER) AS hours_open, CAST(a.n AS INTEGER) AS hours_observed
FROM g a LEFT JOIN best b ON {on}"""
