"""DuckDB statements stating what the jobs return, as an independent check.

Each statement runs over the input tables registered as views under their own
names (``workbook_files``, ``report_rows``, ``vocabulary``, ``report_specs``,
``report_requests``) and gives the rows a job returns, in any order unless the
job has a position column.  The statements are written from the rules the jobs
follow, not from the Spark code, so the two can be compared.
"""

from __future__ import annotations

from .functions.normalize import DEFAULT_HOMONYMS
from .operators.reports import PACK_KEYS
from .releases import (
    FACT_COLUMNS,
    CATEGORICAL_COLUMNS,
    MEASURE_COLUMNS,
    NEW_ONLY_COLUMNS,
    NEW_RELEASE,
    OLD_RELEASE,
    SHEET_COLUMNS,
    sheet_columns,
)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _list(values) -> str:
    return "[" + ", ".join(_q(v) for v in values) + "]"


LABEL = r"^([^(]*)(?: \(([0-9]{4})\))?$"


def _name(label: str) -> str:
    return f"CASE WHEN regexp_full_match({label}, {_q(LABEL)}) THEN regexp_extract({label}, {_q(LABEL)}, 1) END"


def _number(label: str) -> str:
    return f"CASE WHEN regexp_full_match({label}, {_q(LABEL)}) THEN nullif(regexp_extract({label}, {_q(LABEL)}, 2), '') END"


def _resolved(label: str) -> str:
    homonyms = ", ".join(_q(h) for h in DEFAULT_HOMONYMS)
    return f"CASE WHEN {_name(label)} IN ({homonyms}) THEN {_name(label)} || ' (' || {_number(label)} || ')' ELSE {_name(label)} END"


def _row_ok(release: str) -> str:
    """A row passes the checks of the release given by the SQL expression ``release``."""
    parts = [
        "(year IS NULL OR year BETWEEN -32768 AND 32767)",
        "(year_month IS NULL OR regexp_matches(right(year_month, 2), '^[+-]?[0-9]+$'))",
    ]
    for c in CATEGORICAL_COLUMNS:
        parts.append(
            f"({c} IS NULL OR EXISTS (SELECT 1 FROM vocabulary v WHERE v.column_name = {_q(c)} "
            f"AND v.value = {c} AND v.since_release <= {release}))"
        )
    return "(" + " AND ".join(parts) + ")"


def _header_release(header: str) -> str:
    new = _list(sorted(sheet_columns(NEW_RELEASE)))
    old = _list(sorted(sheet_columns(OLD_RELEASE)))
    return (
        f"CASE WHEN list_sort(list_distinct({header})) = {new} THEN {_q(NEW_RELEASE)} "
        f"WHEN list_sort(list_distinct({header})) = {old} THEN {_q(OLD_RELEASE)} END"
    )


def _fact_select(release: str) -> str:
    cols = []
    for c in FACT_COLUMNS:
        if c == "year":
            cols.append("CAST(year AS SMALLINT) AS year")
        elif c == "month":
            cols.append("CAST(CAST(right(year_month, 2) AS INTEGER) AS TINYINT) AS month")
        elif c == "municipality_name":
            cols.append(f"{_resolved('municipality_name')} AS municipality_name")
        elif c == "municipality_number":
            cols.append(f"{_number('municipality_name')} AS municipality_number")
        elif c in NEW_ONLY_COLUMNS:
            cols.append(f"CASE WHEN {release} = {_q(OLD_RELEASE)} THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}")
        elif c in MEASURE_COLUMNS:
            cols.append(f"CAST({c} AS DOUBLE) AS {c}")
        else:
            cols.append(c)
    return ", ".join(cols)


SCANNED = r"""scanned AS (
  SELECT * FROM workbook_files
  WHERE regexp_matches(path, '\.xlsx$')
    AND NOT regexp_matches(path, '(^|/)[_.]')
    AND NOT regexp_matches(path, '(^|/)~\$[^/]*$')
)"""

SCAN = f"""{SCANNED},
scan AS (
  SELECT DISTINCT ON (r.file_id, r.sheet_row) r.*, s.path AS path
  FROM report_rows r JOIN scanned s ON r.file_id = s.file_id
)"""

FACTS_CTE = f"""{SCAN},
files AS (SELECT file_id, {_header_release('header')} AS release FROM scanned),
frows AS (SELECT scan.*, files.release FROM scan JOIN files USING (file_id) WHERE files.release IS NOT NULL),
checked AS (SELECT *, {_row_ok('release')} AS ok FROM frows),
good AS (SELECT file_id FROM checked GROUP BY file_id HAVING bool_and(ok)),
facts AS (SELECT {_fact_select('release')} FROM checked WHERE file_id IN (SELECT file_id FROM good))"""


def _facts_for(release: str) -> str:
    return f"""{SCAN},
files AS (SELECT file_id FROM scanned WHERE list_sort(list_distinct(header)) = {_list(sorted(sheet_columns(release)))}),
checked AS (SELECT *, {_row_ok(_q(release))} AS ok FROM scan WHERE file_id IN (SELECT file_id FROM files)),
good AS (SELECT file_id FROM checked GROUP BY file_id HAVING bool_and(ok)),
facts AS (SELECT {_fact_select(_q(release))} FROM checked WHERE file_id IN (SELECT file_id FROM good))"""


FACTS = f"WITH {FACTS_CTE}\nSELECT * FROM facts"

FACTS_OF_NEW_RELEASE = f"WITH {_facts_for(NEW_RELEASE)}\nSELECT * FROM facts"

MUNICIPALITY_FACTS = f"WITH {FACTS_CTE}\nSELECT * FROM facts WHERE municipality_name = 'Skjærvik'"

_STANDARD = {
    "energy_total": (["municipality_name", "vessel_type", "municipality_voyage_type", "year"], "sum_kwh"),
    "energy_by_phase": (["municipality_name", "vessel_type", "municipality_voyage_type", "year", "phase"], "sum_kwh"),
    "energy_by_gt": (["municipality_name", "vessel_type", "municipality_voyage_type", "year", "gt_group"], "sum_kwh"),
    "energy_by_voyage_type": (["municipality_name", "vessel_type", "year", "voyage_type"], "sum_kwh"),
}
for _gas, _measure in [("fuel", "sum_fuel"), ("co2", "sum_co2"), ("ch4", "sum_ch4"), ("n2o", "sum_n2o"), ("co2e", "sum_co2e")]:
    _STANDARD[f"{_gas}_total"] = (["municipality_name", "vessel_type", "municipality_voyage_type", "year"], _measure)
    _STANDARD[f"{_gas}_by_phase"] = (
        ["municipality_name", "vessel_type", "municipality_voyage_type", "year", "phase"],
        _measure,
    )
    _STANDARD[f"{_gas}_by_gt"] = (
        ["municipality_name", "vessel_type", "municipality_voyage_type", "year", "gt_group"],
        _measure,
    )


def _report(keys, measure, where: str = "") -> str:
    k = ", ".join(keys)
    return f"WITH {FACTS_CTE}\nSELECT {k}, COALESCE(SUM({measure}), 0.0) AS {measure} FROM facts {where} GROUP BY {k}"


STANDARD_REPORTS = {name: _report(keys, measure) for name, (keys, measure) in _STANDARD.items()}

MUNICIPALITY_ENERGY = _report(_STANDARD["energy_total"][0], "sum_kwh", "WHERE municipality_name = 'Skjærvik'")

WORKBOOK_SCAN = f"WITH {SCAN}\nSELECT file_id, path, sheet_row, {', '.join(SHEET_COLUMNS)} FROM scan"

RELEASE_DETECTION = f"WITH {SCANNED}\nSELECT file_id, path, {_header_release('header')} AS release FROM scanned"


def _differences(release: str) -> str:
    expected = _list(sorted(sheet_columns(release)))
    return (
        f"SELECT {_q(release)} AS release, file_id, path, "
        f"list_sort(list_filter({expected}, lambda x: NOT list_contains(header, x))) AS missing, "
        f"list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains({expected}, x)))) AS extra "
        f"FROM scanned WHERE list_sort(list_distinct(header)) <> {expected}"
    )


HEADER_DIFFERENCES = f"WITH {SCANNED}\n{_differences(OLD_RELEASE)}\nUNION ALL\n{_differences(NEW_RELEASE)}"

NORMALIZED_ROWS = (
    f"WITH {SCAN}\nSELECT file_id, sheet_row, {_fact_select(_q(NEW_RELEASE))} FROM scan WHERE {_row_ok(_q(NEW_RELEASE))}"
)

MONTHS = f"""WITH {SCAN}
SELECT file_id, sheet_row, year_month, CAST(CAST(right(year_month, 2) AS INTEGER) AS TINYINT) AS month
FROM scan WHERE year_month IS NULL OR regexp_matches(right(year_month, 2), '^[+-]?[0-9]+$')"""

LABEL_SPLIT = f"""WITH {SCAN}, labels AS (SELECT DISTINCT municipality_name AS label FROM scan WHERE municipality_name IS NOT NULL)
SELECT label, {_name('label')} AS municipality_name, {_number('label')} AS municipality_number FROM labels"""

HOMONYMS_RESOLVED = f"""WITH {SCAN},
pairs AS (SELECT DISTINCT {_name('municipality_name')} AS n, {_number('municipality_name')} AS k FROM scan WHERE municipality_name IS NOT NULL)
SELECT n AS municipality_name, k AS municipality_number,
  CASE WHEN n IN ({', '.join(_q(h) for h in DEFAULT_HOMONYMS)}) THEN n || ' (' || k || ')' ELSE n END AS resolved_name
FROM pairs"""

DIMENSION_CTE = f"""labels AS (SELECT DISTINCT value, ordinal, since_release FROM vocabulary WHERE column_name = 'municipality_name'),
rels AS (SELECT unnest([{_q(OLD_RELEASE)}, {_q(NEW_RELEASE)}]) AS release),
pairs AS (
  SELECT rels.release, {_resolved('value')} AS municipality_name, coalesce({_number('value')}, '') AS municipality_number, ordinal
  FROM labels JOIN rels ON labels.since_release <= rels.release
),
firsts AS (SELECT release, municipality_name, municipality_number, min(ordinal) AS f FROM pairs GROUP BY ALL),
dimension AS (
  SELECT release, municipality_name, municipality_number,
    CAST(row_number() OVER (PARTITION BY release ORDER BY f, municipality_name, municipality_number) - 1 AS INTEGER) AS position
  FROM firsts
)"""

DIMENSION = f"WITH {DIMENSION_CTE}\nSELECT * FROM dimension"

_UNPIVOT = " UNION ALL ".join(
    f"SELECT {_q(c)} AS column_name, {c} AS value FROM scan WHERE {c} IS NOT NULL" for c in CATEGORICAL_COLUMNS
)

VOCABULARY_CHECK = f"""WITH {SCAN},
vals AS ({_UNPIVOT}),
counts AS (SELECT column_name, value, count(*) AS rows FROM vals GROUP BY ALL),
rels AS (SELECT unnest([{_q(OLD_RELEASE)}, {_q(NEW_RELEASE)}]) AS release)
SELECT rels.release, c.column_name, c.value, c.rows FROM counts c, rels
WHERE NOT EXISTS (SELECT 1 FROM vocabulary v WHERE v.column_name = c.column_name AND v.value = c.value AND v.since_release <= rels.release)"""

DOMAIN_CHECK = f"""WITH {SCAN}, {DIMENSION_CTE},
norm AS (
  SELECT {_resolved('municipality_name')} AS n, {_number('municipality_name')} AS k FROM scan WHERE municipality_name IS NOT NULL
),
vals AS (
  SELECT 'municipality_name' AS column_name, n AS value FROM norm WHERE n IS NOT NULL
  UNION ALL SELECT 'municipality_number', k FROM norm WHERE k IS NOT NULL
),
counts AS (SELECT column_name, value, count(*) AS rows FROM vals GROUP BY ALL)
SELECT * FROM counts c WHERE NOT (
  (c.column_name = 'municipality_name' AND c.value IN (SELECT municipality_name FROM dimension WHERE release = {_q(NEW_RELEASE)} AND municipality_name IS NOT NULL))
  OR (c.column_name = 'municipality_number' AND c.value IN (SELECT municipality_number FROM dimension WHERE release = {_q(NEW_RELEASE)} AND municipality_number <> ''))
)"""

_VERDICTS = f"""{SCAN},
counts AS (SELECT file_id, count(*) AS n FROM report_rows WHERE file_id IN (SELECT file_id FROM scanned) GROUP BY 1),
bad AS (
  SELECT file_id,
    count(DISTINCT CASE WHEN NOT {_row_ok(_q(OLD_RELEASE))} THEN sheet_row END) AS bad_old,
    count(DISTINCT CASE WHEN NOT {_row_ok(_q(NEW_RELEASE))} THEN sheet_row END) AS bad_new
  FROM scan GROUP BY 1
),
rels AS (SELECT unnest([{_q(OLD_RELEASE)}, {_q(NEW_RELEASE)}]) AS release),
verdicts AS (
  SELECT rels.release, s.file_id, s.path,
    CASE
      WHEN list_sort(list_distinct(s.header)) <> (CASE WHEN rels.release = {_q(NEW_RELEASE)} THEN {_list(sorted(sheet_columns(NEW_RELEASE)))} ELSE {_list(sorted(sheet_columns(OLD_RELEASE)))} END) THEN 'header'
      WHEN coalesce(c.n, 0) = 0 THEN 'empty'
      WHEN coalesce(CASE WHEN rels.release = {_q(NEW_RELEASE)} THEN b.bad_new ELSE b.bad_old END, 0) > 0 THEN 'value'
    END AS reason,
    CAST(coalesce(CASE WHEN rels.release = {_q(NEW_RELEASE)} THEN b.bad_new ELSE b.bad_old END, 0) AS BIGINT) AS bad_rows
  FROM scanned s CROSS JOIN rels LEFT JOIN counts c ON c.file_id = s.file_id LEFT JOIN bad b ON b.file_id = s.file_id
)"""

QUARANTINE = f"WITH {_VERDICTS}\nSELECT release, file_id, path, reason, bad_rows FROM verdicts WHERE reason IS NOT NULL"

REPEATED_ROWS = """WITH per_row AS (SELECT file_id, sheet_row, count(*) AS n FROM report_rows GROUP BY ALL),
per_file AS (SELECT file_id, count(*) AS repeated_rows, sum(n - 1) AS extra_copies FROM per_row WHERE n > 1 GROUP BY 1)
SELECT p.file_id, w.path, CAST(p.repeated_rows AS BIGINT) AS repeated_rows, CAST(p.extra_copies AS BIGINT) AS extra_copies
FROM per_file p LEFT JOIN workbook_files w ON w.file_id = p.file_id"""

MONTH_AUDIT = f"""WITH {SCAN},
kept AS (
  SELECT file_id, sheet_row, CAST(year AS SMALLINT) AS year, year_month,
    CAST(CAST(right(year_month, 2) AS INTEGER) AS TINYINT) AS month
  FROM scan WHERE {_row_ok(_q(NEW_RELEASE))}
),
flagged AS (
  SELECT *, CASE
    WHEN month IS NOT NULL AND month NOT BETWEEN 1 AND 12 THEN 'month'
    WHEN year IS NOT NULL AND year_month IS NOT NULL
      AND (year NOT BETWEEN 0 AND 9999 OR left(year_month, 4) <> lpad(CAST(year AS VARCHAR), 4, '0')) THEN 'year'
  END AS problem FROM kept
)
SELECT * FROM flagged WHERE problem IS NOT NULL"""

_ROW_STRUCT = "struct_pack(" + ", ".join(f"{c} := {c}" for c in ["sheet_row", *SHEET_COLUMNS]) + ")"

DUPLICATE_WORKBOOKS = f"""WITH {SCAN},
sets AS (SELECT file_id, any_value(path) AS path, list({_ROW_STRUCT} ORDER BY sheet_row) AS content FROM scan GROUP BY file_id),
firsts AS (SELECT content, min(file_id) AS original_file_id FROM sets GROUP BY content)
SELECT s.file_id, s.path, f.original_file_id, o.path AS original_path
FROM sets s JOIN firsts f ON s.content IS NOT DISTINCT FROM f.content JOIN sets o ON o.file_id = f.original_file_id
WHERE s.file_id <> f.original_file_id"""

SPEC_VALIDATION = f"""SELECT report_id, reason IS NULL AS valid, reason FROM (
  SELECT report_id, CASE
    WHEN length(sheet_name) > 31 THEN 'sheet_name_too_long'
    WHEN len(list_filter(key_columns, lambda k: NOT list_contains({_list(FACT_COLUMNS)}, k))) > 0
      OR NOT list_contains({_list(FACT_COLUMNS)}, measure) THEN 'unknown_column'
    WHEN list_contains(key_columns, CASE WHEN coalesce(value_name, '') <> '' THEN value_name ELSE measure END) THEN 'value_name_clash'
  END AS reason FROM report_specs
)"""

VALUE_COLUMNS = """SELECT q.request_id, s.report_id, v.value_column, NOT list_contains(s.key_columns, v.value_column) AS valid
FROM report_requests q, report_specs s,
LATERAL (SELECT CASE WHEN coalesce(q.value_name, '') <> '' THEN q.value_name
                     WHEN coalesce(s.value_name, '') <> '' THEN s.value_name ELSE s.measure END AS value_column) v"""

_ORD = "ord AS (SELECT column_name, value, min(ordinal) AS o FROM vocabulary GROUP BY ALL)"
_MRANK = f"mrank AS (SELECT municipality_name, min(position) AS o FROM dimension WHERE release = {_q(NEW_RELEASE)} GROUP BY 1)"


def _rank(col: str, alias: str) -> str:
    if col == "municipality_name":
        return f"(SELECT o FROM mrank m WHERE m.municipality_name = {alias}.municipality_name)"
    if col in CATEGORICAL_COLUMNS:
        return f"(SELECT o FROM ord WHERE ord.column_name = {_q(col)} AND ord.value = {alias}.{col})"
    return f"{alias}.{col}"


VOCABULARY_SORT = f"""WITH {FACTS_CTE}, {DIMENSION_CTE}, {_ORD}, {_MRANK},
rep AS (
  SELECT municipality_name, vessel_type, municipality_voyage_type, year, phase, COALESCE(SUM(sum_kwh), 0.0) AS sum_kwh
  FROM facts GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY {', '.join(_rank(c, 'r') + ' NULLS FIRST' for c in ['municipality_name', 'vessel_type', 'municipality_voyage_type', 'year', 'phase'])}) AS INTEGER) AS position,
  r.municipality_name, r.vessel_type, r.municipality_voyage_type, r.year, r.phase, r.sum_kwh
FROM rep r"""


def _pack(where: str, partition: str) -> str:
    pieces = []
    for name, (keys, measure) in _STANDARD.items():
        pieces.append((name, keys, measure))
    selects = []
    for name, keys, measure in pieces:
        rid = _report_id(name)
        cols = ", ".join(f"g.{k}" if k in keys else f"CAST(NULL AS {_sqltype(k)}) AS {k}" for k in PACK_KEYS)
        order = ", ".join(_rank(k, "g") + " NULLS FIRST" for k in keys)
        part_by = "g.municipality_name" if partition else "1"
        selects.append(
            f"SELECT {_q(rid)} AS report_id, "
            f"CAST(row_number() OVER (PARTITION BY {part_by} ORDER BY {order}) AS INTEGER) AS position, "
            f"{cols}, {_q(measure)} AS value_name, g.value FROM "
            f"(SELECT {', '.join(keys)}, COALESCE(SUM({measure}), 0.0) AS value FROM facts {where} GROUP BY {', '.join(keys)}) g"
        )
    union = "\nUNION ALL\n".join(selects)
    keys = ", ".join(f"p.{k}" for k in PACK_KEYS)
    return (
        f"WITH {FACTS_CTE}, {DIMENSION_CTE}, {_ORD}, {_MRANK},\npack AS ({union})\n"
        f"SELECT p.report_id, s.sheet_name, p.position, {keys}, p.value_name, p.value "
        f"FROM pack p JOIN report_specs s ON s.report_id = p.report_id"
    )


def _sqltype(col: str) -> str:
    return "SMALLINT" if col == "year" else "VARCHAR"


def _report_id(name: str) -> str:
    fixed = {
        "energy_total": "energibehov_sum_kwh",
        "energy_by_phase": "energibehov_per_fase_kwh",
        "energy_by_gt": "energibehov_per_gt_kwh",
        "energy_by_voyage_type": "energibehov_per_voyage_type_kwh",
    }
    if name in fixed:
        return fixed[name]
    gas, kind = name.split("_", 1)
    return f"{gas}_{ {'total': 'sum', 'by_phase': 'per_fase', 'by_gt': 'per_gt'}[kind] }_tonn"


REPORT_PACK = _pack("WHERE municipality_name = 'Skjærvik'", "")
REPORT_PACK_ALL = _pack("WHERE municipality_name IS NOT NULL", "municipality_name")

BY_JOB: dict[str, str] = {
    **STANDARD_REPORTS,
    "entry_municipality_energy": MUNICIPALITY_ENERGY,
    "municipality_filter": MUNICIPALITY_FACTS,
    "ingest_mixed_releases": FACTS,
    "ingest_with_quarantine": FACTS_OF_NEW_RELEASE,
    "ingest_incremental": FACTS,
    "ingest_stream": FACTS,
    "parquet_sink": FACTS,
    "parquet_scan": FACTS,
    "fact_table_partitioned_write": FACTS,
    "workbook_scan": WORKBOOK_SCAN,
    "workbook_release_detection": RELEASE_DETECTION,
    "strict_union": HEADER_DIFFERENCES,
    "normalize_rows": NORMALIZED_ROWS,
    "month_extract": MONTHS,
    "municipality_split": LABEL_SPLIT,
    "homonym_disambiguate": HOMONYMS_RESOLVED,
    "municipality_dimension": DIMENSION,
    "vocabulary_check": VOCABULARY_CHECK,
    "municipality_domain_check": DOMAIN_CHECK,
    "quarantine_report": QUARANTINE,
    "repeated_row_audit": REPEATED_ROWS,
    "month_range_audit": MONTH_AUDIT,
    "duplicate_workbook_detection": DUPLICATE_WORKBOOKS,
    "custom_report_validation": SPEC_VALIDATION,
    "value_column_alias": VALUE_COLUMNS,
    "vocabulary_sort": VOCABULARY_SORT,
    "report_pack": REPORT_PACK,
    "report_pack_all_municipalities": REPORT_PACK_ALL,
    "report_pack_stream": REPORT_PACK_ALL,
}


# --- reports whose keys come from the definitions table ---------------------------

_MAX_KEYS = 7
_NUMERIC = [c for c in FACT_COLUMNS if c in ("year", "month")]
_TEXT_ONLY = [c for c in FACT_COLUMNS if c not in CATEGORICAL_COLUMNS and c not in MEASURE_COLUMNS and c not in ("year", "month", "timestamp_utc_generated")]


def _column_text(k: str, alias: str) -> str:
    cases = " ".join(f"WHEN {_q(c)} THEN CAST({alias}.{c} AS VARCHAR)" for c in FACT_COLUMNS)
    return f"CASE {k} {cases} END"


def _column_value(k: str, alias: str) -> str:
    cases = " ".join(f"WHEN {_q(c)} THEN CAST({alias}.{c} AS DOUBLE)" for c in MEASURE_COLUMNS)
    return f"CASE {k} {cases} END"


def _key_rank(i: int) -> str:
    kc, kv = f"key_columns[{i}]", f"key_values[{i}]"
    cats = ", ".join(_q(c) for c in CATEGORICAL_COLUMNS if c != "municipality_name")
    nums = ", ".join(_q(c) for c in _NUMERIC)
    texts = ", ".join(_q(c) for c in _TEXT_ONLY)
    number = (
        f"CASE WHEN {kv} IS NULL THEN NULL "
        f"WHEN {kc} = 'municipality_name' THEN (SELECT o FROM mrank WHERE mrank.municipality_name = {kv}) "
        f"WHEN {kc} IN ({cats}) THEN (SELECT o FROM ord WHERE ord.column_name = {kc} AND ord.value = {kv}) "
        f"WHEN {kc} IN ({nums}) THEN CAST({kv} AS DOUBLE) END"
    )
    text = f"CASE WHEN {kc} IN ({texts}) THEN {kv} END"
    return f"{number} NULLS FIRST, {text} NULLS FIRST"


_VALID_CUSTOM = f"""valid AS (
  SELECT report_id, key_columns, measure, CASE WHEN coalesce(value_name, '') <> '' THEN value_name ELSE measure END AS value_name
  FROM report_specs
  WHERE NOT builtin AND length(sheet_name) <= 31
    AND len(list_filter(key_columns, lambda k: NOT list_contains({_list(FACT_COLUMNS)}, k))) = 0
    AND list_contains({_list(FACT_COLUMNS)}, measure)
    AND NOT list_contains(key_columns, CASE WHEN coalesce(value_name, '') <> '' THEN value_name ELSE measure END)
)"""

_BUILTIN = """builtin AS (
  SELECT report_id, key_columns, measure, CASE WHEN coalesce(value_name, '') <> '' THEN value_name ELSE measure END AS value_name
  FROM report_specs WHERE builtin
)"""


def _keyed_reports(chosen: str, where: str) -> str:
    order = ", ".join(_key_rank(i) for i in range(1, _MAX_KEYS + 1))
    return f"""WITH {FACTS_CTE}, {DIMENSION_CTE}, {_ORD}, {_MRANK}, {_VALID_CUSTOM}, {_BUILTIN},
chosen AS ({chosen}),
exploded AS (
  SELECT c.report_id, c.value_name, c.key_columns,
    list_transform(c.key_columns, lambda k: {_column_text('k', 'f')}) AS key_values,
    {_column_value('c.measure', 'f')} AS m
  FROM (SELECT * FROM facts {where}) f, chosen c
),
grouped AS (
  SELECT report_id, key_values, any_value(key_columns) AS key_columns, any_value(value_name) AS value_name,
    COALESCE(SUM(m), 0.0) AS value
  FROM exploded GROUP BY report_id, key_values
)
SELECT report_id, key_values, value_name, value,
  CAST(row_number() OVER (PARTITION BY report_id ORDER BY {order}) AS INTEGER) AS position
FROM grouped"""


CUSTOM_REPORTS = _keyed_reports("SELECT * FROM valid", "")
PACK_WITH_CUSTOM = _keyed_reports(
    "SELECT * FROM builtin UNION ALL SELECT * FROM valid", "WHERE municipality_name = 'Skjærvik'"
)

REQUEST_STATUS = f"""WITH {FACTS_CTE}, {_BUILTIN},
exploded AS (
  SELECT DISTINCT f.municipality_name, b.report_id, list_transform(b.key_columns, lambda k: {_column_text('k', 'f')}) AS key_values
  FROM (SELECT * FROM facts WHERE municipality_name IS NOT NULL) f, builtin b
),
sizes AS (SELECT municipality_name, count(*) AS pack_rows FROM exploded GROUP BY 1),
status AS (
  SELECT q.request_id, s.pack_rows, CASE
    WHEN q.release NOT IN ({_q(OLD_RELEASE)}, {_q(NEW_RELEASE)}) THEN 'unknown_release'
    WHEN s.pack_rows IS NULL THEN 'no_rows'
    WHEN EXISTS (
      SELECT 1 FROM report_specs r WHERE r.builtin AND list_contains(r.key_columns,
        CASE WHEN coalesce(q.value_name, '') <> '' THEN q.value_name
             WHEN coalesce(r.value_name, '') <> '' THEN r.value_name ELSE r.measure END)
    ) THEN 'value_name_clash'
    ELSE 'ok' END AS status
  FROM report_requests q LEFT JOIN sizes s ON s.municipality_name = q.municipality
)
SELECT request_id, status, CAST(CASE WHEN status = 'ok' THEN pack_rows ELSE 0 END AS BIGINT) AS pack_rows FROM status"""

BY_JOB.update(
    {
        "custom_report": CUSTOM_REPORTS,
        "report_pack_with_custom": PACK_WITH_CUSTOM,
        "report_pack_for_requests": REQUEST_STATUS,
    }
)

_TEXT_COLUMNS = ["year_month", *[c for c in SHEET_COLUMNS if c in CATEGORICAL_COLUMNS]]

DISCOVERED_VALUES = (
    "WITH vals AS ("
    + " UNION ALL ".join(
        f"SELECT {_q(c)} AS column_name, {c} AS value FROM report_rows WHERE {c} IS NOT NULL" for c in _TEXT_COLUMNS
    )
    + "), distinct_vals AS (SELECT DISTINCT column_name, value FROM vals)\n"
    "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS ordinal\n"
    "FROM distinct_vals"
)

BY_JOB["vocabulary_discovery"] = DISCOVERED_VALUES

# --- corrected fact tables and what follows from them ------------------------------

_ACCEPTED = "file_id IN (SELECT file_id FROM good)"

WITHOUT_COPIES = f"""WITH {FACTS_CTE},
sets AS (SELECT file_id, list({_ROW_STRUCT} ORDER BY sheet_row) AS content FROM scan WHERE {_ACCEPTED} GROUP BY file_id),
kept AS (SELECT min(file_id) AS file_id FROM sets GROUP BY content)
SELECT {_fact_select('release')} FROM checked WHERE file_id IN (SELECT file_id FROM kept)"""

_ACTIVITY = ["year", "month", *[c for c in CATEGORICAL_COLUMNS if c != "version"]]

LATEST_FACTS = f"""WITH {FACTS_CTE}
SELECT * FROM facts
QUALIFY timestamp_utc_generated IS NOT DISTINCT FROM max(timestamp_utc_generated) OVER (PARTITION BY {', '.join(_ACTIVITY)})"""


def _reason(bad: str) -> str:
    return f"CASE WHEN r.release IS NULL THEN 'header' WHEN coalesce(c.n, 0) = 0 THEN 'empty' WHEN {bad} > 0 THEN 'value' END"


RETRIED = f"""WITH {_VERDICTS},
r AS (SELECT file_id, path, {_header_release('header')} AS release FROM scanned),
judged AS (
  SELECT r.file_id, r.path, {_reason('b.bad_old')} AS old_reason,
    {_reason(f"(CASE WHEN r.release = {_q(NEW_RELEASE)} THEN b.bad_new ELSE b.bad_old END)")} AS new_reason,
    (SELECT count(*) FROM scan WHERE scan.file_id = r.file_id) AS n
  FROM r LEFT JOIN counts c USING (file_id) LEFT JOIN bad b USING (file_id)
)
SELECT file_id, path, old_reason, new_reason, CASE WHEN new_reason IS NULL THEN n ELSE 0 END AS fact_rows
FROM judged WHERE old_reason IS NOT NULL"""

_HELD = " UNION ALL ".join(
    f"SELECT file_id, {_q(c)} AS column_name, {c} AS value FROM scan WHERE {c} IS NOT NULL" for c in CATEGORICAL_COLUMNS
)

NEXT_VOCABULARY = f"""WITH {SCAN},
held AS (SELECT column_name, value, count(DISTINCT file_id) AS workbooks FROM ({_HELD}) GROUP BY ALL),
listed AS (SELECT DISTINCT column_name, value, ordinal, since_release FROM vocabulary),
last AS (SELECT column_name, max(ordinal) AS last FROM listed GROUP BY 1)
SELECT l.column_name, l.value, CAST(l.ordinal AS INTEGER) AS ordinal, l.since_release, coalesce(h.workbooks, 0) AS workbooks
FROM listed l LEFT JOIN held h USING (column_name, value)
UNION ALL
SELECT h.column_name, h.value,
  CAST(last + row_number() OVER (PARTITION BY h.column_name ORDER BY h.value) AS INTEGER), '20270101', h.workbooks
FROM held h JOIN last USING (column_name)
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.column_name = h.column_name AND l.value = h.value)"""

EMISSION_TREND = f"""WITH {FACTS_CTE},
monthly AS (
  SELECT year, TRY_CAST(right(year_month, 2) AS INTEGER) AS month, {_resolved('municipality_name')} AS municipality_name,
    vessel_type, sum(sum_co2e) AS total
  FROM checked
  WHERE {_ACCEPTED} AND year IS NOT NULL AND year_month IS NOT NULL AND TRY_CAST(right(year_month, 2) AS INTEGER) BETWEEN 1 AND 12
    AND year BETWEEN 0 AND 9999 AND left(year_month, 4) = lpad(CAST(year AS VARCHAR), 4, '0')
  GROUP BY ALL
),
shared AS (
  SELECT DISTINCT a.year, a.month FROM monthly a JOIN monthly b ON b.year = a.year - 1 AND b.month = a.month
),
sides AS (
  SELECT m.*, m.total AS now, NULL AS before FROM monthly m JOIN shared USING (year, month)
  UNION ALL
  SELECT m.* REPLACE (m.year + 1 AS year), NULL, m.total FROM monthly m JOIN shared s ON s.year = m.year + 1 AND s.month = m.month
)
SELECT CAST(year AS SMALLINT) AS year, municipality_name, vessel_type,
  CAST((SELECT count(*) FROM shared WHERE shared.year = sides.year) AS INTEGER) AS months,
  coalesce(sum(now), 0.0) AS co2e, coalesce(sum(before), 0.0) AS previous_co2e,
  coalesce(sum(now), 0.0) / nullif(coalesce(sum(before), 0.0), 0.0) AS ratio
FROM sides GROUP BY ALL"""

LEFT_OUT = f"""WITH {FACTS_CTE},
lost AS (SELECT *, {_resolved('municipality_name')} AS name FROM scan WHERE NOT coalesce({_ACCEPTED}, false)),
sums AS (
  SELECT name, year, count(DISTINCT file_id) AS workbooks, count(*) AS n, coalesce(sum(sum_kwh), 0.0) AS kwh, coalesce(sum(sum_co2e), 0.0) AS co2e
  FROM lost GROUP BY name, year
),
reported AS (SELECT municipality_name, year, sum(sum_kwh) AS kwh, sum(sum_co2e) AS co2e FROM facts GROUP BY ALL)
SELECT s.name AS municipality_name, s.year, s.workbooks, s.n AS left_out_rows, s.kwh AS left_out_kwh, s.co2e AS left_out_co2e,
  coalesce(r.kwh, 0.0) AS reported_kwh, coalesce(r.co2e, 0.0) AS reported_co2e
FROM sums s LEFT JOIN reported r ON r.municipality_name IS NOT DISTINCT FROM s.name AND r.year IS NOT DISTINCT FROM s.year"""


def _versions_of(name: str) -> str:
    keys, measure = _STANDARD[name]
    columns = ", ".join(k if k in keys else f"CAST(NULL AS {_sqltype(k)}) AS {k}" for k in PACK_KEYS)
    return (
        f"SELECT {_q(_report_id(name))} AS report_id, {columns}, count(*) FILTER (early) AS n_old, "
        f"coalesce(sum({measure}) FILTER (early), 0.0) AS old_value, coalesce(sum({measure}), 0.0) AS new_value "
        f"FROM dated WHERE municipality_name IS NOT NULL GROUP BY {', '.join(keys)}"
    )


REPORT_CHANGES = f"""WITH {FACTS_CTE},
dated AS (
  SELECT {_fact_select('release')}, file_id IN (SELECT file_id FROM workbook_files WHERE modified_at < '2025-09-01') AS early
  FROM checked WHERE {_ACCEPTED}
),
versions AS ({' UNION ALL '.join(_versions_of(name) for name in _STANDARD)})
SELECT report_id, {', '.join(PACK_KEYS)}, CASE WHEN n_old = 0 THEN 'added' ELSE 'changed' END AS change,
  CASE WHEN n_old > 0 THEN old_value END AS old_value, new_value
FROM versions WHERE n_old = 0 OR abs(new_value - old_value) > 1e-12 * greatest(abs(new_value), abs(old_value))"""

BY_JOB.update(
    {
        "withdraw_copied_workbooks": WITHOUT_COPIES,
        "supersede_corrected_facts": LATEST_FACTS,
        "retry_rejected_workbooks": RETRIED,
        "vocabulary_next_release": NEXT_VOCABULARY,
        "emission_trend": EMISSION_TREND,
        "emissions_left_out": LEFT_OUT,
        "report_pack_delta": REPORT_CHANGES,
        "ingest_and_report": REPORT_PACK.replace(FACTS_CTE, _facts_for(NEW_RELEASE)),
    }
)
