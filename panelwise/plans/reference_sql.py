"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each constant is one SELECT over the landed tables registered as views under
their table names; it restates a job's result independently of the Spark plan.
"""

from __future__ import annotations

from panelwise.sources.tables import DEMOGRAPHICS, SCREEN, WELLBEING

_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"


def _created(raw: str) -> str:
    x = f"regexp_replace({raw}, '^\\s+|\\s+$', '', 'g')"

    def g(i: int) -> str:
        return f"regexp_extract({x}, '{_ISO}', {i})"

    text = (
        f"{g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || coalesce(nullif({g(4)}, ''), '00') || ':' || "
        f"coalesce(nullif({g(5)}, ''), '00') || ':' || coalesce(nullif({g(6)}, ''), '00') || '.' || "
        f"rpad(substr({g(7)}, 2, 6), 6, '0')"
    )
    offset = g(8)
    minutes = (
        f"(CASE WHEN {offset} IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr({offset}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({offset}, 2, 2) AS INTEGER) * 60 + CAST(substr({offset}, 5, 2) AS INTEGER)) END)"
    )
    return (
        f"(CASE WHEN regexp_matches({x}, '{_ISO}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S.%f') "
        f"- to_minutes({minutes}) END)"
    )


def _period(ts: str) -> str:
    local = f"timezone('Europe/London', {ts} AT TIME ZONE 'UTC')"
    start = f"(CASE WHEN month({local}) >= 9 THEN year({local}) ELSE year({local}) - 1 END)"
    return f"(CASE WHEN {ts} IS NULL THEN NULL ELSE CAST({start} AS VARCHAR) || '-' || CAST({start} + 1 AS VARCHAR) END)"


def _records(form_id: str, table: str, fields: list[str]) -> str:
    cols = ", ".join(fields)
    return (
        f"SELECT *, {_period('created_at')} AS period_id FROM (SELECT DISTINCT '{form_id}' AS form_id, submission_id, "
        f"system.form_version AS version, system.submission_date AS created_raw, "
        f"{_created('system.submission_date')} AS created_at, system.updated_at AS updated_raw, uid, school, {cols} "
        f"FROM {table})"
    )


_W = _records(WELLBEING.form_id, WELLBEING.table, WELLBEING.field_names)
_S = _records(SCREEN.form_id, SCREEN.table, SCREEN.field_names)
_D = _records(DEMOGRAPHICS.form_id, DEMOGRAPHICS.table, DEMOGRAPHICS.field_names)
_LATEST = "ORDER BY created_at DESC NULLS LAST, submission_id"
_KNOWN = "uid IS NOT NULL AND school IS NOT NULL AND period_id IS NOT NULL"


def _long_values(form_id: str, records: str, fields: list[str]) -> str:
    parts = [
        f"SELECT uid, school, period_id, '{form_id}__{f}' AS variable, '{form_id}' AS form_id, '{f}' AS field, "
        f"CAST({f} AS DOUBLE) AS value, version, submission_id, created_at FROM ({records}) WHERE {_KNOWN} AND {f} IS NOT NULL"
        for f in fields
    ]
    return " UNION ALL ".join(parts)


def _kept(form_id: str, records: str, fields: list[str]) -> str:
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY variable, uid, school, period_id {_LATEST}) AS rn "
        f"FROM ({_long_values(form_id, records, fields)})) WHERE rn = 1"
    )


_KEPT_ALL = f"{_kept(WELLBEING.form_id, _W, WELLBEING.field_names)} UNION ALL {_kept(SCREEN.form_id, _S, SCREEN.field_names)}"
_KEPT_W = _kept(WELLBEING.form_id, _W, WELLBEING.field_names)
_DIMS = (
    f"SELECT uid, school, period_id, first(d_sex {_LATEST}) FILTER (WHERE d_sex IS NOT NULL) AS d_sex, "
    f"first(yearGroup {_LATEST}) FILTER (WHERE yearGroup IS NOT NULL) AS yearGroup FROM ({_D}) WHERE {_KNOWN} "
    f"GROUP BY uid, school, period_id"
)
_LIMITS = (
    "SELECT form_id, version, field, min_value, max_value FROM ("
    "SELECT d.form_id, d.version, regexp_extract(b.nodeset, '[^/]+$') AS field, "
    "TRY_CAST(nullif(regexp_extract(b.c, '\\.\\s*>=\\s*(-?\\d+(\\.\\d+)?)', 1), '') AS DOUBLE) AS min_value, "
    "TRY_CAST(nullif(regexp_extract(b.c, '\\.\\s*<=\\s*(-?\\d+(\\.\\d+)?)', 1), '') AS DOUBLE) AS max_value "
    "FROM (SELECT form_id, version, arg_max(xml, published_at) AS xml FROM form_definitions GROUP BY ALL) d, "
    "LATERAL (SELECT unnest(regexp_extract_all(d.xml, '<(?:\\w+:)?bind\\s[^>]*nodeset=\"([^\"]*)\"[^>]*constraint=\"', 1)) AS nodeset, "
    "unnest(list_transform(regexp_extract_all(d.xml, '<(?:\\w+:)?bind\\s[^>]*nodeset=\"[^\"]*\"[^>]*constraint=\"([^\"]*)\"', 1), "
    "lambda s: replace(replace(replace(s, '&gt;', '>'), '&lt;', '<'), '&amp;', '&'))) AS c) b) "
    "WHERE min_value IS NOT NULL OR max_value IS NOT NULL"
)

PARSE_CREATED_AT_SQL = " UNION ALL ".join(
    f"SELECT form_id, submission_id, created_raw AS raw, created_at, created_at IS NOT NULL AS parsed FROM ({r})"
    for r in (_W, _S, _D)
)
DERIVE_PERIOD_SQL = " UNION ALL ".join(
    f"SELECT form_id, submission_id, created_at, period_id FROM ({r})" for r in (_W, _S, _D)
)
DEDUPE_LATEST_SQL = (
    f"SELECT uid, school, period_id, CAST(bw_wbeing_1 AS DOUBLE) AS value, version, submission_id, created_at FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY uid, school, period_id {_LATEST}) AS rn FROM ({_W}) "
    f"WHERE {_KNOWN} AND bw_wbeing_1 IS NOT NULL) WHERE rn = 1"
)
COLLAPSE_DEMOGRAPHICS_SQL = (
    "SELECT uid, school, period_id, "
    + ", ".join(f"first({f} {_LATEST}) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in DEMOGRAPHICS.field_names)
    + f" FROM ({_D}) GROUP BY uid, school, period_id"
)
RECOMPUTE_TOTAL_SQL = (
    "SELECT uid, school, period_id, "
    + " + ".join(f"coalesce(i{k}, 0)" for k in range(1, 8))
    + " AS total, CAST("
    + " + ".join(f"(i{k} IS NOT NULL)::INTEGER" for k in range(1, 8))
    + " AS INTEGER) AS items FROM (SELECT uid, school, period_id, "
    + ", ".join(
        f"CAST(first(bw_wbeing_{k} {_LATEST}) FILTER (WHERE bw_wbeing_{k} IS NOT NULL) AS DOUBLE) AS i{k}" for k in range(1, 8)
    )
    + f" FROM ({_W}) WHERE {_KNOWN} GROUP BY uid, school, period_id)"
)
OVERALL_MEAN_SQL = (
    "SELECT variable, period_id, CASE WHEN count(*) >= 5 THEN avg(value) END AS mean, count(*) AS n, "
    f"count(*) < 5 AS suppressed FROM ({_KEPT_ALL}) GROUP BY variable, period_id"
)
CELLS_BY_DIMS_SQL = (
    "SELECT variable, k.period_id, d.yearGroup, d.d_sex, avg(value) AS mean, count(*) AS n "
    f"FROM ({_KEPT_ALL}) k LEFT JOIN ({_DIMS}) d USING (uid, school, period_id) GROUP BY ALL"
)
SUPPRESS_SMALL_N_SQL = (
    "SELECT variable, period_id, CAST(count(*) AS INTEGER) AS cells, min(n) AS smallest_n, min(n) < 5 AS suppressed FROM ("
    f"SELECT variable, k.period_id, d.d_sex, count(*) AS n FROM ({_KEPT_ALL}) k LEFT JOIN ({_DIMS}) d "
    "USING (uid, school, period_id) GROUP BY ALL) GROUP BY variable, period_id"
)
VERSION_COUNTS_SQL = (
    f"SELECT variable, period_id, version, count(*) AS n FROM ({_KEPT_W}) WHERE version IS NOT NULL GROUP BY ALL"
)
REFERENCE_VERSION_SQL = (
    "SELECT variable, period_id, arg_min(version, (-n, version)) AS reference, CAST(count(*) AS INTEGER) AS versions, "
    f"count(*) > 1 AS mixed FROM ({VERSION_COUNTS_SQL}) GROUP BY variable, period_id"
)
FORM_LIMITS_SQL = _LIMITS
PERIOD_QUERY_SQL = f"""
WITH kept AS ({_KEPT_ALL}),
lim AS ({_LIMITS}),
ref AS (SELECT variable, period_id, arg_min(version, (-n, version)) AS reference, count(*) AS nv
        FROM (SELECT variable, period_id, version, count(*) AS n FROM kept WHERE version IS NOT NULL GROUP BY ALL)
        GROUP BY ALL),
lacks AS (SELECT k.variable, k.period_id,
                 bool_or(l.min_value IS NULL OR l.max_value IS NULL) AS lacking
          FROM (SELECT DISTINCT variable, period_id, form_id, field, version FROM kept WHERE version IS NOT NULL) k
          LEFT JOIN lim l USING (form_id, field, version) GROUP BY ALL),
h AS (SELECT k.*, d.d_sex, CASE
          WHEN k.version IS NULL OR k.version = r.reference THEN k.value
          WHEN o.field IS NOT NULL AND c.field IS NOT NULL AND o.min_value IS NOT DISTINCT FROM c.min_value
               AND o.max_value IS NOT DISTINCT FROM c.max_value THEN k.value
          WHEN o.min_value IS NOT NULL AND o.max_value IS NOT NULL AND c.min_value IS NOT NULL AND c.max_value IS NOT NULL THEN
               CASE WHEN o.min_value = o.max_value THEN c.min_value
                    ELSE (k.value - o.min_value) / (o.max_value - o.min_value) * (c.max_value - c.min_value) + c.min_value END
          END AS hv
      FROM kept k LEFT JOIN ref r USING (variable, period_id)
      LEFT JOIN lim o ON o.form_id = k.form_id AND o.field = k.field AND o.version = k.version
      LEFT JOIN lim c ON c.form_id = k.form_id AND c.field = k.field AND c.version = r.reference
      LEFT JOIN ({_DIMS}) d ON d.uid = k.uid AND d.school = k.school AND d.period_id = k.period_id),
cells AS (SELECT variable, period_id, d_sex, avg(hv) AS mean, count(*) AS n FROM h GROUP BY ALL),
status AS (SELECT c.variable, c.period_id,
                  CASE WHEN coalesce(r.nv, 0) > 1 AND coalesce(x.lacking, false) THEN 'incompatible-version'
                       WHEN min(c.n) < 5 THEN 'small-n' END AS reason
           FROM cells c LEFT JOIN ref r USING (variable, period_id) LEFT JOIN lacks x USING (variable, period_id)
           GROUP BY c.variable, c.period_id, r.nv, x.lacking)
SELECT c.variable, c.period_id, c.d_sex, c.mean, c.n, false AS suppressed, CAST(NULL AS VARCHAR) AS reason
FROM cells c JOIN status s USING (variable, period_id) WHERE s.reason IS NULL
UNION ALL
SELECT variable, period_id, NULL, NULL, NULL, true, reason FROM status WHERE reason IS NOT NULL
"""
TYPED_FILTERS_SQL = (
    f"SELECT DISTINCT submission_id FROM ({_W}) WHERE version IN ('2', '3') AND bw_stress_1 >= 3 "
    "AND bw_wbeing_1 <> 0 AND school <> ''"
)
_AUDIT_ROUTES = (
    "('GET','/query'),('GET','/query/'),('GET','/dimensions'),('POST','/auth/login'),('POST','/auth/login/'),"
    "('POST','/token'),('POST','/admin/users'),('POST','/admin/users/'),('PUT','/admin/users/{user_id}'),"
    "('DELETE','/admin/users/{user_id}'),('POST','/admin/schools'),('POST','/admin/schools/'),"
    "('PUT','/admin/schools/{school_id}'),('DELETE','/admin/schools/{school_id}')"
)
_CLIENT_IP = (
    "CASE WHEN forwarded_for IS NOT NULL THEN trim(split_part(forwarded_for, ',', 1)) "
    "WHEN peer IS NOT NULL THEN peer ELSE 'unknown' END"
)
_AUDIT = (
    "SELECT * FROM (SELECT DISTINCT ON (request_id) * FROM request_log) r "
    f"WHERE route_name IS NOT NULL AND (method, path) IN (SELECT * FROM (VALUES {_AUDIT_ROUTES}))"
)
AUDIT_RECORDS_SQL = (
    "SELECT request_id, ts, method, path, raw_path, status_code, duration_s, response_bytes, "
    f"{_CLIENT_IP} AS client_ip, error IS NOT NULL AS has_error FROM ({_AUDIT})"
)
CLIENT_ADDRESS_SQL = f"SELECT DISTINCT request_id, {_CLIENT_IP} AS client_ip FROM request_log"
AUTH_OUTCOMES_SQL = (
    "SELECT path, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, e.outcome AS outcome, count(*) AS requests FROM ("
    f"SELECT path, ts, unnest(timeline) AS e FROM ({_AUDIT})) WHERE e.stage = 'auth_assessed' GROUP BY ALL"
)
REQUIRED_FIELDS_SQL = (
    "SELECT csv_file, count(*) AS rows, sum(CASE WHEN instance_id IS NULL OR instance_id = '' OR target_created_at IS NULL "
    "OR target_created_at = '' THEN 1 ELSE 0 END) AS incomplete FROM backdates GROUP BY csv_file"
)
_IDS = (
    f"SELECT '{WELLBEING.form_id}' AS form_id, submission_id FROM {WELLBEING.table} UNION "
    f"SELECT '{SCREEN.form_id}', submission_id FROM {SCREEN.table} UNION "
    f"SELECT '{DEMOGRAPHICS.form_id}', submission_id FROM {DEMOGRAPHICS.table}"
)
MANIFEST_COUNTS_SQL = (
    "SELECT csv_file, expected, actual, expected = actual AS match FROM (SELECT m.csv_file, "
    "sum(CASE WHEN m.instance_id IS NOT NULL AND m.instance_id <> '' THEN 1 ELSE 0 END) AS expected, "
    "sum(CASE WHEN i.submission_id IS NOT NULL THEN 1 ELSE 0 END) AS actual FROM backdates m "
    f"LEFT JOIN ({_IDS}) i ON i.form_id = m.form_id AND i.submission_id = m.instance_id GROUP BY m.csv_file)"
)
SEED_PHASE_COUNTS_SQL = (
    "SELECT csv_file, count(*) AS total, sum(CASE WHEN e.id IS NOT NULL THEN 1 ELSE 0 END) AS existing, "
    "count(DISTINCT CASE WHEN e.id IS NULL AND m.id <> '' THEN m.id END) AS to_submit, "
    "sum(CASE WHEN m.id = '' THEN 1 ELSE 0 END) AS skipped_empty FROM ("
    "SELECT csv_file, CASE WHEN instance_id IS NULL OR trim(instance_id) = '' THEN '' "
    "WHEN starts_with(trim(instance_id), 'uuid:') THEN trim(instance_id) ELSE 'uuid:' || trim(instance_id) END AS id "
    f"FROM backdates) m LEFT JOIN (SELECT DISTINCT submission_id AS id FROM ({_IDS})) e ON e.id = m.id GROUP BY csv_file"
)
_LINE_HASH = "CAST(CAST(('0x' || substr(sha256(school || '||' || uid || '||' || wave), 1, 16)) AS UBIGINT) AS DECIMAL(20,0))"
STABLE_HASH_SQL = f"SELECT line_no, {_LINE_HASH} AS h, CAST({_LINE_HASH} % 97 AS INTEGER) AS bucket FROM wide_responses"
INSTANCE_ID_SQL = (
    "SELECT line_no, 'uuid:' || substr(sha256(uid || '||wellbeing_survey||' || wave), 1, 32) AS instance_id FROM wide_responses"
)
INDEX_ROWS_SQL = "SELECT school, uid, wave, max(line_no) AS line_no FROM wide_responses GROUP BY ALL"
RECIPROCAL_EDGES_SQL = (
    "SELECT school_id, neighbor_id, kind FROM neighbors UNION SELECT neighbor_id, school_id, kind FROM neighbors"
)
ADMIN_GRANTS_SQL = (
    "SELECT a.user_id, s.school_id FROM accounts a, (SELECT DISTINCT school_id FROM schools) s WHERE a.is_admin "
    "AND NOT EXISTS (SELECT 1 FROM memberships m WHERE m.user_id = a.user_id AND m.school_id = s.school_id)"
)
SCOPE_USER_ACCESS_SQL = (
    "SELECT a.user_id, s.school_id FROM accounts a, schools s WHERE a.is_active AND a.is_admin UNION "
    "SELECT DISTINCT a.user_id, m.school_id FROM accounts a JOIN memberships m USING (user_id) "
    "JOIN schools s ON s.school_id = m.school_id WHERE a.is_active AND NOT a.is_admin"
)

FREQ_PIVOT_SQL = (
    f"WITH kept AS ({_KEPT_ALL}), counts AS (SELECT variable, CAST(value AS INTEGER) AS answer, period_id, count(*) AS n FROM kept GROUP BY ALL) "
    "SELECT a.variable, a.answer, p.period_id, CASE WHEN c.n >= 5 THEN c.n END AS n "
    "FROM (SELECT DISTINCT variable, answer FROM counts) a JOIN (SELECT DISTINCT variable, period_id FROM counts) p USING (variable) "
    "LEFT JOIN counts c ON c.variable = a.variable AND c.answer = a.answer AND c.period_id = p.period_id"
)

ORACLES: dict[str, str] = {
    "freq_pivot": FREQ_PIVOT_SQL,
    "parse_created_at": PARSE_CREATED_AT_SQL,
    "derive_period": DERIVE_PERIOD_SQL,
    "dedupe_latest": DEDUPE_LATEST_SQL,
    "collapse_latest_non_null": COLLAPSE_DEMOGRAPHICS_SQL,
    "recompute_total": RECOMPUTE_TOTAL_SQL,
    "overall_mean": OVERALL_MEAN_SQL,
    "cells_by_dims": CELLS_BY_DIMS_SQL,
    "suppress_small_n": SUPPRESS_SMALL_N_SQL,
    "version_counts": VERSION_COUNTS_SQL,
    "reference_version": REFERENCE_VERSION_SQL,
    "form_limits": FORM_LIMITS_SQL,
    "period_query": PERIOD_QUERY_SQL,
    "typed_filters": TYPED_FILTERS_SQL,
    "required_fields": REQUIRED_FIELDS_SQL,
    "manifest_counts": MANIFEST_COUNTS_SQL,
    "seed_phase_counts": SEED_PHASE_COUNTS_SQL,
    "stable_hash": STABLE_HASH_SQL,
    "instance_id": INSTANCE_ID_SQL,
    "index_rows": INDEX_ROWS_SQL,
    "reciprocal_edges": RECIPROCAL_EDGES_SQL,
    "admin_grants": ADMIN_GRANTS_SQL,
    "scope_user_access": SCOPE_USER_ACCESS_SQL,
}
