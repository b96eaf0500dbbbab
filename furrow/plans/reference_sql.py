"""Reference SQL for the payment jobs, written for DuckDB over the input tables.

Each constant restates one job's result in plain SQL, over views named like
the input tables (``farm_payments``, ``geocode_cache``, ...). The tests run
them with DuckDB and compare the answers with the Spark jobs, so a misreading
in one engine shows up as a difference. The constants share the cleaning,
parsing and rule expressions below, so each rule is written once.

DuckDB differs from Spark in a few defaults that the expressions work
around: its ``\\s`` does not match the no-break space, ``regexp_extract``
returns ``''`` on no match, integer sums are ``HUGEINT`` and ``year`` is
``BIGINT``.
"""

from __future__ import annotations

# Unicode white space as Java's (?U)\s sees it, written out for RE2.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _clean(x: str) -> str:
    return f"nullif(trim(regexp_replace(CAST({x} AS VARCHAR), '{_WS}', ' ', 'g')), '')"


def _uclean(x: str) -> str:
    return f"upper({_clean(x)})"


def _zip5(x: str) -> str:
    return f"nullif(regexp_extract({_clean(x)}, '[0-9]{{5}}'), '')"


def _amount(x: str) -> str:
    t = _clean(x)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _date(x: str) -> str:
    t = _clean(x)
    iso = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?"
    mdy = "([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4}|[0-9]{2})"

    def part(p: str, i: int) -> str:
        return f"regexp_extract({t}, '^{p}$', {i})"

    def ymd(y: str, m: str, d: str) -> str:
        return f"TRY_CAST(lpad({y}, 4, '0') || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE)"

    yy = part(mdy, 3)
    year = (f"CASE WHEN length({yy}) = 4 THEN {yy} "
            f"WHEN CAST({yy} AS INTEGER) >= 69 THEN CAST(CAST({yy} AS INTEGER) + 1900 AS VARCHAR) "
            f"ELSE CAST(CAST({yy} AS INTEGER) + 2000 AS VARCHAR) END")
    return (f"CASE WHEN regexp_full_match({t}, '{iso}') THEN {ymd(part(iso, 1), part(iso, 2), part(iso, 3))} "
            f"WHEN regexp_full_match({t}, '{mdy}') THEN {ymd(year, part(mdy, 1), part(mdy, 2))} END")


def _pad(x: str, width: int) -> str:
    return f"CASE WHEN length({x}) < {width} THEN lpad({x}, {width}, '0') ELSE {x} END"


def _words(*keywords: str) -> str:
    return "|".join(rf"\b{k}\b" for k in keywords)


# Keyword families of the payee rules, as whole words on the clean upper-case name.
_FAMILIES = {
    "government": _words("FARM SERVICE AGENCY", "USDA", "COMMODITY CREDIT", "CCC", "FSA"),
    "bank": _words("BANK", "NATIONAL ASSOCIATION"),
    "credit": _words("CREDIT UNION", "FARM CREDIT", "PRODUCTION CREDIT", "ACA", "PCA", "FCS"),
    "finance": _words("FINANCE"),
    "trust": _words("TRUST"),
    "farm": _words("FARM", "FARMS", "RANCH", "DAIRY", "CATTLE", "ANGUS", "LIVESTOCK", "FEEDERS"),
    "suffix": _words("LLC", "INC", "LTD", "LP", "LLP", "CORP", "CORPORATION", "COMPANY"),
    "organization": _words("CHURCH", "BAPTIST", "MINISTRY", "MINISTRIES", "SCHOOL", "COUNTY", "CITY OF",
                           "COOPERATIVE", "ASSOCIATION", "UNIVERSITY", "COLLEGE", "FOUNDATION", "DISTRICT",
                           "HOSPITAL"),
}

# The 48 contiguous states and DC: abbreviation and proper name.
_STATES = (
    "('AL','Alabama'),('AZ','Arizona'),('AR','Arkansas'),('CA','California'),('CO','Colorado'),"
    "('CT','Connecticut'),('DE','Delaware'),('DC','District of Columbia'),('FL','Florida'),('GA','Georgia'),"
    "('ID','Idaho'),('IL','Illinois'),('IN','Indiana'),('IA','Iowa'),('KS','Kansas'),('KY','Kentucky'),"
    "('LA','Louisiana'),('ME','Maine'),('MD','Maryland'),('MA','Massachusetts'),('MI','Michigan'),"
    "('MN','Minnesota'),('MS','Mississippi'),('MO','Missouri'),('MT','Montana'),('NE','Nebraska'),"
    "('NV','Nevada'),('NH','New Hampshire'),('NJ','New Jersey'),('NM','New Mexico'),('NY','New York'),"
    "('NC','North Carolina'),('ND','North Dakota'),('OH','Ohio'),('OK','Oklahoma'),('OR','Oregon'),"
    "('PA','Pennsylvania'),('RI','Rhode Island'),('SC','South Carolina'),('SD','South Dakota'),"
    "('TN','Tennessee'),('TX','Texas'),('UT','Utah'),('VT','Vermont'),('VA','Virginia'),('WA','Washington'),"
    "('WV','West Virginia'),('WI','Wisconsin'),('WY','Wyoming')"
)

_RAW_COLUMNS = [
    "state_fsa_code", "state_fsa_name", "county_fsa_code", "county_fsa_name", "formatted_payee_name",
    "address_information_line", "delivery_address_line", "city_name", "state_abbreviation", "zip_code",
    "disbursement_amount", "payment_date", "accounting_program_code", "accounting_program_description",
    "accounting_program_year",
]
_TEXT_COLUMNS = [c for c in _RAW_COLUMNS if c not in ("disbursement_amount", "payment_date", "state_abbreviation")]

# Typed payment rows with address parts and key.
_INGESTED = f"""
ingested AS (
  SELECT *, street IS NOT NULL AND a_city IS NOT NULL AND a_state IS NOT NULL AND a_zip5 IS NOT NULL AS ready,
         CASE WHEN street IS NOT NULL AND a_city IS NOT NULL AND a_state IS NOT NULL AND a_zip5 IS NOT NULL
              THEN upper(street) || ', ' || a_city || ', ' || a_state || ', ' || a_zip5 END AS address_geocode_key
  FROM (
    SELECT source_row, source_sheet_name, sheet_row,
           {", ".join(f"{_clean(c)} AS {c}" for c in _TEXT_COLUMNS)},
           {_uclean("state_abbreviation")} AS state_abbreviation,
           {_amount("disbursement_amount")} AS amount,
           {_date("payment_date")} AS payment_date,
           {_clean("delivery_address_line")} AS street,
           {_uclean("city_name")} AS a_city,
           {_uclean("state_abbreviation")} AS a_state,
           {_zip5("zip_code")} AS a_zip5
    FROM farm_payments
  )
)"""

# Reply bodies split into lines and CSV fields.
_REPLY_LINES = f"""
good_replies AS (
  SELECT * FROM geocoder_replies
  WHERE http_status = 200 AND {_clean("body")} IS NOT NULL AND NOT starts_with({_clean("body")}, '<')
),
reply_raw_lines AS (
  SELECT reply_id, request_set, received_at, unnest(string_split(body, chr(10))) AS line,
         generate_subscripts(string_split(body, chr(10)), 1) AS line_no
  FROM good_replies
),
reply_fields AS (
  SELECT reply_id, request_set, received_at, line_no,
         list_transform(regexp_extract_all(rtrim(line, chr(13)), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS raw
  FROM reply_raw_lines WHERE {_clean("line")} IS NOT NULL
),
reply_cells AS (
  SELECT reply_id, request_set, received_at, line_no,
         list_transform(raw, lambda f: CASE WHEN f IN ('', 'NULL') THEN NULL ELSE f END) AS f
  FROM reply_fields
),
parsed AS (
  SELECT reply_id, request_set, received_at, line_no, f[1] AS request_id, f[2] AS input_address,
         f[3] AS match_status,
         CASE WHEN f[3] = 'Match' THEN 'matched' ELSE 'no_match' END AS geocode_status,
         f[4] AS match_type, f[5] AS matched_address,
         TRY_CAST(split_part(f[6], ',', 1) AS DOUBLE) AS longitude,
         TRY_CAST(CASE WHEN strpos(f[6], ',') > 0 THEN f[6][strpos(f[6], ',') + 1:] END AS DOUBLE) AS latitude,
         CASE WHEN f[3] = 'Match' AND length(
               {_pad("coalesce(f[9], '')", 2)} || {_pad("coalesce(f[10], '')", 3)}
               || {_pad("replace(coalesce(f[11], ''), '.', '')", 6)}) = 11
              THEN {_pad("coalesce(f[9], '')", 2)} || {_pad("coalesce(f[10], '')", 3)}
               || {_pad("replace(coalesce(f[11], ''), '.', '')", 6)} END AS census_tract
  FROM reply_cells
  WHERE f[1] IS NOT NULL AND f[3] IN ('Match', 'No_Match', 'Tie')
)"""

# Latest answer line per input address of the payment requests.
_PAYMENT_ANSWERS = """
payment_answers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY input_address ORDER BY received_at DESC, reply_id DESC,
                                 line_no DESC) AS rn
    FROM parsed WHERE request_set = 'payments' AND input_address IS NOT NULL
  ) WHERE rn = 1
)"""

_CACHE = """
cache AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT address_geocode_key, geocode_status, geocode_match_type, census_matched_address, address_latitude,
           address_longitude, census_tract,
           row_number() OVER (PARTITION BY address_geocode_key ORDER BY cached_at DESC, geocode_status,
             geocode_match_type DESC NULLS LAST, census_matched_address DESC NULLS LAST,
             address_latitude DESC NULLS LAST, address_longitude DESC NULLS LAST, census_tract DESC NULLS LAST) AS rn
    FROM geocode_cache WHERE geocode_status IN ('matched', 'no_match')
  ) WHERE rn = 1
)"""

_UNIQUE = """
firsts AS (
  SELECT address_geocode_key, min(source_row) AS first_row, count(*) AS n_rows,
         arg_min(street, source_row) AS address_street, arg_min(a_city, source_row) AS address_city,
         arg_min(a_state, source_row) AS address_state, arg_min(a_zip5, source_row) AS address_zip5
  FROM ingested WHERE address_geocode_key IS NOT NULL GROUP BY address_geocode_key
),
uniq AS (
  SELECT 'ADDR_' || CAST(row_number() OVER (ORDER BY first_row) AS VARCHAR) AS address_id,
         row_number() OVER (ORDER BY first_row) AS address_ordinal, address_geocode_key, address_street,
         address_city, address_state, address_zip5, n_rows
  FROM firsts
),
pending AS (
  SELECT * EXCLUDE (n_rows) FROM uniq
  WHERE address_geocode_key NOT IN (SELECT address_geocode_key FROM geocode_cache)
)"""

_ENRICHED = """
enriched AS (
  SELECT i.*,
         CASE WHEN i.address_geocode_key IS NULL THEN 'invalid_address'
              WHEN c.address_geocode_key IS NOT NULL THEN c.geocode_status
              WHEN a.input_address IS NOT NULL THEN a.geocode_status
              ELSE 'no_match' END AS geocode_status,
         CASE WHEN c.address_geocode_key IS NOT NULL THEN c.geocode_status = 'matched'
              ELSE coalesce(a.geocode_status = 'matched', false) END AS m,
         CASE WHEN m THEN CASE WHEN c.address_geocode_key IS NOT NULL THEN c.geocode_match_type ELSE a.match_type END END
           AS geocode_match_type,
         CASE WHEN m THEN CASE WHEN c.address_geocode_key IS NOT NULL THEN c.census_matched_address ELSE a.matched_address END END
           AS census_matched_address,
         CASE WHEN m THEN CASE WHEN c.address_geocode_key IS NOT NULL THEN c.address_latitude ELSE a.latitude END END
           AS address_latitude,
         CASE WHEN m THEN CASE WHEN c.address_geocode_key IS NOT NULL THEN c.address_longitude ELSE a.longitude END END
           AS address_longitude,
         CASE WHEN m THEN CASE WHEN c.address_geocode_key IS NOT NULL THEN c.census_tract ELSE a.census_tract END END
           AS census_tract,
         coalesce(regexp_matches(i.street, '^P\\.?\\s*O\\.?\\s*BOX', 'i'), false) AS is_po_box
  FROM ingested i
  LEFT JOIN cache c ON i.address_geocode_key = c.address_geocode_key
  LEFT JOIN payment_answers a ON i.address_geocode_key = a.input_address
)"""

_FLAG_EXPRS = {
    **{k: f"regexp_matches(coalesce(payee_name_clean, ''), '{v}')" for k, v in _FAMILIES.items()},
    "compact": "regexp_full_match(coalesce(payee_name_clean, ''), '[A-Z][A-Z&.-]{3,}')",
    "missing_name": "payee_name_clean IS NULL",
}


def _flags_cte(source: str) -> str:
    flags = ", ".join(f"{v} AS flag_{k}" for k, v in _FLAG_EXPRS.items())
    overlap = (" + ".join(f"CAST({x} AS INTEGER)" for x in (
        "flag_government", "(flag_bank OR flag_credit OR flag_finance)", "flag_trust", "flag_farm",
        "flag_suffix", "flag_organization", "flag_compact")))
    return f"""
named AS (SELECT *, upper(formatted_payee_name) AS payee_name_clean FROM {source}),
flagged0 AS (SELECT *, {flags} FROM named),
flagged AS (SELECT *, {overlap} AS rule_overlap_count FROM flagged0)"""


_OVERRIDES = f"""
override_labels AS (
  SELECT {_uclean("payee_name_upper")} AS name, {_clean("payee_type_manual")} AS t,
         {_clean("payee_type_detail_manual")} AS d
  FROM payee_overrides
),
usable_overrides AS (
  SELECT name, min(t) AS t, min(d) AS d FROM override_labels WHERE name IS NOT NULL
  GROUP BY name HAVING count(DISTINCT (t, d)) = 1
)"""

_DETAIL = """CASE
  WHEN flag_missing_name THEN 'missing_payee_name'
  WHEN flag_government THEN 'government_fsa_usda'
  WHEN flag_bank THEN 'financial_bank'
  WHEN flag_credit THEN 'financial_credit'
  WHEN flag_finance THEN 'financial_finance_company'
  WHEN flag_trust THEN 'person_trust'
  WHEN flag_farm AND flag_suffix THEN 'farm_ranch_entity'
  WHEN flag_farm THEN 'farm_ranch_keyword'
  WHEN flag_suffix THEN 'other_business_entity'
  WHEN flag_organization THEN 'other_organization'
  WHEN flag_compact THEN 'other_compact_org_name'
  ELSE 'residual_person' END"""

_TYPE_OF_DETAIL = """CASE rule_detail
  WHEN 'missing_payee_name' THEN 'other' WHEN 'government_fsa_usda' THEN 'government'
  WHEN 'financial_bank' THEN 'financial_institution' WHEN 'financial_credit' THEN 'financial_institution'
  WHEN 'financial_finance_company' THEN 'financial_institution' WHEN 'person_trust' THEN 'person_trust'
  WHEN 'farm_ranch_entity' THEN 'farm_ranch' WHEN 'farm_ranch_keyword' THEN 'farm_ranch'
  WHEN 'residual_person' THEN 'person' ELSE 'other' END"""


def _classified_cte(source: str) -> str:
    return _flags_cte(source) + "," + _OVERRIDES + f""",
ruled AS (SELECT *, {_DETAIL} AS rule_detail FROM flagged),
classified AS (
  SELECT r.*, o.name IS NOT NULL AS flag_manual_override,
         coalesce(o.d, r.rule_detail) AS payee_type_detail,
         coalesce(o.t, {_TYPE_OF_DETAIL}) AS payee_type
  FROM ruled r LEFT JOIN usable_overrides o ON r.payee_name_clean = o.name
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_ENRICH_CTES = (_INGESTED, _REPLY_LINES, _PAYMENT_ANSWERS, _CACHE, _ENRICHED)

_SUMMARY_INPUT = """
summary_input AS (
  SELECT *, CAST(year(payment_date) AS INTEGER) AS payment_year,
         coalesce(accounting_program_description, 'Missing program description') AS program,
         coalesce(payee_type, 'missing_payee_type') AS ptype,
         census_tract IS NOT NULL AS has_census_tract,
         CAST(amount AS DECIMAL(38, 2)) AS cents
  FROM classified
)"""

_SUMMARY = _with(*_ENRICH_CTES, _classified_cte("enriched"), _SUMMARY_INPUT)


def _count_share(by: str, out: str) -> str:
    return _SUMMARY + f"""
SELECT payment_year, {by} AS {out}, payment_count,
       CAST(sum(payment_count) OVER (PARTITION BY payment_year) AS BIGINT) AS year_total_count,
       payment_count / sum(payment_count) OVER (PARTITION BY payment_year) AS payment_share
FROM (SELECT payment_year, {by}, count(*) AS payment_count FROM summary_input GROUP BY ALL)"""


def _amount_share(by: str, out: str) -> str:
    return _SUMMARY + f"""
SELECT payment_year, {by} AS {out}, CAST(t AS DOUBLE) AS total_amount,
       CAST(sum(t) OVER (PARTITION BY payment_year) AS DOUBLE) AS year_total_amount,
       CASE WHEN sum(t) OVER (PARTITION BY payment_year) <> 0
            THEN CAST(t AS DOUBLE) / CAST(sum(t) OVER (PARTITION BY payment_year) AS DOUBLE) END AS amount_share
FROM (SELECT payment_year, {by}, coalesce(sum(cents), 0) AS t FROM summary_input GROUP BY ALL)"""


PROGRAM_PAYMENT_COUNTS = _count_share("program", "accounting_program_description")
PROGRAM_AMOUNT_SHARES = _amount_share("program", "accounting_program_description")
PAYEE_TYPE_COUNTS = _count_share("ptype", "payee_type")
PAYEE_TYPE_AMOUNT_SHARES = _amount_share("ptype", "payee_type")

_STATE_AMOUNTS = """
state_totals AS (
  SELECT payment_year, coalesce(state_abbreviation, 'Missing') AS state_abbreviation, count(*) AS payment_count,
         CAST(coalesce(sum(cents), 0) AS DOUBLE) AS total_amount
  FROM summary_input GROUP BY ALL
)"""

STATE_AMOUNTS = _with(*_ENRICH_CTES, _classified_cte("enriched"), _SUMMARY_INPUT, _STATE_AMOUNTS) + """
SELECT * FROM state_totals"""

TOP_STATES_BY_YEAR = _with(*_ENRICH_CTES, _classified_cte("enriched"), _SUMMARY_INPUT, _STATE_AMOUNTS) + """
SELECT payment_year, CAST(rank AS INTEGER) AS rank, state_abbreviation, total_amount, payment_count FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_year ORDER BY total_amount DESC, state_abbreviation) AS rank
  FROM state_totals
) WHERE rank <= 15"""

PAYEE_TYPE_ORDER = _SUMMARY + """
SELECT payee_type, CAST(overall AS DOUBLE) AS overall_amount,
       CAST(row_number() OVER (ORDER BY overall DESC, payee_type) AS INTEGER) AS type_rank
FROM (SELECT ptype AS payee_type, coalesce(sum(cents), 0) AS overall FROM summary_input GROUP BY ALL)"""

_COVERAGE = """
coverage AS (
  SELECT CAST(payment_year AS VARCHAR) AS payment_year, count(*) AS total_rows,
         count_if(has_census_tract) AS with_tract
  FROM summary_input GROUP BY summary_input.payment_year
  UNION ALL
  SELECT 'Overall', count(*), count_if(has_census_tract) FROM summary_input
)"""

COVERAGE_AUDIT = _with(*_ENRICH_CTES, _classified_cte("enriched"), _SUMMARY_INPUT, _COVERAGE) + """
SELECT payment_year, total_rows, CAST(with_tract AS BIGINT) AS rows_with_census_tract,
       CAST(total_rows - with_tract AS BIGINT) AS rows_missing_census_tract,
       (total_rows - with_tract) / total_rows AS share_missing_census_tract,
       with_tract / total_rows AS share_with_census_tract
FROM coverage"""

TRACT_PAYMENT_COUNTS = _with(*_ENRICH_CTES) + """
SELECT census_tract, count(*) AS payment_count FROM enriched WHERE census_tract IS NOT NULL GROUP BY ALL"""

TRACT_PAYMENT_AMOUNTS = _with(*_ENRICH_CTES) + """
SELECT census_tract, CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 2))), 0) AS DOUBLE) AS total_amount
FROM enriched WHERE census_tract IS NOT NULL GROUP BY ALL"""

SUMMARY_METADATA = _with(*_ENRICH_CTES) + """
SELECT count(*) AS source_row_total, count(census_tract) AS tract_row_total FROM enriched"""

RECONCILE_TOTALS = _with(*_ENRICH_CTES, _classified_cte("enriched"), _SUMMARY_INPUT, _COVERAGE) + """,
src AS (SELECT CAST(count(*) AS DOUBLE) AS n, CAST(coalesce(sum(cents), 0) AS DOUBLE) AS amt,
               CAST(count(census_tract) AS DOUBLE) AS tracts FROM summary_input),
checks AS (
  SELECT 'program_counts' AS "check", n AS expected, n AS actual, false AS is_amount FROM src
  UNION ALL SELECT 'payee_counts', n, n, false FROM src
  UNION ALL SELECT 'program_amounts', amt, amt, true FROM src
  UNION ALL SELECT 'payee_amounts', amt, amt, true FROM src
  UNION ALL SELECT 'tract_rows', tracts, (SELECT CAST(with_tract AS DOUBLE) FROM coverage
                                          WHERE payment_year = 'Overall'), false FROM src
)
SELECT "check", expected, actual,
       CASE WHEN is_amount THEN abs(expected - actual) <= 1e-8 * greatest(abs(expected), abs(actual))
            ELSE expected = actual END AS ok
FROM checks"""

# Ingest --------------------------------------------------------------------------

PAYMENT_INGEST = _with(_INGESTED) + """
SELECT source_row, row_number() OVER (ORDER BY source_row) AS row_id, source_sheet_name, formatted_payee_name,
       state_abbreviation, amount, payment_date, accounting_program_description, accounting_program_year,
       street AS address_street, address_information_line AS address_line_aux, a_city AS address_city,
       a_state AS address_state, a_zip5 AS address_zip5, address_geocode_key,
       address_geocode_key IS NOT NULL AS address_is_geocode_ready
FROM ingested"""

INGEST_PROFILE = _with(_INGESTED) + """
SELECT count(*) AS total_rows, count(address_geocode_key) AS ready_rows,
       count(DISTINCT address_geocode_key) AS distinct_keys FROM ingested"""

COLUMN_PROFILE = _with(_INGESTED) + f"""
SELECT source_sheet_name, column_name, count(*) AS n_rows, count_if(v IS NULL) AS n_missing,
       min(d) AS min_date, max(d) AS max_date
FROM (
  SELECT source_sheet_name, payment_date AS d,
         unnest([{", ".join(f"'{c}'" for c in _RAW_COLUMNS)}]) AS column_name,
         unnest([{", ".join("CAST(amount AS VARCHAR)" if c == "disbursement_amount" else
                            "CAST(payment_date AS VARCHAR)" if c == "payment_date" else c
                            for c in _RAW_COLUMNS)}]) AS v
  FROM ingested
) GROUP BY ALL"""

# Addresses and lookups -------------------------------------------------------------

UNIQUE_ADDRESSES = _with(_INGESTED, _UNIQUE) + "SELECT * FROM uniq"

PENDING_ADDRESSES = _with(_INGESTED, _UNIQUE) + "SELECT * FROM pending"

_BATCHES = """
batched AS (
  SELECT *, CAST(ceil(row_number() OVER (ORDER BY address_ordinal) / 10000) AS BIGINT) AS batch_no FROM pending
)"""

BATCH_PLAN = _with(_INGESTED, _UNIQUE, _BATCHES) + """
SELECT batch_no, count(*) AS n_addresses, min(address_ordinal) AS first_ordinal, max(address_ordinal) AS last_ordinal
FROM batched GROUP BY batch_no"""

REQUEST_LINES = _with(_INGESTED, _UNIQUE, _BATCHES) + """
SELECT address_id, batch_no,
       concat_ws(',', list_transform([address_id, address_street, address_city, address_state, address_zip5],
                                     lambda f: '"' || replace(coalesce(f, ''), '"', '""') || '"')) AS request_line
FROM batched"""

PREFLIGHT_REPORT = _with(_INGESTED, _UNIQUE, _REPLY_LINES, _PAYMENT_ANSWERS) + """
SELECT p.address_id, p.address_street, p.address_city, p.address_state, p.address_zip5,
       coalesce(a.geocode_status, 'no_match') AS geocode_status,
       CASE WHEN a.geocode_status = 'matched' THEN a.matched_address END AS census_matched_address,
       CASE WHEN a.geocode_status = 'matched' THEN a.latitude END AS address_latitude,
       CASE WHEN a.geocode_status = 'matched' THEN a.longitude END AS address_longitude,
       CASE WHEN a.geocode_status = 'matched' THEN a.census_tract END AS census_tract
FROM (SELECT * FROM pending ORDER BY address_ordinal LIMIT 10) p
LEFT JOIN payment_answers a ON p.address_geocode_key = a.input_address"""

BATCH_FAILURES = f"""
SELECT request_set, batch_no, count(*) AS attempts, arg_max(http_status, (received_at, reply_id)) AS last_http_status,
       'batch_request_failed' AS reason
FROM geocoder_replies GROUP BY request_set, batch_no
HAVING NOT bool_or(coalesce(http_status = 200 AND {_clean("body")} IS NOT NULL
                            AND NOT starts_with({_clean("body")}, '<'), false))"""

LOOKUP_CACHE = _with(_CACHE) + "SELECT * FROM cache"

REPLY_PARSE = _with(_REPLY_LINES) + """
SELECT reply_id, request_set, request_id, input_address, match_status, geocode_status, match_type, matched_address,
       longitude, latitude, census_tract
FROM parsed"""

_LOOKUP_TABLE = """
lookup AS (
  SELECT *, 'cached' AS origin FROM cache
  UNION ALL
  SELECT p.address_geocode_key, coalesce(a.geocode_status, 'no_match'),
         CASE WHEN a.geocode_status = 'matched' THEN a.match_type END,
         CASE WHEN a.geocode_status = 'matched' THEN a.matched_address END,
         CASE WHEN a.geocode_status = 'matched' THEN a.latitude END,
         CASE WHEN a.geocode_status = 'matched' THEN a.longitude END,
         CASE WHEN a.geocode_status = 'matched' THEN a.census_tract END, 'new'
  FROM pending p LEFT JOIN payment_answers a ON p.address_geocode_key = a.input_address
)"""

LOOKUP_TABLE = _with(_INGESTED, _UNIQUE, _REPLY_LINES, _PAYMENT_ANSWERS, _CACHE, _LOOKUP_TABLE) + """
SELECT * FROM lookup"""

GEOCODE_ENRICH = _with(*_ENRICH_CTES) + """
SELECT source_row, address_geocode_key, geocode_status, geocode_match_type, census_matched_address,
       address_latitude, address_longitude, census_tract, is_po_box
FROM enriched"""

GEOCODE_AUDIT = _with(*_ENRICH_CTES, _UNIQUE, _LOOKUP_TABLE) + """,
r AS (
  SELECT count(*) AS total_rows, count(address_geocode_key) AS geocode_ready_rows,
         count_if(geocode_status = 'invalid_address') AS invalid_address_rows,
         count_if(geocode_status = 'matched') AS matched_rows, count_if(geocode_status = 'no_match') AS no_match_rows,
         count(DISTINCT address_geocode_key) AS unique_ready_addresses,
         coalesce(bool_and(length(census_tract) = 11), true) AS tract_length_11_check,
         count_if(is_po_box) AS po_box_rows, count_if(is_po_box AND geocode_status = 'matched') AS po_box_matched_rows,
         count_if(is_po_box AND geocode_status = 'no_match') AS po_box_no_match_rows
  FROM enriched
),
k AS (SELECT count_if(geocode_status = 'matched') AS matched_unique_addresses,
             count_if(geocode_status = 'no_match') AS no_match_unique_addresses FROM lookup)
SELECT total_rows, geocode_ready_rows, invalid_address_rows, matched_rows, no_match_rows, unique_ready_addresses,
       matched_unique_addresses, no_match_unique_addresses, tract_length_11_check, po_box_rows,
       po_box_matched_rows, po_box_no_match_rows,
       CASE WHEN no_match_rows > 0 THEN po_box_no_match_rows / no_match_rows END AS po_box_share_of_no_match_rows
FROM r, k"""

TRACT_CODE_CHECK = _with(*_ENRICH_CTES) + """
SELECT count(*) AS n_tracts, count_if(length(census_tract) <> 11) AS n_bad,
       count_if(length(census_tract) <> 11) = 0 AS ok
FROM enriched WHERE census_tract IS NOT NULL"""

ADDRESS_FREQUENCY = _with(*_ENRICH_CTES) + """
SELECT 'address' AS dimension, address_geocode_key AS value, count(*) AS n_rows
FROM enriched WHERE geocode_status = 'matched' GROUP BY ALL
UNION ALL
SELECT 'payee', formatted_payee_name, count(*) FROM enriched WHERE geocode_status = 'matched' GROUP BY ALL
UNION ALL
SELECT 'program', accounting_program_description, count(*) FROM enriched GROUP BY ALL"""

PAYEE_DISTINCT_GAP = _with(*_ENRICH_CTES) + """,
top_name AS (
  SELECT formatted_payee_name FROM enriched WHERE formatted_payee_name IS NOT NULL
  GROUP BY ALL ORDER BY count(*) DESC, formatted_payee_name LIMIT 1
),
per_state AS (
  SELECT state_fsa_name,
         count(DISTINCT county_fsa_name) + max(CASE WHEN county_fsa_name IS NULL THEN 1 ELSE 0 END) AS n_county,
         count(DISTINCT address_geocode_key) + max(CASE WHEN address_geocode_key IS NULL THEN 1 ELSE 0 END)
           AS n_address
  FROM enriched WHERE formatted_payee_name = (SELECT formatted_payee_name FROM top_name)
  GROUP BY state_fsa_name
)
SELECT state_fsa_name, n_county, n_address, n_county - n_address AS diff FROM per_state WHERE n_county < n_address"""

ROW_PRESERVATION = _with(*_ENRICH_CTES, _classified_cte("enriched")) + """,
stages AS (
  SELECT 'ingest' AS stage, source_row FROM ingested
  UNION ALL SELECT 'enrich', source_row FROM enriched
  UNION ALL SELECT 'classify', source_row FROM classified
),
per_id AS (
  SELECT stage, id, sum(i) AS n_in, sum(o) AS n_out FROM (
    SELECT s.stage, f.source_row AS id, 1 AS i, 0 AS o
    FROM (VALUES ('ingest'), ('enrich'), ('classify')) s(stage), farm_payments f
    UNION ALL SELECT stage, source_row, 0, 1 FROM stages
  ) GROUP BY ALL
)
SELECT stage, CAST(sum(n_in) AS BIGINT) AS input_rows, CAST(sum(n_out) AS BIGINT) AS output_rows,
       count_if(n_in > 0 AND n_out = 0) AS missing_ids, count_if(n_out > 0 AND (n_in = 0 OR n_out > 1)) AS extra_ids,
       sum(n_in) = sum(n_out) AND count_if(n_in > 0 AND n_out = 0) = 0
         AND count_if(n_out > 0 AND (n_in = 0 OR n_out > 1)) = 0 AS ok
FROM per_id GROUP BY stage"""

# Classification --------------------------------------------------------------------

PAYEE_RULE_FLAGS = _with(_INGESTED, _flags_cte("ingested")) + f"""
SELECT source_row, {", ".join(f"flag_{k}" for k in _FLAG_EXPRS)}, rule_overlap_count FROM flagged"""

PAYEE_CLASSIFICATION = _with(_INGESTED, _classified_cte("ingested")) + """
SELECT source_row, payee_name_clean, payee_type_detail, payee_type FROM classified"""

SUBSTRING_CLASSIFICATION = _with(_INGESTED) + """
SELECT source_row, CASE
  WHEN contains(n, 'FARM SERVICE AGENCY') OR contains(n, 'USDA') OR contains(n, 'FSA') OR contains(n, 'FARM CREDIT')
    OR contains(n, 'COMMODITY CREDIT') OR contains(n, 'CCC') THEN 'government'
  WHEN contains(n, 'FINANCE') OR contains(n, 'CREDIT UNION') OR contains(n, 'BANK') THEN 'bank_fi'
  WHEN contains(n, 'FARMS') OR contains(n, 'DAIRY') OR contains(n, 'LLC') THEN 'farm_holding_company'
  ELSE 'other' END AS payee_category_draft
FROM (SELECT source_row, coalesce(upper(formatted_payee_name), '') AS n FROM ingested)"""

OVERRIDE_CONFLICTS = f"""
SELECT {_uclean("payee_name_upper")} AS payee_name_upper, count(*) AS n_entries,
       count(DISTINCT ({_clean("payee_type_manual")}, {_clean("payee_type_detail_manual")})) AS n_labels,
       count(DISTINCT ({_clean("payee_type_manual")}, {_clean("payee_type_detail_manual")})) > 1 AS conflicting
FROM payee_overrides GROUP BY 1 HAVING count(*) > 1"""

PAYEE_NULL_CHECK = _with(_INGESTED, _classified_cte("ingested")) + """
SELECT count_if(payee_type IS NULL) AS null_type_rows, count(year(payment_date)) AS dated_rows,
       count_if(payee_type IS NULL) = 0 AND count(year(payment_date)) > 0 AS ok
FROM classified"""

_CLASSIFIED_ONLY = _with(_INGESTED, _classified_cte("ingested"))

PAYEE_CATEGORY_COUNTS = _CLASSIFIED_ONLY + "SELECT payee_type, count(*) AS n_rows FROM classified GROUP BY ALL"

PAYEE_DETAIL_COUNTS = _CLASSIFIED_ONLY + """
SELECT payee_type, payee_type_detail, count(*) AS n_rows FROM classified GROUP BY ALL"""

_TOP_NAMES = """
top_names AS (
  SELECT payee_type, payee_type_detail, formatted_payee_name, CAST(rank_within_detail AS INTEGER) AS rank_within_detail,
         n_rows
  FROM (
    SELECT *, row_number() OVER (PARTITION BY payee_type, payee_type_detail
                                 ORDER BY n_rows DESC, formatted_payee_name) AS rank_within_detail
    FROM (SELECT payee_type, payee_type_detail, formatted_payee_name, count(*) AS n_rows
          FROM classified WHERE formatted_payee_name IS NOT NULL GROUP BY ALL)
  ) WHERE rank_within_detail <= 10
)"""

TOP_PAYEE_NAMES_BY_DETAIL = _with(_INGESTED, _classified_cte("ingested"), _TOP_NAMES) + "SELECT * FROM top_names"

RULE_OVERLAP_COUNTS = _CLASSIFIED_ONLY + """
SELECT rule_overlap_count, count(*) AS n_rows, count_if(flag_manual_override) AS n_overridden
FROM classified GROUP BY ALL"""

PAYEE_AUDIT = _with(_INGESTED, _classified_cte("ingested"), _TOP_NAMES) + """
SELECT 'category_counts' AS audit_table, payee_type, NULL AS payee_type_detail, NULL AS formatted_payee_name,
       CAST(NULL AS INTEGER) AS rank_within_detail, CAST(NULL AS INTEGER) AS rule_overlap_count, count(*) AS n_rows
FROM classified GROUP BY payee_type
UNION ALL
SELECT 'detail_counts', payee_type, payee_type_detail, NULL, NULL, NULL, count(*) FROM classified
GROUP BY payee_type, payee_type_detail
UNION ALL
SELECT 'top_names_by_detail', payee_type, payee_type_detail, formatted_payee_name, rank_within_detail, NULL, n_rows
FROM top_names
UNION ALL
SELECT 'rule_overlap_counts', NULL, NULL, NULL, NULL, rule_overlap_count, count(*) FROM classified
GROUP BY rule_overlap_count"""

RULE_HIT_PROFILE = _with(_INGESTED, _flags_cte("ingested")) + f""",
hits AS (
  SELECT family, payee_name_clean FROM (
    SELECT payee_name_clean, unnest([{", ".join(f"'{k}'" for k in _FLAG_EXPRS)}]) AS family,
           unnest([{", ".join(f"flag_{k}" for k in _FLAG_EXPRS)}]) AS hit
    FROM flagged
  ) WHERE hit
),
family_rows AS (SELECT family, count(*) AS family_rows FROM hits GROUP BY family),
names AS (
  SELECT family, payee_name_clean, count(*) AS name_rows FROM hits WHERE payee_name_clean IS NOT NULL GROUP BY ALL
)
SELECT n.family, f.family_rows, CAST(n.rank AS INTEGER) AS rank, n.payee_name_clean, n.name_rows
FROM (SELECT *, row_number() OVER (PARTITION BY family ORDER BY name_rows DESC, payee_name_clean) AS rank
      FROM names) n
JOIN family_rows f USING (family) WHERE n.rank <= 10"""

# Tracts and maps --------------------------------------------------------------------

_NON_CONTINENTAL = "('02', '15', '60', '66', '69', '72', '78')"

CONTINENTAL_TRACTS = f"""
SELECT geoid10 AS GEOID10, statefp10 AS STATEFP10, NOT coalesce(statefp10 IN {_NON_CONTINENTAL}, false) AS continental
FROM tract_boundaries"""

TRACT_LAYER = _with(*_ENRICH_CTES) + """,
per_tract AS (
  SELECT census_tract, count(*) AS payment_count,
         CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 2))), 0) AS DOUBLE) AS total_amount
  FROM enriched WHERE census_tract IS NOT NULL GROUP BY census_tract
)
SELECT b.geoid10 AS GEOID10, b.statefp10 AS STATEFP10, b.geometry, p.payment_count, p.total_amount
FROM tract_boundaries b LEFT JOIN per_tract p ON b.geoid10 = p.census_tract"""

MAP_COVERAGE = _with(*_ENRICH_CTES) + f""",
ids AS (SELECT DISTINCT geoid10, statefp10 IN {_NON_CONTINENTAL} AS other FROM tract_boundaries),
j AS (SELECT e.census_tract, ids.geoid10, ids.other FROM enriched e LEFT JOIN ids ON e.census_tract = ids.geoid10)
SELECT count_if(census_tract IS NOT NULL AND geoid10 IS NOT NULL AND NOT coalesce(other, false)) AS continental_rows,
       count_if(census_tract IS NOT NULL AND geoid10 IS NOT NULL AND coalesce(other, false)) AS noncontinental_rows,
       count_if(census_tract IS NULL) AS no_tract_rows,
       count_if(census_tract IS NOT NULL AND geoid10 IS NULL) AS no_boundary_rows
FROM j"""

GRID_BINS = _with(*_ENRICH_CTES) + """
SELECT CAST(year(payment_date) AS INTEGER) AS payment_year, CAST(floor(address_longitude / 0.5) AS BIGINT) AS cell_x,
       CAST(floor(address_latitude / 0.5) AS BIGINT) AS cell_y, count(*) AS payment_count,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 2))), 0) AS DOUBLE) AS total_amount
FROM enriched WHERE address_latitude IS NOT NULL AND address_longitude IS NOT NULL GROUP BY ALL"""

COORDINATE_COVERAGE = _with(*_ENRICH_CTES) + """,
c AS (
  SELECT CAST(year(payment_date) AS VARCHAR) AS payment_year,
         address_latitude IS NULL OR address_longitude IS NULL AS missing,
         NOT (address_latitude IS NULL OR address_longitude IS NULL)
           AND (address_longitude < -180 OR address_longitude > -60 OR address_latitude < 15
                OR address_latitude > 75) AS outside
  FROM enriched
),
g AS (
  SELECT payment_year, count(*) AS total_rows, count_if(missing) AS missing_rows, count_if(outside) AS outside_rows
  FROM c GROUP BY payment_year
  UNION ALL SELECT 'Overall', count(*), count_if(missing), count_if(outside) FROM c
)
SELECT payment_year, total_rows, total_rows - missing_rows - outside_rows AS usable_rows, missing_rows, outside_rows
FROM g"""

EVER_TREATED_TRACTS = f"""
SELECT {_pad("CAST(tract_fips AS VARCHAR)", 11)} AS tract_fips, bool_or(coalesce(treated, false)) AS ever_treated,
       CASE WHEN bool_or(coalesce(treated, false)) THEN 'Ever tract-waived' ELSE 'Never tract-waived' END
         AS status_label
FROM tract_panel GROUP BY 1"""

# Loans -------------------------------------------------------------------------------

_LOAN_KEYS = f"""
state_names AS (SELECT * FROM (VALUES {_STATES}) AS s(abbr, name)),
state_lookup AS (SELECT abbr AS k, name FROM state_names UNION ALL SELECT upper(name), name FROM state_names),
loan_keys AS (
  SELECT l.*, bs.name AS borr_state_name, ks.name AS bank_state_name,
         {_clean("l.borr_street")} || ', ' || {_clean("l.borr_city")} || ', ' || bs.name || ', ' || {_zip5("l.borr_zip")}
           AS borr_address_key,
         {_clean("l.bank_street")} || ', ' || {_clean("l.bank_city")} || ', ' || ks.name || ', ' || {_zip5("l.bank_zip")}
           AS bank_address_key
  FROM sba_loans l
  LEFT JOIN state_lookup bs ON {_uclean("l.borr_state")} = bs.k
  LEFT JOIN state_lookup ks ON {_uclean("l.bank_state")} = ks.k
)"""

LOAN_ADDRESS_KEYS = _with(_LOAN_KEYS) + """
SELECT loan_id, borr_state_name, borr_address_key, bank_state_name, bank_address_key FROM loan_keys"""

_LOAN_MATCHES = """
loan_matches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY input_address ORDER BY received_at DESC, reply_id DESC,
                                 line_no DESC) AS rn
    FROM parsed WHERE request_set = 'loans' AND input_address IS NOT NULL AND match_status = 'Match'
  ) WHERE rn = 1
),
loans_enriched AS (
  SELECT k.loan_id, k.borr_address_key, b.latitude AS borr_latitude, b.longitude AS borr_longitude,
         b.census_tract AS borr_census_tract, k.bank_address_key, n.latitude AS bank_latitude,
         n.longitude AS bank_longitude
  FROM loan_keys k
  LEFT JOIN loan_matches b ON k.borr_address_key = b.input_address
  LEFT JOIN loan_matches n ON k.bank_address_key = n.input_address
)"""

LOAN_GEOCODE_ENRICH = _with(_LOAN_KEYS, _REPLY_LINES, _LOAN_MATCHES) + "SELECT * FROM loans_enriched"

ROLE_MATCH_SUMMARY = _with(_LOAN_KEYS, _REPLY_LINES, _LOAN_MATCHES) + """
SELECT count(*) AS total_rows,
       count_if(borr_latitude IS NOT NULL AND borr_longitude IS NOT NULL) AS borrower_matched_rows,
       count_if(bank_latitude IS NOT NULL AND bank_longitude IS NOT NULL) AS bank_matched_rows,
       coalesce(bool_and(length(borr_census_tract) = 11), true) AS tract_length_11_check
FROM loans_enriched"""


# Further descriptive tables ---------------------------------------------------------

PAYEE_TYPE_STATE_SHARES = _SUMMARY + """,
per_type AS (
  SELECT payment_year, coalesce(state_abbreviation, 'Missing') AS state_abbreviation, ptype AS payee_type,
         count(*) AS payment_count, coalesce(sum(cents), 0) AS t
  FROM summary_input GROUP BY ALL
)
SELECT payment_year, state_abbreviation, payee_type, payment_count, CAST(t AS DOUBLE) AS total_amount,
       CAST(sum(t) OVER w AS DOUBLE) AS state_total_amount,
       CASE WHEN sum(t) OVER w <> 0 THEN CAST(t AS DOUBLE) / CAST(sum(t) OVER w AS DOUBLE) END AS amount_share
FROM per_type WINDOW w AS (PARTITION BY payment_year, state_abbreviation)"""

PROGRAM_YEAR_LAG = _with(_INGESTED) + """
SELECT CAST(year(payment_date) AS INTEGER) AS payment_year, accounting_program_year,
       CAST(year(payment_date) AS INTEGER) - TRY_CAST(accounting_program_year AS INTEGER) AS lag_years,
       count(*) AS payment_count,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 2))), 0) AS DOUBLE) AS total_amount
FROM ingested GROUP BY 1, 2"""

TREATED_TRACT_PAYMENTS = _with(*_ENRICH_CTES) + f""",
panel AS (
  SELECT {_pad("CAST(tract_fips AS VARCHAR)", 11)} AS tract, bool_or(coalesce(treated, false)) AS ever_treated
  FROM tract_panel GROUP BY 1
)
SELECT CAST(year(e.payment_date) AS INTEGER) AS payment_year,
       CASE WHEN e.census_tract IS NULL THEN 'no_tract' WHEN p.tract IS NULL THEN 'not_in_panel'
            WHEN p.ever_treated THEN 'ever_treated' ELSE 'never_treated' END AS treatment_status,
       count(*) AS payment_count,
       CAST(coalesce(sum(CAST(e.amount AS DECIMAL(38, 2))), 0) AS DOUBLE) AS total_amount
FROM enriched e LEFT JOIN panel p ON e.census_tract = p.tract GROUP BY 1, 2"""


PAYEE_CONCENTRATION = _CLASSIFIED_ONLY + """,
per_payee AS (
  SELECT CAST(year(payment_date) AS INTEGER) AS payment_year, payee_name_clean,
         coalesce(sum(CAST(amount AS DECIMAL(38, 2))), 0) AS amount
  FROM classified WHERE payee_name_clean IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payment_year ORDER BY amount DESC, payee_name_clean) AS r,
         count(*) OVER (PARTITION BY payment_year) AS n
  FROM per_payee
)
SELECT payment_year, max(n) AS n_payees, CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE r <= ceil(n * 0.01)), 0) AS DOUBLE) AS top_1pct_amount,
       CASE WHEN sum(amount) <> 0 THEN CAST(coalesce(sum(amount) FILTER (WHERE r <= ceil(n * 0.01)), 0) AS DOUBLE)
            / CAST(sum(amount) AS DOUBLE) END AS top_1pct_share,
       CAST(coalesce(sum(amount) FILTER (WHERE r <= ceil(n * 0.10)), 0) AS DOUBLE) AS top_10pct_amount,
       CASE WHEN sum(amount) <> 0 THEN CAST(coalesce(sum(amount) FILTER (WHERE r <= ceil(n * 0.10)), 0) AS DOUBLE)
            / CAST(sum(amount) AS DOUBLE) END AS top_10pct_share
FROM ranked GROUP BY payment_year"""


# Research tables ----------------------------------------------------------------------

TRACT_YEAR_PANEL = _with(*_ENRICH_CTES) + f""",
panel AS (
  SELECT {_pad("CAST(tract_fips AS VARCHAR)", 11)} AS census_tract, panel_year, bool_or(coalesce(treated, false)) AS treated
  FROM tract_panel GROUP BY 1, 2
),
starts AS (SELECT census_tract, min(panel_year) AS first_year FROM panel WHERE treated GROUP BY 1)
SELECT p.census_tract, p.panel_year, p.treated, s.first_year AS first_treated_year,
       p.panel_year - s.first_year AS years_since_treatment, count(e.source_row) AS payment_count,
       count(DISTINCT upper(e.formatted_payee_name)) AS payee_count,
       CAST(coalesce(sum(CAST(e.amount AS DECIMAL(38, 2))), 0) AS DOUBLE) AS total_amount
FROM panel p LEFT JOIN starts s ON p.census_tract = s.census_tract
LEFT JOIN enriched e ON e.census_tract = p.census_tract AND year(e.payment_date) = p.panel_year
GROUP BY 1, 2, 3, 4, 5"""

TRACT_AMOUNTS_ALLOCATED = _with(*_ENRICH_CTES) + f""",
paid AS (
  SELECT {_pad("state_fsa_code", 2)} || '-' || {_pad("county_fsa_code", 3)} AS county,
         nullif(census_tract, '00000000000') AS tract, coalesce(amount, 0) AS amount
  FROM enriched
),
rows_by_tract AS (
  SELECT county, tract, count(*) / sum(count(*)) OVER (PARTITION BY county) AS share
  FROM paid WHERE county IS NOT NULL AND tract IS NOT NULL GROUP BY 1, 2
),
moved AS (
  SELECT r.tract, sum(p.amount * coalesce(r.share, 1)) AS amount
  FROM paid p LEFT JOIN rows_by_tract r ON p.county = r.county WHERE p.tract IS NULL GROUP BY 1
),
tracts AS (
  SELECT tract, CAST(sum(CAST(amount AS DECIMAL(38, 2))) AS DOUBLE) AS placed FROM paid WHERE tract IS NOT NULL GROUP BY 1
  UNION ALL SELECT NULL, 0
)
SELECT t.tract AS census_tract, t.placed AS placed_amount, coalesce(m.amount, 0) AS allocated_amount,
       t.placed + coalesce(m.amount, 0) AS total_amount
FROM tracts t LEFT JOIN moved m ON t.tract IS NOT DISTINCT FROM m.tract"""

PAYEE_DRILLDOWN = _with(*_ENRICH_CTES) + """
SELECT formatted_payee_name, state_fsa_name, county_fsa_name, address_geocode_key, geocode_status,
       count(*) AS payment_count, CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 2))), 0) AS DOUBLE) AS total_amount
FROM enriched GROUP BY 1, 2, 3, 4, 5"""

LOAN_LOOKUP_RUN = _with(_LOAN_KEYS, _REPLY_LINES.replace("geocoder_replies", "loan_replies")) + """,
addresses AS (
  SELECT 'borrower' AS role, borr_address_key AS address_text FROM loan_keys WHERE borr_address_key IS NOT NULL
  UNION SELECT 'bank', bank_address_key FROM loan_keys WHERE bank_address_key IS NOT NULL
),
cached AS (
  SELECT * FROM loan_cache WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY role, address_text ORDER BY cached_at DESC, latitude DESC, longitude DESC,
                             census_tract DESC NULLS LAST) = 1
),
sent AS (
  SELECT * FROM lookup_requests
  QUALIFY row_number() OVER (PARTITION BY request_set, input_address ORDER BY last_reply_id DESC, request_id DESC) = 1
),
outcome AS (
  SELECT a.role, a.address_text,
         CASE WHEN c.role IS NOT NULL THEN 'cached' WHEN s.request_id IS NULL THEN 'no_response'
              WHEN g.reply_id IS NULL THEN 'batch_request_failed' WHEN p.request_id IS NULL THEN 'no_response'
              ELSE p.geocode_status END AS reason,
         c.latitude AS c_lat, c.longitude AS c_lon, c.census_tract AS c_tract,
         p.latitude AS p_lat, p.longitude AS p_lon, p.census_tract AS p_tract
  FROM addresses a
  LEFT JOIN cached c ON a.role = c.role AND a.address_text = c.address_text
  LEFT JOIN sent s ON a.role = s.request_set AND a.address_text = s.input_address
  LEFT JOIN good_replies g ON s.last_reply_id = g.reply_id
  LEFT JOIN parsed p ON s.last_reply_id = p.reply_id AND s.request_id = p.request_id
)
SELECT role, address_text, reason,
       CASE reason WHEN 'cached' THEN c_lat WHEN 'matched' THEN p_lat END AS latitude,
       CASE reason WHEN 'cached' THEN c_lon WHEN 'matched' THEN p_lon END AS longitude,
       CASE WHEN role = 'borrower' THEN CASE reason WHEN 'cached' THEN c_tract WHEN 'matched' THEN p_tract END END AS census_tract
FROM outcome"""


def all_sql() -> dict[str, str]:
    """Reference SQL per job name, for the jobs whose result SQL can state."""
    names = [
        "program_payment_counts", "program_amount_shares", "payee_type_counts", "payee_type_amount_shares",
        "state_amounts", "top_states_by_year", "payee_type_order", "coverage_audit", "tract_payment_counts",
        "tract_payment_amounts", "summary_metadata", "reconcile_totals", "payment_ingest", "ingest_profile",
        "column_profile", "unique_addresses", "pending_addresses", "batch_plan", "request_lines",
        "preflight_report", "batch_failures", "lookup_cache", "reply_parse", "lookup_table", "geocode_enrich",
        "geocode_audit", "tract_code_check", "address_frequency", "payee_distinct_gap", "row_preservation",
        "payee_rule_flags", "payee_classification", "substring_classification", "override_conflicts",
        "payee_null_check", "payee_category_counts", "payee_detail_counts", "top_payee_names_by_detail",
        "rule_overlap_counts", "payee_audit", "rule_hit_profile", "continental_tracts", "tract_layer",
        "map_coverage", "grid_bins", "coordinate_coverage", "ever_treated_tracts", "loan_address_keys",
        "loan_geocode_enrich", "role_match_summary", "payee_type_state_shares", "program_year_lag",
        "treated_tract_payments", "payee_concentration", "tract_year_panel", "tract_amounts_allocated",
        "payee_drilldown", "loan_lookup_run",
    ]
    return {n: globals()[n.upper()] for n in names}
