"""DuckDB SQL equivalents of the roster and API queries in ``loads``."""

MONITORED_ORGS = """
    SELECT DISTINCT trim(id, ' ') AS org_id,
        lpad(ltrim(ein, '0'), greatest(9, length(ltrim(ein, '0')))::INT, '0') AS ein
    FROM organizations
    WHERE id IN (SELECT org_id FROM applications) AND regexp_full_match(organizations.ein, '0*[1-9][0-9]*')
"""

INVALID_TAX_IDS = """
    SELECT DISTINCT trim(id, ' ') AS org_id, ein AS invalid_ein
    FROM organizations
    WHERE id IN (SELECT org_id FROM applications) AND NOT regexp_full_match(ein, '0*[1-9][0-9]*')
"""

MATCHED_INDEX = f"SELECT filing_index.*, org_id FROM filing_index JOIN ({MONITORED_ORGS}) USING (ein)"

LATEST_PER_PERIOD = f"""
    SELECT filing_year, org_id, tax_period, return_id, object_id, count(*) OVER period AS candidates
    FROM ({MATCHED_INDEX})
    WINDOW period AS (PARTITION BY filing_year, org_id, tax_period)
    QUALIFY row_number() OVER (period ORDER BY return_id DESC NULLS LAST, object_id DESC NULLS LAST) = 1
"""

FILING_COVERAGE = f"""
    SELECT org_id, expected.ein, expected.filing_year, count(filed.ein) AS index_rows,
        count(DISTINCT object_id) AS documents, max(tax_period) AS last_tax_period
    FROM (SELECT *, unnest([2017, 2018, 2019, 2020, 2021]) AS filing_year FROM ({MONITORED_ORGS})) expected
    LEFT JOIN filing_index filed ON filed.ein = expected.ein AND filed.filing_year = expected.filing_year
    GROUP BY ALL
"""

DOCUMENT = "CASE WHEN json_valid(body) THEN body END"

OUTCOME = """
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN json_array_length(document, '$.filings_with_data') > 0 THEN 'ok'
        ELSE 'no_filings'
    END
"""

_API_RESPONSES = f"""
    SELECT ein, http_status, {DOCUMENT} AS document, {OUTCOME} AS outcome
    FROM (SELECT DISTINCT ein FROM ({MONITORED_ORGS}))
    LEFT JOIN web_responses ON url = 'https://api.filings.example/organizations/' || ein || '.json'
    QUALIFY row_number() OVER (PARTITION BY ein ORDER BY fetched_at DESC) = 1
"""

RESPONSE_OUTCOMES = f"""
    SELECT ein, http_status, outcome,
        if(outcome = 'ok', json_array_length(document, '$.filings_with_data'), 0)::INT AS filings
    FROM ({_API_RESPONSES})
"""


def recent_entries_sql(responses_sql: str) -> str:
    """Build SQL that explodes successful responses into ``entry`` rows, stopping at the first not dated 2020 or later."""
    return f"""
        SELECT * FROM (
            SELECT *, unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS list_position
            FROM (SELECT *, json_extract(document, '$.filings_with_data[*]') AS entries FROM ({responses_sql}))
            WHERE outcome = 'ok'
        )
        QUALIFY bool_and(coalesce({_json_scalar_sql("json_extract(entry, '$.tax_prd_yr')", "BIGINT")} >= 2020, false))
            OVER (PARTITION BY ein ORDER BY list_position)
    """


def _json_scalar_sql(json_expr: str, sql_type: str) -> str:
    """Build SQL that casts a JSON value to a string or integer type, yielding NULL if its JSON type does not match."""
    json_types = "'VARCHAR'" if sql_type == "VARCHAR" else "'BIGINT', 'UBIGINT'"
    cast_expr = f"try_cast(json_extract_string({json_expr}, '$') AS {sql_type})"
    return f"CASE WHEN json_type({json_expr}) IN ({json_types}) THEN {cast_expr} END"


def entry_or_org_value_sql(key_expr: str, sql_type: str) -> str:
    """Build SQL that reads a key from the entry, falling back to the organization if the key is absent."""
    source_expr = f"if(json_exists(entry, '$.' || {key_expr}), entry, json_extract(document, '$.organization'))"
    return _json_scalar_sql(
        f"json_extract({source_expr}, '$.' || {key_expr})", sql_type
    )


RECENT_API_FILINGS = f"""
    SELECT org_id, ein, list_position, {entry_or_org_value_sql("'name'", "VARCHAR")} AS name, {entry_or_org_value_sql("'tax_prd'", "INT")} AS tax_prd,
        {entry_or_org_value_sql("'tax_prd_yr'", "INT")} AS tax_prd_yr, {entry_or_org_value_sql("'formtype'", "INT")} AS formtype,
        {entry_or_org_value_sql("'updated'", "VARCHAR")} AS updated
    FROM ({recent_entries_sql(_API_RESPONSES)}) JOIN ({MONITORED_ORGS}) USING (ein)
"""

_AMOUNT_COLUMNS = (
    "total_rev total_exp total_assets total_liabilities net_assets grants_contrbtns service_rev salaries_exp "
    "grants_paid_exp tot_fundraising_exp"
)
_TARGET_COLUMN_TYPES = {
    **dict.fromkeys(("name", "city", "state", "zip_code"), "VARCHAR"),
    **dict.fromkeys(("tax_period", "tax_year", "form_type"), "INT"),
    "updated": "VARCHAR",
    **dict.fromkeys(_AMOUNT_COLUMNS.split(), "BIGINT"),
}

_HARMONIZED_CTES = f"""
    layout AS (
        SELECT formtype, map(list(field_name), list(json_key)) AS keys
        FROM (
            SELECT field_name, unnest([0, 1, 2]) AS formtype,
                unnest([columns990, columns990ez, columns990pf]) AS json_key
            FROM config_sheets WHERE sheet = 'api_filings'
        )
        WHERE json_key NOT IN ('careofname', 'address') AND (formtype = 0 OR json_key NOT IN ('city', 'state'))
        GROUP BY formtype
    ),
    harmonized AS (
        SELECT org_id, ein, list_position,
            {", ".join(entry_or_org_value_sql(f"keys['{name}']", sql_type) + f" AS {name}" for name, sql_type in _TARGET_COLUMN_TYPES.items())},
            create_dt
        FROM (SELECT *, {entry_or_org_value_sql("'formtype'", "INT")} AS formtype FROM ({recent_entries_sql("FROM answers")}))
        JOIN ({MONITORED_ORGS}) USING (ein)
        JOIN layout USING (formtype)
    )
    SELECT *
    FROM harmonized
    WHERE list_max([length(text) FOR text IN [org_id, ein, name, city, state, zip_code, updated]]) <= 100
        AND greatest(0, {", ".join(f"abs({name})" for name in _AMOUNT_COLUMNS.split())}) < 1_000_000_000_000
"""

LOADED_API_FILINGS = f"WITH answers AS (SELECT *, TIMESTAMP '2024-09-30' AS create_dt FROM ({_API_RESPONSES})), {_HARMONIZED_CTES}"

CAUGHT_UP_API_FILINGS = f"""
    WITH known AS (
        SELECT ein, create_dt, {DOCUMENT} AS document, {OUTCOME} AS outcome
        FROM (
            SELECT DISTINCT ein, unnest(['2023-01-01', '2023-01-16', '2024-09-30'])::TIMESTAMP AS create_dt
            FROM ({MONITORED_ORGS})
        )
        JOIN web_responses
            ON url = 'https://api.filings.example/organizations/' || ein || '.json' AND fetched_at < create_dt
        QUALIFY row_number() OVER (PARTITION BY ein, create_dt ORDER BY fetched_at DESC) = 1
    ),
    answers AS (
        FROM known WHERE outcome IN ('ok', 'no_filings')
        QUALIFY row_number() OVER (PARTITION BY ein ORDER BY create_dt) = 1
    ),
    {_HARMONIZED_CTES}
"""
