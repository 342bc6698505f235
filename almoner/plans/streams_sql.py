"""DuckDB reference SQL for the API refresh query in ``streams``."""

from almoner.plans.loads_sql import (
    DOCUMENT,
    OUTCOME,
    entry_or_org_value_sql,
    recent_entries_sql,
)

_LATEST_SUCCESSFUL_RESPONSES = rf"""
    SELECT * FROM (
        SELECT regexp_extract(url, '^https://api\.filings\.example/organizations/([0-9]+)\.json$', 1) AS ein,
            fetched_at, {DOCUMENT} AS document, {OUTCOME} AS outcome
        FROM web_responses
    )
    WHERE ein <> '' AND outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY ein ORDER BY fetched_at DESC) = 1
"""

REFRESHED_API_FILINGS = f"""
    SELECT ein, list_position, fetched_at, {entry_or_org_value_sql("'tax_prd'", "INT")} AS tax_prd,
        {entry_or_org_value_sql("'tax_prd_yr'", "INT")} AS tax_prd_yr, {entry_or_org_value_sql("'formtype'", "INT")} AS formtype
    FROM ({recent_entries_sql(_LATEST_SUCCESSFUL_RESPONSES)})
"""
