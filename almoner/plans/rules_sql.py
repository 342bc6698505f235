"""DuckDB reference SQL for the queries in ``rules``."""

_OUTCOME = """
    CASE
        WHEN length(criteria_comments_val) > 250 THEN 'text_too_long'
        WHEN abs(round(thresh_award_val, 2)) >= 1_000_000_000 THEN 'number_too_large'
        ELSE 'loaded'
    END
"""


def _rollover_rules_sql(table: str, year: int, run_date: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT * REPLACE (
                max(risk_factor_id) OVER () + row_number() OVER (ORDER BY risk_factor_id) AS risk_factor_id,
                {year + 1} AS monitoring_fiscal_year, DATE '{run_date}' AS creation_dt, DATE '{run_date}' AS mod_dt
            )
            FROM {table}
            WHERE monitoring_fiscal_year = {year}
                AND NOT EXISTS (FROM {table} WHERE monitoring_fiscal_year = {year + 1})
        )
        WHERE {_OUTCOME} = 'loaded'
    """


def _rollover_run_ctes(run_no: int, year: int, run_date: str) -> str:
    previous_cte = f"after_{run_no - 1}"
    return f"""
        added_{run_no} AS ({_rollover_rules_sql(previous_cte, year, run_date)}),
        after_{run_no} AS (FROM {previous_cte} UNION ALL FROM added_{run_no}),
        run_{run_no} AS (
            SELECT {run_no} AS run_no, DATE '{run_date}' AS run_date, {year + 1} AS target_year,
                CASE
                    WHEN EXISTS (FROM {previous_cte} WHERE monitoring_fiscal_year = {year + 1}) THEN 'already_loaded'
                    WHEN EXISTS (FROM {previous_cte} WHERE monitoring_fiscal_year = {year}) THEN 'loaded'
                    ELSE 'no_source'
                END AS outcome,
                count(*) AS rows_added, min(risk_factor_id) AS first_id, max(risk_factor_id) AS last_id
            FROM added_{run_no}
        )
    """


YEAR_SUMMARY = """
    SELECT monitoring_fiscal_year, count(*) AS rules, max(risk_factor_id) AS last_id,
        last(factor_cd ORDER BY risk_factor_id) AS last_factor_cd,
        count(*) FILTER (creation_dt < make_date(monitoring_fiscal_year - 1, 10, 1)) AS created_ahead
    FROM risk_factors GROUP BY monitoring_fiscal_year
"""

ROLLED_FORWARD_RULES = _rollover_rules_sql("risk_factors", 2024, "2024-09-30")

ROLLOVER_RUNS = f"""
    WITH after_0 AS (FROM risk_factors),
    {_rollover_run_ctes(1, 2023, "2023-09-30")},
    {_rollover_run_ctes(2, 2024, "2024-09-30")},
    {_rollover_run_ctes(3, 2024, "2024-09-30")},
    {_rollover_run_ctes(4, 2025, "2024-10-01")}
    FROM run_1 UNION ALL FROM run_2 UNION ALL FROM run_3 UNION ALL FROM run_4
"""

RULES_AS_TEXT = "SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM risk_factors"

QUARANTINE_OUTCOMES = f"""
    SELECT risk_factor_id, {_OUTCOME} AS outcome,
        if(outcome = 'loaded', round(thresh_award_val, 2), NULL)::DECIMAL(11, 2) AS stored_threshold,
        if(outcome = 'loaded', criteria_comments_val, NULL) AS stored_comment
    FROM risk_factors
"""

DATED_RULES = "SELECT * REPLACE (coalesce(creation_dt, DATE '2024-09-30') AS creation_dt) FROM risk_factors"

CURRENT_RULES = """
    SELECT risk_factor_id AS rule_id, monitoring_fiscal_year AS fiscal_year, thresh_award_val AS threshold,
        criteria_comments_val AS criteria, creation_dt AS created
    FROM risk_factors
    WHERE monitoring_fiscal_year = 2024
"""
