"""DuckDB reference SQL for the ``grants`` queries that read the review table and do not train a model."""

_REVIEWS = r"""
    SELECT row_id, grntid, statuscd, risklevel, list_value(*COLUMNS('^rf_')) AS answers
    FROM (
        SELECT row_id,
            if(regexp_full_match(COLUMNS(* EXCLUDE (row_id)), '[\t-\r\x{85}\p{Z}]*'), NULL, COLUMNS(* EXCLUDE (row_id)))
        FROM risk_answers
    )
    WHERE length(concat(*COLUMNS(* EXCLUDE (row_id)))) > 0
"""

_ANSWERS = f"""
    SELECT * EXCLUDE (answers), printf('rf_%02d', generate_subscripts(answers, 1)) AS factor, unnest(answers) AS answer
    FROM ({_REVIEWS})
"""

_LEVELS = "['Low', 'Medium', 'High', 'Very High']"

WEIGHTED_ANSWERS = f"""
    SELECT row_id, grntid, if(statuscd = 'AWARDED', 'train', 'test') AS split,
        list_position({_LEVELS}, risklevel) - 1 AS risk_level,
        list(
            CASE
                WHEN answer = 'Yes' THEN 1 WHEN answer = 'No' THEN -0.1
                WHEN answer IN ('Not Available', 'Not Applicable', 'N/A') THEN 0
            END::DOUBLE * (list_position({_LEVELS}, priority) - 1) + 0
            ORDER BY factor
        ) AS factors
    FROM ({_ANSWERS}) LEFT JOIN config_sheets ON sheet = 'risk_answers' AND field_name = factor
    GROUP BY ALL
"""

_INDICATORS = f"""
    SELECT *, (row_number() OVER (ORDER BY factor, answer) - 1)::INT AS indicator
    FROM (SELECT DISTINCT factor, answer FROM ({_ANSWERS}) WHERE statuscd = 'AWARDED' AND answer IS NOT NULL)
"""

INDICATOR_NAMES = (
    f"SELECT indicator, factor || '_' || answer AS name FROM ({_INDICATORS})"
)

ACTIVE_INDICATORS = f"""
    WITH indicators AS ({_INDICATORS})
    SELECT row_id, (SELECT count(*) FROM indicators)::INT AS width,
        coalesce(list(indicator ORDER BY indicator) FILTER (indicator IS NOT NULL), []) AS active
    FROM ({_ANSWERS}) LEFT JOIN indicators USING (factor, answer)
    GROUP BY row_id
"""

_SMOOTHED_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (split = 'train' AND risk_level = {n}) OVER alike + 1"
    for n in range(4)
)

_BASELINE = f"""
    SELECT split, risk_level, list_position(counts, list_max(counts)) - 1 AS predicted_level,
        counts[risk_level + 1] / list_sum(counts) AS probability
    FROM (
        SELECT *, [{_SMOOTHED_COUNT_EXPRS}] AS counts
        FROM (SELECT *, len([factor FOR factor IN factors IF factor > 0]) AS warnings FROM ({WEIGHTED_ANSWERS}))
        WHERE risk_level IS NOT NULL
        WINDOW alike AS (PARTITION BY warnings)
    )
"""

BASELINE_METRICS = f"""
    SELECT split, count(*) AS scored_rows, avg((predicted_level = risk_level)::INT) AS accuracy,
        avg(-ln(probability)) AS cross_entropy
    FROM ({_BASELINE}) GROUP BY split
"""

BASELINE_CONFUSION = f"""
    SELECT risk_level, predicted_level, count(split) AS grants
    FROM (SELECT (cell // 4)::INT AS risk_level, (cell % 4)::INT AS predicted_level FROM range(16) AS grid(cell))
    LEFT JOIN (FROM ({_BASELINE}) WHERE split = 'test') USING (risk_level, predicted_level)
    GROUP BY ALL
"""
