"""DuckDB SQL equivalents of the queries in ``houses`` that do not train a model."""

from almoner.recipes.houses import (
    FILL_VALUES,
    DWELLING_CLASSES,
    SCALES_BY_COLUMN,
    SIMPLE_GRADES,
)


def cells_sql(table: str, id_expr: str = "NULL") -> str:
    """Build SQL that unpivots a table to ``column_name``, ``is_text``, a string ``value``, and ``id_expr`` as ``kept``."""
    return f"""
        SELECT kept, column_name, cell[1] = 'VARCHAR' AS is_text, cell[2] AS value
        FROM (SELECT {id_expr} AS kept, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM {table})
        UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (kept))))
    """


def correlations_sql(table: str, key: str) -> str:
    """Build SQL for the pairwise-complete correlations between the numeric columns of a table's training rows."""
    return f"""
        WITH numbers AS (
            SELECT kept, column_name, try_cast(value AS DOUBLE) AS value
            FROM ({cells_sql(f"(FROM {table} WHERE origin = 'train')", key)})
            WHERE NOT is_text AND column_name <> '{key}'
        )
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pairs,
            covar_pop(a.value, b.value) * pairs
                / nullif(sqrt(regr_sxx(a.value, b.value) * regr_syy(a.value, b.value)), 0) AS r
        FROM numbers a JOIN numbers b USING (kept)
        GROUP BY column_a, column_b
    """


_ATTRIBUTE_FILTER = "column_name NOT IN ('id', 'saleprice', 'origin')"

_MISSING_COUNTS = f"""
    SELECT column_name, count(*) - count(value) AS total, total / count(*) AS percent
    FROM ({cells_sql("houses")}) WHERE {_ATTRIBUTE_FILTER} GROUP BY column_name
"""

MISSING_VALUE_PROFILE = f"""
    SELECT row_number() OVER (ORDER BY total DESC, column_name)::INT AS place, * FROM ({_MISSING_COUNTS}) QUALIFY place <= 20
"""

SPARSE_COLUMN_REPORT = (
    f"SELECT column_name, total AS missing, total <= 1 AS kept FROM ({_MISSING_COUNTS})"
)

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, if(is_text, 'categorical', 'numeric') AS kind,
        count(*) AS row_count, count(value) AS non_null, count(DISTINCT value) AS distinct_values
    FROM ({cells_sql(table)}) GROUP BY ALL
    """ for table in ("houses", "passengers", "risk_answers"))

COLUMN_MEDIANS = f"""
    SELECT column_name, count(value) AS non_null, median(try_cast(value AS DOUBLE)) AS median
    FROM ({cells_sql("houses")}) WHERE NOT is_text AND column_name <> 'id' GROUP BY column_name
"""

CATEGORY_LEVELS = f"""
    SELECT column_name, value AS level,
        count(*) FILTER (kept = 'train') AS train_rows, count(*) FILTER (kept <> 'train') AS test_rows
    FROM ({cells_sql("houses", "origin")}) WHERE is_text AND {_ATTRIBUTE_FILTER} GROUP BY ALL
"""

CORRELATION_MATRIX = correlations_sql("houses", "id")

TOP_CORRELATED = f"""
    SELECT row_number() OVER (ORDER BY column_a <> 'saleprice', r DESC, column_a)::INT AS place,
        column_a AS column_name, r
    FROM ({CORRELATION_MATRIX}) WHERE column_b = 'saleprice' AND r IS NOT NULL QUALIFY place <= 10
"""

HOUSES_WITHOUT_OUTLIERS = """
    SELECT id, electrical, saleprice, origin FROM houses WHERE id NOT IN (524, 1299) AND electrical IS NOT NULL
"""

FILLED_CELLS = f"""
    SELECT kept AS id, column_name, if(is_text, NULL, try_cast(value AS INT)) AS number_value,
        if(is_text, value, NULL) AS text_value
    FROM ({cells_sql("houses", "id")}) WHERE {_ATTRIBUTE_FILTER} AND value IS NOT NULL
"""

_FILLED = f"""
    SELECT * REPLACE ({", ".join(f"coalesce({c}, {default!r}) AS {c}" for c, default in FILL_VALUES.items())}) FROM houses
"""

FILLED_DEFAULTS = (
    f"SELECT id, COLUMNS(lambda name: name IN {tuple(FILL_VALUES)}) FROM ({_FILLED})"
)

_ENCODED = f"""
    SELECT * REPLACE (
        if(mssubclass IN {DWELLING_CLASSES}, 'SC', '') || mssubclass AS mssubclass,
        coalesce(strftime(try(make_date(2000, mosold, 1)), '%b'), mosold::VARCHAR) AS mosold,
        CASE alley WHEN 'Grvl' THEN '1' WHEN 'Pave' THEN '2' ELSE alley END AS alley,
        {", ".join(f"list_position({list(levels)}, {c}) - 1 + {start} AS {c}" for c, (levels, start) in SCALES_BY_COLUMN.items())}
    )
    FROM ({_FILLED})
"""

ENCODED_SCALES = f"SELECT id, mssubclass, mosold, alley, {', '.join(SCALES_BY_COLUMN)} FROM ({_ENCODED})"


def _simple_grade_sql(source_col: str, ranges: tuple[tuple[int, int], ...]) -> str:
    when_clauses = (
        f"WHEN {source_col} BETWEEN {low} AND {high} THEN {grade}"
        for grade, (low, high) in enumerate(ranges, 1)
    )
    return f"CASE {' '.join(when_clauses)} ELSE {source_col} END AS simpl{source_col}"


_GRADE_EXPRS = ", ".join(
    _simple_grade_sql(source_col, ranges)
    for source_col, ranges in SIMPLE_GRADES.values()
)

COARSE_GRADES = f"SELECT id, {_GRADE_EXPRS} FROM ({_ENCODED})"

NONZERO_FEATURES = f"""
    WITH derived AS (
        SELECT * REPLACE (
            CASE WHEN grlivarea > 0 THEN ln(grlivarea) END AS grlivarea,
            CASE WHEN totalbsmtsf > 0 THEN ln(totalbsmtsf) ELSE totalbsmtsf END AS totalbsmtsf
        ), if(totalbsmtsf > 0, 1, 0) AS hasbsmt, {_GRADE_EXPRS}
        FROM ({_ENCODED})
    ),
    attributes AS (FROM ({cells_sql("derived", "id")}) WHERE {_ATTRIBUTE_FILTER}),
    features AS (
        SELECT kept AS id, column_name AS feature,
            coalesce(number, median(number) OVER (PARTITION BY column_name), 0) AS value
        FROM (SELECT *, try_cast(value AS DOUBLE) AS number FROM attributes WHERE NOT is_text)
        UNION ALL
        SELECT kept, column_name || '_' || value, (value > min(value) OVER (PARTITION BY column_name))::DOUBLE
        FROM attributes WHERE is_text
    )
    FROM features WHERE value <> 0
"""

_TEXT_COLUMNS = (
    "neighborhood street alley lotshape utilities landslope condition1 condition2 masvnrtype exterqual extercond "
    "bsmtqual bsmtcond bsmtexposure bsmtfintype1 bsmtfintype2 heatingqc centralair electrical kitchenqual functional "
    "fireplacequ garagetype garagefinish garagequal garagecond paveddrive poolqc fence miscfeature salecondition"
)

_LABEL_CODE_EXPRS = ", ".join(
    f"(dense_rank() OVER (ORDER BY coalesce({c}, 'nan')) - 1)::INT AS {c}"
    for c in _TEXT_COLUMNS.split()
)

LABEL_CODES = f"SELECT id, {_LABEL_CODE_EXPRS} FROM houses"

BASELINE_ERRORS = """
    SELECT yrsold, count(*) AS houses, avg(error * error) AS mse, sqrt(mse) AS rmse,
        avg(abs(error)) AS mae, -mse AS score
    FROM (
        SELECT yrsold, avg(ln(saleprice)) OVER (PARTITION BY neighborhood) - ln(saleprice) AS error
        FROM houses WHERE origin = 'train' AND saleprice > 0
    )
    GROUP BY yrsold
"""
