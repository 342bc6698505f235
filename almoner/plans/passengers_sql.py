"""DuckDB reference SQL for the queries in ``passengers`` that do not train a model."""

from almoner.plans.houses_sql import correlations_sql

_TRAIN = "(FROM passengers WHERE origin = 'train')"

_TITLE = r"nullif(regexp_extract(name, '([A-Za-z]+)\.', 1), '')"

_GROUPED_TITLE = f"""
    CASE
        WHEN {_TITLE} IN ('Don', 'Rev', 'Major', 'Col', 'Capt') THEN 'Rare'
        WHEN {_TITLE} IN ('Mme', 'Ms', 'Mlle') THEN 'Miss'
        WHEN {_TITLE} IN ('Lady', 'Sir', 'Countess', 'Jonkheer', 'Dona') THEN 'Royal'
        ELSE {_TITLE}
    END
"""

_NAME_FLAGS = "if(contains(name, 'Mrs'), 1, 0) AS is_married_fem, if(contains(name, 'Master'), 1, 0) AS is_kid"

_EMBARKED_MODE = f"""
    (SELECT embarked FROM {_TRAIN} GROUP BY embarked ORDER BY count(embarked) DESC, embarked LIMIT 1)
"""

_SEX_CODE = f"list_position((SELECT list(DISTINCT sex ORDER BY sex) FROM {_TRAIN} WHERE sex IS NOT NULL), sex) - 1"

CLASS_MEDIANS = f"""
    SELECT pclass, count(*) AS passengers, median(age) AS median_age, median(fare) AS median_fare
    FROM {_TRAIN} WHERE pclass IS NOT NULL GROUP BY pclass
"""

TITLE_COUNTS = f"""
    SELECT {_TITLE} AS title, {_GROUPED_TITLE} AS folded_title, count(*) AS passengers, count(pclass) AS pclass_count,
        count(sex) AS sex_count, count(age) AS age_count, count(fare) AS fare_count, count(embarked) AS embarked_count
    FROM {_TRAIN} WHERE title IS NOT NULL GROUP BY ALL
"""

CANDIDATE_FLAGS = """
    SELECT passengerid, if(pclass = 1, 1, 0) AS is_firstclass, if(sibsp > 2, 1, 0) AS has_siblings,
        if(parch > 1, 1, 0) AS has_parent, if(sibsp + parch = 1, 1, 0) AS is_alone, if(age > 60, 1, 0) AS is_elderly,
        if(fare > 100, 1, 0) AS is_highfare, if(embarked IN ('C', 'Q'), 0, 1) AS s_embarked
    FROM passengers
"""

SURVIVAL_CORRELATIONS = correlations_sql(
    f"passengers JOIN ({CANDIDATE_FLAGS}) USING (passengerid)", "passengerid"
)

FARE_QUARTILES = f"""
    SELECT passengerid, fare, ['Low', 'Med', 'MedHigh', 'High'][band] AS fare_bin, edges[band + 1] AS upper_edge
    FROM (
        SELECT *, CASE WHEN fare >= edges[1] THEN list_position([fare <= edge FOR edge IN edges[2:]], true) END AS band
        FROM (SELECT *, (SELECT quantile_cont(fare, [0, 0.25, 0.5, 0.75, 1]) FROM {_TRAIN}) AS edges FROM passengers)
    )
"""

PREPARED_PASSENGERS = f"""
    SELECT passengerid, origin, pclass, sex, age, fare, embarked, {_NAME_FLAGS}, sibsp + parch AS has_family,
        CASE
            WHEN age <= 0 THEN NULL WHEN age <= 2 THEN 'Baby' WHEN age <= 17 THEN 'Child'
            WHEN age <= 55 THEN 'Adult' WHEN age <= 99 THEN 'Elderly'
        END AS age_range,
        {_GROUPED_TITLE} AS title
    FROM (
        SELECT * REPLACE (
            coalesce(age, median_age) AS age,
            coalesce(fare, (SELECT median(fare) FROM {_TRAIN})) AS fare,
            coalesce(embarked, {_EMBARKED_MODE}) AS embarked
        )
        FROM passengers LEFT JOIN ({CLASS_MEDIANS}) USING (pclass)
    )
"""

SPARSE_FEATURES = f"""
    WITH cells AS (
        SELECT passengerid, origin, unnest(range(7)) AS column_no, unnest([NULL, pclass]) AS number, unnest(
            [sex, pclass::VARCHAR, {_GROUPED_TITLE}, embarked, string_split(name, ',')[1], ticket, cabin]
        ) AS level
        FROM passengers
    ),
    indicators AS (
        SELECT column_no, level, (row_number() OVER (ORDER BY column_no, number, level) - 1)::INT AS indicator
        FROM (
            FROM (SELECT DISTINCT column_no, number, level FROM cells WHERE origin = 'train' AND level IS NOT NULL)
            QUALIFY row_number() OVER (PARTITION BY column_no ORDER BY number, level) > 1
        )
    )
    SELECT passengerid, [age, fare, sibsp + parch] AS numbers, coalesce(active, []) AS active,
        (SELECT count(*) FROM indicators) AS indicators
    FROM passengers LEFT JOIN (
        SELECT passengerid, list(indicator ORDER BY indicator) AS active
        FROM cells JOIN indicators USING (column_no, level) GROUP BY passengerid
    ) USING (passengerid)
"""

BOOSTING_FEATURES = f"""
    WITH prepared AS ({PREPARED_PASSENGERS}),
    categories AS (
        SELECT passengerid, origin, unnest(['pclass', 'title', 'embarked', 'age_range']) AS category,
            unnest([pclass::VARCHAR, title, embarked, age_range]) AS level
        FROM prepared
    ),
    indicators AS (
        FROM (SELECT DISTINCT category, level FROM categories WHERE origin = 'train' AND category <> 'age_range')
        WHERE level IS NOT NULL
        QUALIFY row_number()
            OVER (PARTITION BY category ORDER BY if(category = 'pclass', try_cast(level AS INT), 0), level) > 1
        UNION ALL SELECT 'age_range', unnest(['Child', 'Adult', 'Elderly'])
    ),
    features AS (
        SELECT passengerid, origin, unnest(['age', 'fare', 'is_married_fem', 'is_kid', 'has_family', 'sex']) AS feature,
            unnest([age, fare, is_married_fem, is_kid, has_family, sex_code]) AS value
        FROM (SELECT *, {_SEX_CODE} AS sex_code FROM prepared)
        UNION ALL
        SELECT passengerid, origin, category || '_' || indicators.level, if(categories.level = indicators.level, 1, 0)
        FROM categories JOIN indicators USING (category)
    ),
    scales AS (
        SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation
        FROM features WHERE origin = 'train' GROUP BY feature
    )
    SELECT passengerid, feature, value, (value - mean) / if(deviation = 0, 1, deviation) AS scaled
    FROM features LEFT JOIN scales USING (feature)
"""

NETWORK_FEATURES = f"""
    WITH flagged AS (
        SELECT * REPLACE (CASE pclass WHEN 1 THEN 3 WHEN 3 THEN 1 ELSE pclass END AS pclass), {_NAME_FLAGS},
            if(pclass = 3, 1, 0) AS is_firstclass, if(sibsp > 2, 1, 0) AS has_siblings,
            if(parch > 1, 1, 0) AS has_parent, if(is_kid = 1, 9, NULL) AS boy_default,
            coalesce(embarked, {_EMBARKED_MODE}) AS port
        FROM {_TRAIN}
    ),
    filled AS (
        SELECT * REPLACE (
            coalesce(pclass, boy_default) AS pclass, if(age < 1, 3, coalesce(age, boy_default)) AS age,
            coalesce(sibsp, boy_default) AS sibsp, coalesce(parch, boy_default) AS parch,
            coalesce(fare, boy_default) AS fare
        )
        FROM flagged
    )
    SELECT passengerid, COLUMNS(* EXCLUDE (passengerid))::DOUBLE
    FROM (
        SELECT passengerid, if(port = 'Q', 1, 0) AS embarked_q, if(port = 'S', 1, 0) AS embarked_s, pclass,
            {_SEX_CODE} AS sex, coalesce(age, median(age) OVER ()) AS age, sibsp, parch,
            coalesce(fare, median(fare) OVER ()) AS fare,
            is_married_fem, is_firstclass, is_kid, has_siblings, has_parent
        FROM filled
    )
"""

NORMALIZED_FEATURES = f"""
    SELECT passengerid, norm, COLUMNS(* EXCLUDE (passengerid, norm)) / if(norm = 0, 1, norm)
    FROM (
        SELECT * EXCLUDE (entries), sqrt(list_inner_product(entries, entries)) AS norm
        FROM (
            SELECT *, list_value(*COLUMNS(* EXCLUDE (passengerid))) AS entries
            FROM (SELECT coalesce(COLUMNS(*), 0) FROM ({NETWORK_FEATURES}))
        )
    )
"""
