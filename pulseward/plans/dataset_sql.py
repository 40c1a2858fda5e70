"""DuckDB SQL equivalents of the reports in `pulseward.plans.dataset`."""

from pulseward.plans.common_sql import DEDUPLICATED_ROWS
from pulseward.schemas import EXPORT_FIELDS, STRING, STUDY_MEASURES

_VARIABLES = ["respiratory_rate", *STUDY_MEASURES, "gender_male"]

_IS_MISSING = {
    name: (
        f"({name} IS NULL)"
        if dtype == STRING
        else f"coalesce(isnan({name}::DOUBLE), true)"
    )
    for name, dtype in EXPORT_FIELDS.items()
}

ROWS_PER_PATIENT = """
SELECT patient_no, count(*) AS row_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM vitals_dataset GROUP BY patient_no
"""

ROWS_PER_ROSTER_PATIENT = """
SELECT patient_id, number AS patient_no, count(row_no) AS row_count,
       CASE WHEN number IS NULL THEN 'bad_code' WHEN count(row_no) = 0 THEN 'no_data' ELSE 'matched' END AS coverage
FROM (
    SELECT patient_id, CASE WHEN regexp_full_match(rest, '[0-9]{1,18}') THEN rest::BIGINT END AS number
    FROM (SELECT patient_id, ltrim(replace(patient_id, 'P', ''), '0') AS rest FROM patient_roster)
) LEFT JOIN vitals_dataset ON number = patient_no
GROUP BY patient_id, number
"""

FIRST_ROWS = "SELECT * FROM vitals_dataset ORDER BY row_no LIMIT 10"

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{dtype.simpleString()}' AS data_type, count(*) AS row_count,
           count(*) FILTER (missing) AS missing_count, count(DISTINCT {name}) FILTER (NOT missing) AS distinct_count,
           {"NULL::BIGINT" if dtype == STRING else "count(x)"} AS finite_count, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (
        SELECT {name}, {_IS_MISSING[name]} AS missing,
               {"NULL" if dtype == STRING else f"if(isfinite({name}::DOUBLE), {name}, NULL)"}::DOUBLE AS x
        FROM vitals_dataset
    )""" for name, dtype in EXPORT_FIELDS.items())

INCOMPLETE_ROWS = f"""
SELECT *, list_contains(missing_columns, 'respiratory_rate') AS target_missing
FROM (
    SELECT row_no, patient_no, list_where({list(_IS_MISSING)}, [{", ".join(_IS_MISSING.values())}]) AS missing_columns
    FROM vitals_dataset
)
WHERE len(missing_columns) > 0
"""

CATEGORY_SHARES = """
SELECT column_name, category, n AS row_count,
    if(category IS NULL, NULL, n / sum(n) FILTER (category IS NOT NULL) OVER (PARTITION BY column_name)) AS share,
    if(category IS NULL, NULL,
       row_number() OVER (PARTITION BY column_name, category IS NULL ORDER BY n DESC, category))::INT AS frequency_rank
FROM (
    SELECT 'risk_category' AS column_name, risk_category AS category, count(*) AS n FROM vitals_dataset GROUP BY 2
    UNION ALL SELECT 'gender', gender, count(*) FROM vitals_dataset GROUP BY 2
)
"""

DISTINCT_ROWS = f"WITH {DEDUPLICATED_ROWS} SELECT * EXCLUDE (gender_male) FROM kept"

GENDER_INDICATOR = f"WITH {DEDUPLICATED_ROWS} SELECT row_no, gender AS as_written, gender_male FROM kept"

DERIVED_DIFFERENCES = f"""
WITH {DEDUPLICATED_ROWS}, compared AS (
    SELECT 'derived_pulse_pressure' AS feature_name, derived_pulse_pressure AS provided,
           blood_pressure_systolic::DOUBLE - blood_pressure_diastolic AS recomputed FROM kept
    UNION ALL SELECT 'derived_bmi', derived_bmi,
           if(isfinite(height_m) AND height_m <> 0, weight_kg / (height_m * height_m), NULL) FROM kept
    UNION ALL SELECT 'derived_map', derived_map,
           (blood_pressure_systolic + 2 * blood_pressure_diastolic::DOUBLE) / 3 FROM kept
)
SELECT feature_name, count(gap) AS compared_count, count(*) - count(gap) AS skipped_count,
       count(*) FILTER (gap > 0.01) AS mismatch_count, avg(gap) AS mean_abs_difference, max(gap) AS max_abs_difference
FROM (SELECT *, if(isfinite(provided) AND isfinite(recomputed), abs(provided - recomputed), NULL) AS gap FROM compared)
GROUP BY feature_name
"""

RATE_BOX_PLOTS = f"""
WITH {DEDUPLICATED_ROWS}, rates AS (
    SELECT gender_male, respiratory_rate AS rate FROM kept WHERE isfinite(respiratory_rate)
), boxes AS (
    SELECT gender_male, quantile_cont(rate, 0.25) AS q1, quantile_cont(rate, 0.5) AS median,
           quantile_cont(rate, 0.75) AS q3
    FROM rates GROUP BY gender_male
)
SELECT gender_male, count(*) AS value_count, q1, median, q3, min(rate) FILTER (inside) AS whisker_low,
       max(rate) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, rate BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM rates JOIN boxes USING (gender_male)
)
GROUP BY gender_male, q1, median, q3
"""

CORRELATIONS = f"""
WITH {DEDUPLICATED_ROWS}, cells AS (
    SELECT * FROM (SELECT row_no, unnest({_VARIABLES}) AS name, unnest([{", ".join(_VARIABLES)}]) AS x FROM kept)
    WHERE isfinite(x)
)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS pair_count,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b USING (row_no) GROUP BY a.name, b.name
"""

BINNED_FEATURES = f"""
WITH {DEDUPLICATED_ROWS}, points AS (
    SELECT *, min(x) OVER (PARTITION BY feature_name) AS low, max(x) OVER (PARTITION BY feature_name) AS high
    FROM (
        SELECT respiratory_rate AS y, unnest(['heart_rate', 'age', 'derived_bmi', 'oxygen_saturation']) AS feature_name,
               unnest([heart_rate, age, derived_bmi, oxygen_saturation]) AS x
        FROM kept
    )
    WHERE isfinite(x) AND isfinite(y)
)
SELECT feature_name, if(high = low, 0, least(floor((x - low) / (high - low) * 30), 29))::INT AS bin_no,
       count(*) AS row_count, avg(x) AS mean_feature, avg(y) AS mean_target, min(y) AS min_target, max(y) AS max_target
FROM points GROUP BY 1, 2
"""
