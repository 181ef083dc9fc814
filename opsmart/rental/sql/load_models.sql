WITH sent AS (
    -- DuckDB would forgive a comma before the closing brace.
    SELECT DISTINCT seq, try_cast(regexp_replace(payload, ',\s*}\s*$', '') AS JSON) AS doc
    FROM imports
    WHERE kind = 'insert_car_model'
),
converted AS (
    SELECT
        *,
        doc ->> 'manufacturer' AS manufacturer,
        doc ->> 'name' AS name,
        try_strptime(
            regexp_extract(
                regexp_replace(doc ->> 'production_year', ' +', ' ', 'g'),
                '^(\d{8}|\d{4}-\d\d-\d\d( \d\d?:\d\d [AP]M| \d\d:\d\d:\d\d\.\d{3})?)$'
            ),
            ['%Y%m%d', '%Y-%m-%d', '%Y-%m-%d %I:%M %p', '%Y-%m-%d %H:%M:%S.%g']
        ) AS production_year,
        try_cast(regexp_extract(doc ->> 'seats', '^-?[0-9]+$') AS INTEGER) AS seats,
        doc ->> 'car_class' AS car_class,
        try_cast(regexp_extract(doc ->> 'consumption', '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(14, 2)) AS consumption
    FROM sent
),
vetted AS (
    SELECT
        * EXCLUDE (doc),
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN ((doc ->> 'production_year') IS NOT NULL AND production_year IS NULL)
                OR ((doc ->> 'seats') IS NOT NULL AND seats IS NULL)
                OR ((doc ->> 'consumption') IS NOT NULL AND consumption IS NULL)
                OR length(manufacturer) > 50 OR length(name) > 50 OR length(car_class) > 10 THEN 'type'
            WHEN manufacturer IS NULL OR name IS NULL THEN 'not_null'
            WHEN seats < 0 THEN 'check'
            ELSE 'accepted'
        END AS outcome
    FROM converted
),
loaded AS (
    SELECT
        (SELECT coalesce(max(lookup_id), 0) FROM lookups) + row_number() OVER (ORDER BY seq) AS model_id,
        * EXCLUDE (outcome)
    FROM vetted
    WHERE outcome = 'accepted'
)
SELECT * FROM (SELECT seq, outcome FROM vetted) LEFT JOIN loaded USING (seq)
