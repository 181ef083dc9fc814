WITH calls AS (
    -- DuckDB would forgive a comma before the closing brace.
    SELECT DISTINCT seq, try_cast(regexp_replace(payload, ',\s*}\s*$', '') AS JSON) AS doc
    FROM requests
    WHERE kind = 'insert_customer'
),
converted AS (
    SELECT
        *,
        try_cast(regexp_extract(doc ->> 'age', '^-?[0-9]+$') AS INTEGER) AS age,
        try_cast(regexp_extract(doc ->> 'country_id', '^-?[0-9]+$') AS BIGINT) AS country_id
    FROM calls
),
vetted AS (
    SELECT
        *,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN ((doc ->> 'age') IS NOT NULL AND age IS NULL)
                OR ((doc ->> 'country_id') IS NOT NULL AND country_id IS NULL)
                OR length(doc ->> 'first_name') > 25 OR length(doc ->> 'last_name') > 25
                OR length(doc ->> 'phone') > 10 OR length(doc ->> 'gender') > 1 THEN 'type'
            WHEN age < 0 OR (doc ->> 'gender') NOT IN ('M', 'F') THEN 'check'
            WHEN country_id IS NULL OR country_id IN (SELECT lookup_id FROM lookups WHERE kind = 'country')
                THEN 'accepted'
            ELSE 'foreign_key'
        END AS outcome
    FROM converted
),
loaded AS (
    SELECT
        seq,
        (SELECT coalesce(max(person_id), 0) FROM people) + row_number() OVER (ORDER BY seq) AS person_id,
        doc ->> 'first_name' AS first_name,
        age,
        doc ->> 'phone' AS phone
    FROM vetted
    WHERE outcome = 'accepted'
)
SELECT * FROM (SELECT seq, outcome FROM vetted) LEFT JOIN loaded USING (seq)
