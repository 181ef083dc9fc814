WITH sent AS (
    -- DuckDB would forgive a comma before the closing brace.
    SELECT DISTINCT seq, try_cast(regexp_replace(payload, ',\s*}\s*$', '') AS JSON) AS doc
    FROM imports
    WHERE kind = 'insert_client'
),
vetted AS (
    SELECT
        seq,
        doc ->> 'first_name' AS first_name,
        doc ->> 'last_name' AS last_name,
        doc ->> 'phone' AS phone,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN length(first_name) > 50 OR length(last_name) > 50 OR length(phone) > 12 THEN 'type'
            ELSE 'accepted'
        END AS outcome
    FROM sent
),
loaded AS (
    SELECT
        (SELECT coalesce(max(person_id), 0) FROM people) + row_number() OVER (ORDER BY seq) AS person_id,
        * EXCLUDE (outcome)
    FROM vetted
    WHERE outcome = 'accepted'
)
SELECT * FROM (SELECT seq, outcome FROM vetted) LEFT JOIN loaded USING (seq)
