WITH sent AS (
    -- DuckDB would forgive a comma before the closing brace.
    SELECT DISTINCT seq, try_cast(regexp_replace(payload, ',\s*}\s*$', '') AS JSON) AS doc
    FROM imports
    WHERE kind = 'insert_distributor'
),
converted AS (
    SELECT
        *,
        doc ->> 'name' AS name,
        try_cast(regexp_extract(doc ->> 'country_id', '^-?[0-9]+$') AS BIGINT) AS country_id,
        doc ->> 'address_text' AS address_text,
        doc ->> 'summary' AS summary
    FROM sent
),
checked AS (
    SELECT
        * EXCLUDE (doc),
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN ((doc ->> 'country_id') IS NOT NULL AND country_id IS NULL)
                OR length(name) > 25 OR length(address_text) > 30 OR length(summary) > 200 THEN 'type'
            WHEN country_id IS NOT NULL AND country_id NOT IN (SELECT lookup_id FROM lookups WHERE kind = 'country')
                THEN 'foreign_key'
            WHEN EXISTS (FROM lookups WHERE kind = 'distributor' AND lookups.name IS NOT DISTINCT FROM converted.name)
                THEN 'unique'
        END AS fault
    FROM converted
),
loaded AS (
    SELECT
        (SELECT coalesce(max(lookup_id), 0) FROM lookups) + row_number() OVER (ORDER BY seq) AS distributor_id,
        * EXCLUDE (fault)
    FROM checked
    WHERE seq IN (SELECT min(seq) FROM checked WHERE fault IS NULL GROUP BY name)
)
SELECT seq, coalesce(fault, if(distributor_id IS NULL, 'unique', 'accepted')) AS outcome, loaded.* EXCLUDE (seq)
FROM checked
LEFT JOIN loaded USING (seq)
