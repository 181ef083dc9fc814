WITH sent AS (
    -- DuckDB would forgive a comma before the closing brace.
    SELECT DISTINCT seq, kind, try_cast(regexp_replace(payload, ',\s*}\s*$', '') AS JSON) AS doc
    FROM imports
    WHERE kind IN ('insert_need', 'insert_order_line')
),
parents AS (
    SELECT 'insert_need' AS kind, job_id AS parent_id, spares_needed AS entries, true AS known FROM repair_jobs
    UNION ALL
    SELECT 'insert_order_line', order_id, order_lines, true FROM repair_orders
),
converted AS (
    SELECT
        *,
        doc ->> if(kind = 'insert_need', 'job_id', 'order_id') AS parent_text,
        try_cast(regexp_extract(parent_text, '^-?[0-9]+$') AS BIGINT) AS parent_id,
        doc ->> 'serial_number' AS serial_number,
        if(json_exists(doc, 'quantity'), try_cast(regexp_extract(doc ->> 'quantity', '^-?[0-9]+$') AS INTEGER), 1)
            AS quantity
    FROM sent
),
checked AS (
    SELECT
        *,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (parent_text IS NOT NULL AND parent_id IS NULL)
                OR ((doc ->> 'quantity') IS NOT NULL AND quantity IS NULL) THEN 'type'
            WHEN parent_id IS NULL OR serial_number IS NULL THEN 'not_null'
            WHEN quantity <= 0 THEN 'check'
            WHEN known IS NULL OR serial_number NOT IN (SELECT code FROM assets WHERE kind = 'spare') THEN 'foreign_key'
            WHEN list_contains([entry.serial_number FOR entry IN entries], serial_number) THEN 'primary_key'
        END AS fault
    FROM converted
    LEFT JOIN parents USING (kind, parent_id)
),
loaded AS (
    SELECT seq, parent_id, serial_number, quantity
    FROM checked
    WHERE fault IS NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY kind, parent_id, serial_number)
)
SELECT
    seq,
    kind,
    coalesce(fault, if(loaded.parent_id IS NULL, 'primary_key', 'accepted')) AS outcome,
    loaded.* EXCLUDE (seq)
FROM checked
LEFT JOIN loaded USING (seq)
