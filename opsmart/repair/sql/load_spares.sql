WITH calls AS (
    -- DuckDB would forgive a comma before the closing brace.
    SELECT DISTINCT seq, try_cast(regexp_replace(payload, ',\s*}\s*$', '') AS JSON) AS doc
    FROM requests
    WHERE kind = 'insert_spare'
),
converted AS (
    SELECT
        *,
        doc ->> 'serial_number' AS serial_number,
        try_cast(regexp_extract(doc ->> 'price', '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(8, 2)) AS price,
        try_cast(regexp_extract(doc ->> 'vendor_id', '^-?[0-9]+$') AS BIGINT) AS vendor_id,
        if(
            json_exists(doc, 'stock_qty'),
            try_cast(regexp_extract(doc ->> 'stock_qty', '^-?[0-9]+$') AS INTEGER),
            0
        ) AS stock_qty
    FROM calls
),
checked AS (
    SELECT
        *,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN ((doc ->> 'price') IS NOT NULL AND price IS NULL)
                OR ((doc ->> 'vendor_id') IS NOT NULL AND vendor_id IS NULL)
                OR ((doc ->> 'stock_qty') IS NOT NULL AND stock_qty IS NULL)
                OR length(serial_number) > 50 OR length(doc ->> 'description') > 255 THEN 'type'
            WHEN serial_number IS NULL THEN 'not_null'
            WHEN price <= 0 OR stock_qty < 0 THEN 'check'
            WHEN vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT lookup_id FROM lookups WHERE kind = 'vendor')
                THEN 'foreign_key'
            WHEN serial_number IN (SELECT code FROM assets) THEN 'unique'
        END AS fault
    FROM converted
),
loaded AS (
    SELECT
        seq,
        (SELECT coalesce(max(asset_id), 0) FROM assets) + row_number() OVER (ORDER BY seq) AS asset_id,
        serial_number,
        price,
        stock_qty
    FROM checked
    WHERE seq IN (SELECT min(seq) FROM checked WHERE fault IS NULL GROUP BY serial_number)
)
SELECT seq, coalesce(fault, if(asset_id IS NULL, 'unique', 'accepted')) AS outcome, loaded.* EXCLUDE (seq)
FROM checked
LEFT JOIN loaded USING (seq)
