WITH calls AS (
    -- DuckDB would forgive a comma before the closing brace.
    SELECT DISTINCT seq, try_cast(regexp_replace(payload, ',\s*}\s*$', '') AS JSON) AS doc
    FROM requests
    WHERE kind = 'insert_rental'
),
fields AS (
    SELECT seq, field, regexp_replace(doc ->> field, ' +', ' ', 'g') AS given
    FROM (
        SELECT *, unnest([
            'client_id', 'town_id', 'vehicle_id', 'collection_date', 'collection_office_id',
            'return_date', 'return_office_id', 'bill', 'total_mileage'
        ]) AS field
        FROM calls
    )
),
parsed AS (
    SELECT
        *,
        try_cast(regexp_extract(given, '^-?\d+$') AS BIGINT) AS whole,
        try_cast(regexp_extract(given, '^-?\d+(\.\d+)?$') AS DECIMAL(14, 2)) AS money,
        try_strptime(
            regexp_extract(given, '^(\d{8}|\d{4}-\d\d-\d\d( \d\d?:\d\d [AP]M| \d\d:\d\d:\d\d\.\d{3})?)$'),
            ['%Y%m%d', '%Y-%m-%d', '%Y-%m-%d %I:%M %p', '%Y-%m-%d %H:%M:%S.%g']
        ) AS moment
    FROM fields
),
converted AS (
    SELECT
        seq,
        map(list(field), list(whole)) AS wholes,
        max(moment) FILTER (field = 'collection_date') AS collection_date,
        max(moment) FILTER (field = 'return_date') AS return_date,
        max(money) FILTER (field = 'bill') AS bill,
        bool_or(given IS NOT NULL AND CASE
            WHEN field LIKE '%date' THEN moment IS NULL
            WHEN field = 'bill' THEN money IS NULL
            WHEN field = 'total_mileage' THEN try_cast(whole AS INTEGER) IS NULL
            ELSE whole IS NULL
        END) AS misfit,
        bool_or(given IS NULL AND field NOT IN ('return_office_id', 'bill', 'total_mileage')) AS incomplete
    FROM parsed
    GROUP BY seq
),
offices AS (
    SELECT asset_id FROM assets WHERE kind = 'office'
),
vetted AS (
    SELECT
        *,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN misfit THEN 'type'
            WHEN incomplete THEN 'not_null'
            WHEN wholes['total_mileage'] < 0 THEN 'check'
            WHEN wholes['client_id'] IN (SELECT person_id FROM people WHERE kind = 'customer')
                AND wholes['town_id'] IN (SELECT lookup_id FROM lookups WHERE kind = 'town')
                AND wholes['vehicle_id'] IN (SELECT asset_id FROM assets WHERE kind = 'vehicle')
                AND wholes['collection_office_id'] IN (FROM offices)
                AND (wholes['return_office_id'] IS NULL OR wholes['return_office_id'] IN (FROM offices))
                THEN 'accepted'
            ELSE 'foreign_key'
        END AS outcome
    FROM calls
    JOIN converted USING (seq)
),
loaded AS (
    SELECT
        seq,
        (SELECT coalesce(max(rental_id), 0) FROM rentals) + row_number() OVER (ORDER BY seq) AS rental_id,
        collection_date,
        return_date,
        bill
    FROM vetted
    WHERE outcome = 'accepted'
)
SELECT * FROM (SELECT seq, outcome FROM vetted) LEFT JOIN loaded USING (seq)
