WITH calls AS (
    -- DuckDB would forgive a comma before the closing brace.
    SELECT DISTINCT seq, try_cast(regexp_replace(payload, ',\s*}\s*$', '') AS JSON) AS doc
    FROM requests
    WHERE kind = 'insert_flight'
),
fields AS (
    SELECT seq, field, regexp_replace(doc ->> field, ' +', ' ', 'g') AS given
    FROM (
        SELECT *, unnest([
            'flight_id', 'departure_time', 'arrival_time',
            'origin_airport_id', 'destination_airport_id', 'airline_id'
        ]) AS field
        FROM calls
    )
),
parsed AS (
    SELECT
        *,
        try_cast(regexp_extract(given, '^-?\d+$') AS BIGINT) AS whole,
        try_strptime(
            regexp_extract(given, '^(\d{8}|\d{4}-\d\d-\d\d( \d\d?:\d\d [AP]M| \d\d:\d\d:\d\d\.\d{3})?)$'),
            ['%Y%m%d', '%Y-%m-%d', '%Y-%m-%d %I:%M %p', '%Y-%m-%d %H:%M:%S.%g']
        ) AS moment
    FROM fields
),
converted AS (
    SELECT
        seq,
        max(whole) FILTER (field = 'flight_id') AS flight_id,
        max(moment) FILTER (field = 'departure_time') AS departure_time,
        max(moment) FILTER (field = 'arrival_time') AS arrival_time,
        bool_or(given IS NOT NULL AND if(field LIKE '%time', moment IS NULL, whole IS NULL)) AS misfit,
        bool_or(given IS NOT NULL AND kind IS DISTINCT FROM regexp_extract(field, 'airport|airline'))
            FILTER (contains(field, 'air')) AS orphan
    FROM parsed
    LEFT JOIN lookups ON lookup_id = whole
    GROUP BY seq
),
checked AS (
    SELECT
        *,
        doc ->> 'status' AS status,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN misfit THEN 'type'
            WHEN flight_id IS NULL OR departure_time IS NULL OR arrival_time IS NULL THEN 'not_null'
            WHEN status NOT IN ('Departing', 'Delayed', 'Arrived', 'Cancelled') THEN 'check'
            WHEN orphan THEN 'foreign_key'
            WHEN flight_id IN (SELECT flight_id FROM flights) THEN 'primary_key'
        END AS fault
    FROM calls
    JOIN converted USING (seq)
),
loaded AS (
    SELECT seq, flight_id, departure_time, arrival_time, status
    FROM checked
    WHERE fault IS NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY flight_id)
)
SELECT
    seq,
    coalesce(fault, if(loaded.flight_id IS NULL, 'primary_key', 'accepted')) AS outcome,
    loaded.* EXCLUDE (seq)
FROM checked
LEFT JOIN loaded USING (seq)
