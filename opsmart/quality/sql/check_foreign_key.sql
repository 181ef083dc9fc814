WITH links (table_name, column_name, row_id, missing, parent) AS (
    SELECT 'repair_orders', 'order_lines', order_id, unnest(order_lines).serial_number, 'spare' FROM repair_orders
    UNION SELECT 'trips', 'guests', trip_id, unnest(guests).email, 'email' FROM trips
    UNION SELECT 'feedbacks', 'product_id', feedback_id, product_id, 'product' FROM feedbacks
    UNION SELECT 'feedbacks', 'customer_id', feedback_id, customer_id, 'customer' FROM feedbacks
    UNION SELECT 'repair_jobs', 'client_id', job_id, client_id, 'customer' FROM repair_jobs
    UNION SELECT 'repair_jobs', 'mechanic_id', job_id, mechanic_id, 'mechanic' FROM repair_jobs
    UNION SELECT 'repair_orders', 'job_id', order_id, job_id, 'job' FROM repair_orders
    UNION SELECT 'rentals', 'client_id', rental_id, client_id, 'customer' FROM rentals
    UNION SELECT 'rentals', 'vehicle_id', rental_id, vehicle_id, 'vehicle' FROM rentals
    UNION SELECT 'rentals', 'return_office_id', rental_id, return_office_id, 'office' FROM rentals
    UNION SELECT 'issue_reports', 'category_id', report_id, category_id, 'category' FROM issue_reports
    UNION SELECT 'issue_reports', 'user_id', report_id, user_id, 'customer' FROM issue_reports
    UNION SELECT 'issue_reports', 'employee_id', report_id, employee_id, 'employee' FROM issue_reports
    UNION SELECT 'tickets', 'customer_id', ticket_id, customer_id, 'customer' FROM tickets
    UNION SELECT 'tickets', 'flight_id', ticket_id, flight_id, 'flight' FROM tickets
    UNION SELECT 'trips', 'room_id', trip_id, room_id, 'room' FROM trips
),
parents (missing, parent) AS (
    SELECT code, kind FROM assets WHERE kind = 'spare'
    UNION ALL SELECT email, 'email' FROM people WHERE kind = 'customer'
    UNION ALL SELECT asset_id, kind FROM assets WHERE kind IN ('product', 'vehicle', 'office', 'room')
    UNION ALL SELECT person_id, kind FROM people WHERE kind IN ('customer', 'mechanic', 'employee')
    UNION ALL SELECT lookup_id, kind FROM lookups WHERE kind = 'category'
    UNION ALL SELECT job_id, 'job' FROM repair_jobs
    UNION ALL SELECT flight_id, 'flight' FROM flights
)
SELECT table_name, column_name, row_id, missing
FROM links
ANTI JOIN parents USING (missing, parent)
WHERE missing IS NOT NULL
