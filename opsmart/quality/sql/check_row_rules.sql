WITH listed (table_name, row_id, rule, amount) AS (
    SELECT 'repair_jobs', job_id, 'quantity', unnest(spares_needed).quantity FROM repair_jobs
    UNION ALL SELECT 'repair_orders', order_id, 'quantity', unnest(order_lines).quantity FROM repair_orders
    UNION ALL SELECT 'trips', trip_id, 'luggage', unnest(guests).luggage FROM trips
)
SELECT table_name, row_id, rule FROM listed WHERE amount < 0 OR (amount = 0 AND rule = 'quantity')
UNION SELECT 'people', person_id, 'gender' FROM people WHERE gender NOT IN ('M', 'F')
UNION SELECT 'people', person_id, 'age' FROM people WHERE age < 0
UNION SELECT 'assets', asset_id, 'price' FROM assets WHERE kind = 'product' AND price < 0
UNION SELECT 'assets', asset_id, 'price' FROM assets WHERE kind = 'spare' AND price <= 0
UNION SELECT 'assets', asset_id, 'stock_qty' FROM assets WHERE stock_qty < 0
UNION SELECT 'feedbacks', feedback_id, 'rate' FROM feedbacks WHERE rate < 0 OR rate > 10
UNION SELECT 'repair_jobs', job_id, 'status' FROM repair_jobs
    WHERE status NOT IN ('Pending', 'In Progress', 'Finished')
UNION SELECT 'rentals', rental_id, 'total_mileage' FROM rentals WHERE total_mileage < 0
UNION SELECT 'flights', flight_id, 'status' FROM flights
    WHERE status NOT IN ('Departing', 'Delayed', 'Arrived', 'Cancelled')
UNION SELECT 'tickets', ticket_id, 'seat_class' FROM tickets WHERE seat_class NOT IN ('First', 'Second', 'Third')
UNION SELECT 'trips', trip_id, 'book_date' FROM trips WHERE book_date >= arrival_date
UNION SELECT 'trips', trip_id, 'arrival_date' FROM trips WHERE arrival_date >= return_date
