SELECT
    order_id,
    sum(line.quantity)::BIGINT AS pieces,
    coalesce(sum(price * line.quantity), 0)::DECIMAL(38, 2) AS worth
FROM (SELECT order_id, unnest(order_lines) AS line FROM repair_orders)
JOIN assets ON code = line.serial_number AND kind = 'spare'
GROUP BY ALL
