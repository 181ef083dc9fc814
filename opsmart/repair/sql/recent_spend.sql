SELECT coalesce(sum(price * line.quantity), 0)::DECIMAL(38, 2) AS parts_total
FROM (SELECT issue_date, unnest(order_lines) AS line FROM repair_orders)
JOIN assets ON code = line.serial_number AND kind = 'spare'
WHERE issue_date >= DATE '2017-04-02'
