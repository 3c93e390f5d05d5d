WITH s AS (SELECT item_class_code, net FROM shipment_lines
           WHERE ship_date >= DATE '2019-01-01' AND ship_date < DATE '2020-01-01'),
t AS (SELECT SUM(net) AS total FROM s)
SELECT item_class_code, CAST(SUM(net) AS DECIMAL(19,4)) AS net,
       CASE WHEN (SELECT total FROM t) <> 0
            THEN CAST(SUM(net) AS DOUBLE) / CAST((SELECT total FROM t) AS DOUBLE) END AS share
FROM s GROUP BY item_class_code
