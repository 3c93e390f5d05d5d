SELECT l.l_orderkey AS order_key, l.l_linenumber AS line_number, CAST(o.o_orderdate AS DATE) AS order_date, c.c_name AS customer_name,
       cn.n_name AS customer_nation, p.p_name AS part_name, p.p_brand AS brand, s.s_name AS supplier_name,
       sn.n_name AS supplier_nation, sr.r_name AS supplier_region, l.l_quantity AS quantity,
       l.l_extendedprice * (1 - l.l_discount) AS revenue
FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN customer c ON c.c_custkey = o.o_custkey
JOIN nation cn ON cn.n_nationkey = c.c_nationkey JOIN region cr ON cr.r_regionkey = cn.n_regionkey
LEFT JOIN part p ON p.p_partkey = l.l_partkey LEFT JOIN supplier s ON s.s_suppkey = l.l_suppkey
LEFT JOIN nation sn ON sn.n_nationkey = s.s_nationkey LEFT JOIN region sr ON sr.r_regionkey = sn.n_regionkey
WHERE cr.r_name = 'EUROPE' AND year(o.o_orderdate) = 1996
