WITH cls AS (
  SELECT item_code,
         CASE WHEN COUNT(*) = 1 THEN (CASE WHEN NOT (MIN(class2) IS NULL OR regexp_replace(MIN(class2), '^[\s　]+|[\s　]+$', '', 'g') = '') THEN MIN(class2) ELSE MIN(class1) END)
              ELSE '其他' END AS item_class
  FROM item_classes GROUP BY item_code
)
SELECT DISTINCT s.item_code, COALESCE(cls.item_class, '其他') AS item_class
FROM shipment_lines s LEFT JOIN cls ON cls.item_code = s.item_code
