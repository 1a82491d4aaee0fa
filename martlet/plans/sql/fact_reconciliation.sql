-- needs: fact_sales
-- One-row reconciliation of staged order lines against the fact.
WITH li AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY landed_at DESC) AS rn FROM raw_order_items)
    WHERE rn = 1
), oid AS (SELECT DISTINCT order_id FROM raw_orders WHERE order_id IS NOT NULL)
SELECT (SELECT COUNT(*) FROM raw_order_items) AS staged_item_rows,
       (SELECT COUNT(*) FROM raw_orders) AS staged_order_rows,
       (SELECT COUNT(DISTINCT order_item_id) FROM raw_order_items) AS distinct_items,
       (SELECT COUNT(*) FROM oid) AS distinct_orders,
       (SELECT COUNT(*) FROM li WHERE NOT EXISTS (SELECT 1 FROM oid WHERE oid.order_id = li.order_item_order_id))
           AS items_without_order,
       (SELECT COUNT(*) FROM oid WHERE NOT EXISTS (SELECT 1 FROM li WHERE li.order_item_order_id = oid.order_id))
           AS orders_without_items,
       (SELECT COUNT(*) FROM fact_sales) AS fact_lines,
       (SELECT COUNT(*) FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL OR category_key IS NULL
                                           OR department_key IS NULL) AS unresolved_lines
