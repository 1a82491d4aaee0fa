-- needs: snap_customers, snap_products, snap_categories, snap_departments
-- The four histories as they stood after the extract run of 2023-01-01 02:00.
WITH versions AS (
    SELECT 'customers' AS entity, customer_id AS natural_key, * EXCLUDE (customer_id) FROM snap_customers
    UNION ALL BY NAME
    SELECT 'products' AS entity, product_id AS natural_key, * EXCLUDE (product_id) FROM snap_products
    UNION ALL BY NAME
    SELECT 'categories' AS entity, category_id AS natural_key, * EXCLUDE (category_id) FROM snap_categories
    UNION ALL BY NAME
    SELECT 'departments' AS entity, department_id AS natural_key, * EXCLUDE (department_id) FROM snap_departments
)
SELECT entity, natural_key, customer_fname, customer_lname, customer_email, customer_street, customer_city, customer_state,
       customer_zipcode, product_category_id, product_name, product_description, product_price, product_image,
       category_department_id, category_name, department_name, valid_from,
       CASE WHEN valid_to <= TIMESTAMP '2023-01-01 02:00:00' THEN valid_to END AS valid_to, scd_id, scd_updated_at
FROM versions
WHERE valid_from <= TIMESTAMP '2023-01-01 02:00:00'
