-- needs: dim_categories
-- Every version whose department differs from the previous version of the category.
SELECT category_id, prev AS old_department_id, department_id AS new_department_id, valid_from AS changed_at
FROM (SELECT *, LAG(department_id) OVER w AS prev, LAG(valid_from) OVER w AS prev_from
      FROM dim_categories WINDOW w AS (PARTITION BY category_id ORDER BY valid_from))
WHERE prev_from IS NOT NULL AND department_id IS DISTINCT FROM prev
