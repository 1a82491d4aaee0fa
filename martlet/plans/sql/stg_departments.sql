-- Staged departments.
SELECT department_id, department_name FROM raw_departments
