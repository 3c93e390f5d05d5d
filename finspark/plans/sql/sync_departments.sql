SELECT dept_code, dept_name, level, is_leaf, begin_date FROM departments
