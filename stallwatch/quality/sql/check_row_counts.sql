SELECT relation, row_count FROM register_views WHERE relation NOT LIKE 'mart%'
