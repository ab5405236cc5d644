SELECT id AS type_id, lower(developer_name) AS statistic_name FROM type_catalog
