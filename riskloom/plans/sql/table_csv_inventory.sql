WITH cells AS (
    SELECT 'payments' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payments) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'accounts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'devices', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM devices) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'login_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM login_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'score_log', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM score_log) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'alerts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM alerts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'investigations', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM investigations) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS n_rows,
       (count(*) OVER (PARTITION BY table_name))::INTEGER AS n_columns,
       count(*) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct,
       IF(data_type = 'VARCHAR', coalesce(sum(length(cell)), 0), NULL)::BIGINT AS text_length
FROM cells JOIN information_schema.columns USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
