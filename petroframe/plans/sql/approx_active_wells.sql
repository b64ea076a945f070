SELECT field, strftime(date, '%Y-%m') AS month, COUNT(DISTINCT well)::BIGINT AS active_wells
FROM daily_production GROUP BY field, strftime(date, '%Y-%m')
