WITH vol AS (SELECT DISTINCT * FROM field_volumes)
SELECT field, date, oil_bbl FROM vol WHERE downtime
