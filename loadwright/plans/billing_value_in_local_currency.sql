-- net and local-currency value per client, document day and currency
WITH d AS (SELECT DISTINCT * FROM billing_items)
SELECT mandt,
       CASE WHEN regexp_full_match(erdat, '[0-9]{8}') AND NOT starts_with(erdat, '0000')
            THEN CAST(try_strptime(erdat, '%Y%m%d') AS DATE) END AS billing_day,
       waerk,
       count(*) AS items,
       CAST(sum(netwr) AS DECIMAL(25, 2)) AS net_value,
       CAST(sum(CASE WHEN kursk > 0 THEN round(CAST(netwr AS DECIMAL(38, 12)) * kursk, 2)
                     WHEN kursk < 0 THEN round(CAST(netwr AS DECIMAL(30, 2)) * 1000000000000 // (abs(kursk) * 100000) / 10000000, 2)
                END) AS DECIMAL(25, 2)) AS local_value
FROM d
GROUP BY 1, 2, 3
