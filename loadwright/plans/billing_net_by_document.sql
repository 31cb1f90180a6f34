-- net value, items and weight in kg per billing document, copies counted once
WITH d AS (SELECT DISTINCT * FROM billing_items)
SELECT mandt, vbeln, waerk,
       count(DISTINCT posnr) AS items,
       CAST(sum(netwr) AS DECIMAL(25, 2)) AS net_value,
       CAST(round(sum(CASE gewei WHEN 'KG' THEN ntgew WHEN 'G' THEN ntgew / 1000
                                 WHEN 'LB' THEN ntgew * 0.45359237 END), 3) AS DECIMAL(25, 3)) AS gross_weight_kg,
       sum(netwr) < 0 AS credit
FROM d
GROUP BY mandt, vbeln, waerk
