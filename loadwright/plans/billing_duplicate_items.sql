-- billing item keys found in more than one row
SELECT mandt, vbeln, posnr, count(*) AS rows,
       count(DISTINCT (mandt, vbeln, posnr, matnr, arktx, fkimg, vrkme, umvkz, ntgew, gewei, kursk, netwr, waerk,
                       skfbp, cmpre, cmpre_flt, dispute_case, erdat, dataaging, t2ccode_crcy_conv_factor, cwm_menge)) AS distinct_rows,
       count(DISTINCT (mandt, vbeln, posnr, matnr, arktx, fkimg, vrkme, umvkz, ntgew, gewei, kursk, netwr, waerk,
                       skfbp, cmpre, cmpre_flt, dispute_case, erdat, dataaging, t2ccode_crcy_conv_factor, cwm_menge)) = 1 AS identical
FROM billing_items
GROUP BY mandt, vbeln, posnr
HAVING count(*) > 1
