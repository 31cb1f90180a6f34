-- each item's row of its latest day on which its rows agree
WITH items AS (
  SELECT * FROM billing_items UNION BY NAME SELECT * FROM billing_changes
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY mandt, vbeln, posnr, erdat) AS versions
  FROM items
  WHERE mandt IS NOT NULL AND vbeln IS NOT NULL AND posnr IS NOT NULL AND erdat IS NOT NULL
)
SELECT * EXCLUDE (versions) FROM counted WHERE versions = 1
QUALIFY row_number() OVER (PARTITION BY mandt, vbeln, posnr ORDER BY erdat DESC) = 1
