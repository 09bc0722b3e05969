-- uses: partner_rows
WITH steps AS (
    SELECT month AS later, lag(month) OVER (ORDER BY month) AS earlier FROM (SELECT DISTINCT month FROM partner_rows)
), compared AS (
    SELECT * FROM partner_rows JOIN steps ON month IN (earlier, later)
    QUALIFY count(DISTINCT month) OVER (PARTITION BY company, later) = 2
)
SELECT company, later AS month, folded_name AS name, doc, if(min(compared.month) = later, 'joined', 'left') AS change
FROM compared
WHERE folded_name <> '' OR doc <> ''
GROUP BY company, later, folded_name, doc
HAVING count(DISTINCT compared.month) = 1
