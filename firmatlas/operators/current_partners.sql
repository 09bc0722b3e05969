-- uses: partner_rows
SELECT * FROM partner_rows QUALIFY month = max(month) OVER (PARTITION BY company)
