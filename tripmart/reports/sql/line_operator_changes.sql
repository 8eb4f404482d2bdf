WITH main AS (
    SELECT linha, month, codigo_empresa,
           count(*) / sum(count(*)) OVER (PARTITION BY linha, month) AS share
    FROM trip
    WHERE sk_empresa <> -1 AND day IS NOT NULL AND linha IS NOT NULL
    GROUP BY linha, month, codigo_empresa
    QUALIFY row_number() OVER (PARTITION BY linha, month ORDER BY count(*) DESC, codigo_empresa) = 1
)
SELECT linha, month, lag(month) OVER in_order AS previous_month,
       lag(codigo_empresa) OVER in_order AS old_company,
       codigo_empresa AS new_company, share AS new_share
FROM main
WINDOW in_order AS (PARTITION BY linha ORDER BY month)
QUALIFY old_company <> new_company
