WITH firsts AS (
    SELECT
        p.*,
        replace(if(r.montant LIKE '%€', r.montant[:-2], r.montant), ',', '.') AS amount_text,
        TRY_CAST(amount_text AS DOUBLE) AS number,
        if(
            regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND number > 0 AND number < 1e14,
            number, NULL
        ) AS other_amount,
        CASE
            WHEN regexp_full_match(r.date_achat, '\d\d/\d\d/\d{4} \d\d:\d\d')
                THEN try_strptime(r.date_achat, '%d/%m/%Y %H:%M')
            WHEN regexp_full_match(r.date_achat, '\d{4}-\d\d-\d\d')
                THEN try_strptime(r.date_achat, '%Y-%m-%d')
            WHEN regexp_full_match(r.date_achat, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
                THEN try_strptime(r.date_achat[:19], '%Y-%m-%dT%H:%M:%S')
        END AS other_time
    FROM purchase_rows p
    JOIN raw_achats r USING (line_no)
    JOIN clean_clients c ON p.id_client IS NOT DISTINCT FROM c.id_client
    WHERE copy_no = 1
), mended AS (
    SELECT *, if(year(other_time) BETWEEN 1678 AND 2261, other_time, NULL) AS new_time FROM firsts
)
SELECT
    id_achat,
    if(montant IS NULL, 'recovered', 'redated') AS action,
    id_client,
    coalesce(date_achat, new_time) AS date_achat,
    other_amount AS montant,
    produit
FROM mended m
WHERE other_amount IS NOT NULL AND (m.montant IS NULL OR new_time IS NOT NULL)
