-- Silver purchases rebuilt from export and feed together, with their clients' latest details.
SELECT
    id_achat, p.id_client, date_achat, montant, amount, produit, pays, date_inscription,
    strftime(date_achat, '%Y-%m') AS annee_mois,
    received_at,
    CASE
        WHEN line_no IS NULL THEN 'feed' WHEN action = 'inserted' THEN 'recovered' ELSE 'stored'
    END AS origin
FROM purchase_rows p
JOIN upsert_clients c ON p.id_client IS NOT DISTINCT FROM c.id_client
WHERE copy_no = 1 AND montant IS NOT NULL
