WITH latest AS (
    SELECT p.*, montant IS NOT NULL AND c.action IS NOT NULL AS usable
    FROM purchase_rows p
    LEFT JOIN upsert_clients c ON c.id_client IS NOT DISTINCT FROM p.id_client
    WHERE line_no IS NULL AND from_end = 1 AND id_achat IS NOT NULL
)
SELECT
    id_achat,
    CASE
        WHEN old.montant IS NULL THEN if(usable, 'inserted', NULL)
        WHEN NOT usable THEN 'deleted'
        WHEN (new.id_client, new.date_achat, new.montant, new.produit)
            IS DISTINCT FROM (old.id_client, old.date_achat, old.montant, old.produit)
            THEN 'updated'
    END AS action,
    if(usable, new.id_client, NULL) AS id_client,
    if(usable, new.date_achat, NULL) AS date_achat,
    if(usable, new.montant, NULL) AS montant,
    if(usable, new.produit, NULL) AS produit,
    old.montant AS old_montant
FROM latest new
LEFT JOIN clean_purchases old USING (id_achat)
WHERE action IS NOT NULL
