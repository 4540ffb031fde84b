-- Silver purchases once the feed's latest copies have won, with their clients' latest details.
WITH corrected AS (
    SELECT id_achat, id_client, date_achat, montant, produit
    FROM clean_purchases ANTI JOIN merge_purchase_corrections USING (id_achat)
    UNION ALL
    SELECT id_achat, id_client, date_achat, montant, produit
    FROM merge_purchase_corrections
    WHERE action <> 'deleted'
)
SELECT
    p.*, montant::VARCHAR::DECIMAL(28, 6) AS amount, pays, date_inscription,
    strftime(date_achat, '%Y-%m') AS annee_mois
FROM corrected p
JOIN clean_clients_after_feeds c ON p.id_client IS NOT DISTINCT FROM c.id_client
