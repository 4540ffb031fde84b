-- Silver purchases, each with its exact amount, its month and its client's details.
SELECT
    id_achat, p.id_client, date_achat, montant, amount, produit, pays, date_inscription,
    strftime(date_achat, '%Y-%m') AS annee_mois
FROM purchase_rows p
JOIN clean_clients c ON p.id_client IS NOT DISTINCT FROM c.id_client
WHERE line_no IS NOT NULL AND copy_no = 1 AND montant IS NOT NULL
