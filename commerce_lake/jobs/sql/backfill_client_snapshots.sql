WITH cutoffs AS (
    SELECT DISTINCT annee_mois, date_trunc('month', date_achat) + INTERVAL 1 MONTH AS cutoff
    FROM silver_sales
    WHERE cutoff <= TIMESTAMP '2025-03-01 12:00:00'
), per_product AS (
    SELECT
        cutoff, id_client, produit, count(*) AS nb_rows, count(id_achat) AS nb_ids,
        sum(amount) AS amount, max(date_achat) AS latest
    FROM cutoffs JOIN silver_sales ON date_achat < cutoff
    GROUP BY ALL
), history AS (
    SELECT
        cutoff, id_client, sum(nb_rows) AS nb_rows, sum(nb_ids)::BIGINT AS nb_ids,
        sum(amount)::DOUBLE AS revenue, max(latest) AS dernier_achat,
        first(produit ORDER BY nb_rows DESC, produit) FILTER (produit IS NOT NULL) AS produit_favori
    FROM per_product
    GROUP BY cutoff, id_client
)
SELECT
    annee_mois,
    id_client,
    coalesce(nb_ids, 0) AS nb_achats,
    coalesce(round_even(revenue * 100, 0) / 100, 0) AS montant_total,
    coalesce(round_even(revenue / nb_rows * 100, 0) / 100, 0) AS montant_moyen,
    dernier_achat,
    produit_favori,
    date_diff('day', date_inscription, cutoff) AS jours_depuis_inscription,
    round_even(
        coalesce(revenue, 0) / if(jours_depuis_inscription = 0, 1, jours_depuis_inscription)
        * 365 * 100, 0
    ) / 100 + 0.0 AS valeur_client
FROM cutoffs
JOIN clean_clients ON id_client IS NOT NULL
LEFT JOIN history USING (cutoff, id_client)
WHERE nb_rows > 0 OR date_inscription < cutoff
