WITH residents AS (
    SELECT pays, count(*) AS nb_clients FROM clean_clients WHERE pays IS NOT NULL GROUP BY pays
)
SELECT
    pays,
    count(id_achat) AS nb_achats,
    round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS revenu_total,
    round_even(sum(amount)::DOUBLE / count(amount) * 100, 0) / 100 AS panier_moyen,
    count(DISTINCT id_client) AS nb_clients_actifs,
    nb_clients AS nb_clients_total,
    round_even(coalesce(sum(amount), 0)::DOUBLE / greatest(nb_clients_actifs, 1) * 100, 0) / 100
        AS revenu_par_client,
    round_even(nb_clients_actifs / nb_clients * 100 * 100, 0) / 100 AS taux_conversion_pct,
    TIMESTAMP '2025-03-01 12:00:00' AS processed_at
FROM residents
LEFT JOIN silver_sales USING (pays)
GROUP BY pays, nb_clients
