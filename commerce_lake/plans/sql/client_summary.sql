WITH spend AS (
    SELECT
        id_client, count(*) AS nb_rows, count(id_achat) AS nb_ids, sum(amount)::DOUBLE AS revenue,
        min(montant) AS montant_min, max(montant) AS montant_max,
        min(date_achat) AS premier_achat, max(date_achat) AS dernier_achat
    FROM silver_sales
    GROUP BY id_client
), favourites AS (
    SELECT id_client, produit AS produit_favori
    FROM silver_sales
    WHERE produit IS NOT NULL
    GROUP BY id_client, produit
    QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY count(*) DESC, produit) = 1
)
SELECT
    c.*,
    coalesce(nb_ids, 0) AS nb_achats,
    coalesce(round_even(revenue * 100, 0) / 100, 0) AS montant_total,
    coalesce(round_even(revenue / nb_rows * 100, 0) / 100, 0) AS montant_moyen,
    montant_min, montant_max, premier_achat, dernier_achat, produit_favori,
    floor(date_diff('second', date_inscription, processed_at) / 86400)::BIGINT
        AS jours_depuis_inscription,
    round_even(
        coalesce(revenue, 0) / if(jours_depuis_inscription = 0, 1, jours_depuis_inscription)
        * 365 * 100, 0
    ) / 100 + 0.0 AS valeur_client
FROM clean_clients c
LEFT JOIN spend USING (id_client)
LEFT JOIN favourites USING (id_client)
