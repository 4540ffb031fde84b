SELECT
    count(*) AS total_clients,
    coalesce(sum(nb_achats), 0)::BIGINT AS total_achats,
    coalesce(sum(montant_total::DECIMAL(28, 2)), 0)::DOUBLE AS chiffre_affaires,
    if(total_achats = 0, 0, round_even(chiffre_affaires / total_achats * 100, 0) / 100)
        AS panier_moyen,
    coalesce((SELECT pays FROM country_analytics ORDER BY revenu_total DESC, pays LIMIT 1), 'N/A')
        AS top_pays,
    coalesce(
        (SELECT produit FROM product_analytics ORDER BY revenu_total DESC, produit LIMIT 1), 'N/A'
    ) AS top_produit
FROM client_summary
