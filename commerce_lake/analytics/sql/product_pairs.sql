WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY produit) AS buyers, count(DISTINCT id_client) OVER () AS n
    FROM (SELECT DISTINCT id_client, produit FROM silver_sales)
    WHERE id_client IS NOT NULL AND produit IS NOT NULL
)
SELECT
    a.produit AS produit_a, b.produit AS produit_b,
    count(*) AS nb_both, a.buyers AS nb_a, b.buyers AS nb_b,
    nb_both / nb_a AS confidence_ab,
    nb_both / nb_b AS confidence_ba,
    nb_both * a.n / (nb_a * nb_b) AS lift
FROM owned a
JOIN owned b ON a.id_client = b.id_client AND a.produit < b.produit
GROUP BY a.produit, b.produit, a.buyers, b.buyers, a.n
HAVING count(*) >= 5
