WITH RECURSIVE contents AS (
    SELECT *, count(DISTINCT (id_client, basket_no)) OVER () AS all_baskets
    FROM (SELECT DISTINCT id_client, basket_no, produit FROM basket_lines WHERE produit IS NOT NULL)
), found AS (
    SELECT id_client, basket_no, all_baskets, [produit] AS items FROM contents
    UNION ALL
    SELECT id_client, basket_no, all_baskets, list_append(items, produit)
    FROM found
    JOIN contents USING (id_client, basket_no, all_baskets)
    WHERE produit > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY items, produit) >= greatest(3, all_baskets / 1000)
)
SELECT
    items[1] AS produit_1, items[2] AS produit_2, items[3] AS produit_3, items[4] AS produit_4,
    len(items)::INT AS set_size, count(*) AS nb_baskets, count(*) / all_baskets AS support
FROM found
WHERE len(items) >= 2
GROUP BY items, all_baskets
