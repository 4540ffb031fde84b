WITH pages AS (
    SELECT DISTINCT
        request_id,
        coalesce(page, 1)::BIGINT AS page_no,
        coalesce(page_size, 20) AS size,
        coalesce(pays, '') AS scope,
        coalesce(sort_by, 'montant_total') AS field,
        coalesce(sort_order, 'desc') = 'desc' AS descending
    FROM api_requests
    WHERE route = '/clients' AND page_no >= 1 AND size BETWEEN 1 AND 100
), entries AS (
    SELECT
        *,
        CASE field
            WHEN 'nom' THEN nom WHEN 'email' THEN email WHEN 'pays' THEN pays
            WHEN 'produit_favori' THEN produit_favori
        END AS as_text,
        CASE field
            WHEN 'id_client' THEN id_client WHEN 'nb_achats' THEN nb_achats
            WHEN 'jours_depuis_inscription' THEN jours_depuis_inscription
            WHEN 'is_email_valid' THEN is_email_valid::INT
            WHEN 'date_inscription' THEN epoch_us(date_inscription)
            WHEN 'premier_achat' THEN epoch_us(premier_achat)
            WHEN 'dernier_achat' THEN epoch_us(dernier_achat)
        END AS as_integer,
        CASE field
            WHEN 'montant_total' THEN montant_total WHEN 'montant_moyen' THEN montant_moyen
            WHEN 'montant_min' THEN montant_min WHEN 'montant_max' THEN montant_max
            WHEN 'valeur_client' THEN valeur_client
        END AS as_number,
        dense_rank() OVER (
            PARTITION BY scope, field, descending
            ORDER BY as_text NULLS FIRST, as_integer NULLS FIRST, as_number NULLS FIRST
        ) AS height
    FROM (SELECT DISTINCT scope, field, descending FROM pages)
    JOIN client_summary ON scope = '' OR scope = pays
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY scope, field, descending
        ORDER BY if(descending, -height, height), id_client NULLS FIRST
    ) AS position
    FROM entries
)
SELECT request_id, position, id_client, nom, nb_achats, montant_total, valeur_client
FROM pages
JOIN ranked USING (scope, field, descending)
WHERE position > (page_no - 1) * size AND position <= page_no * size
