SELECT
    ranked_by,
    row_number() OVER (
        PARTITION BY ranked_by
        ORDER BY if(ranked_by = 'nb_achats', nb_achats, montant_total) DESC, id_client NULLS FIRST
    ) AS position,
    * EXCLUDE (ranked_by)
FROM (SELECT *, unnest(['montant_total', 'nb_achats']) AS ranked_by FROM client_answers)
QUALIFY position <= 10
