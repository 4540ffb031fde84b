SELECT
    row_number() OVER (ORDER BY montant_total DESC, id_client NULLS FIRST) AS position,
    *,
    count(*) OVER () AS total
FROM client_answers
WHERE pays = 'Valdorie'
QUALIFY position BETWEEN 21 AND 40
