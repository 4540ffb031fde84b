SELECT
    pays,
    count(*) AS nb_clients,
    min(montant_total) AS min_spend,
    max(montant_total) AS max_spend,
    sum(montant_total::DECIMAL(28, 2))::DOUBLE AS revenue
FROM client_summary
GROUP BY pays
