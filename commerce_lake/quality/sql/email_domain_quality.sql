SELECT
    if(contains(email, '@'), string_split(email, '@')[-1], NULL) AS domain,
    count(*) AS nb_clients,
    count(*) FILTER (is_email_valid) AS nb_valid,
    count(*) FILTER (is_email_valid AND holders > 1) AS nb_shared,
    100 * nb_valid / nb_clients AS valid_pct
FROM (SELECT *, count(*) OVER (PARTITION BY email) AS holders FROM clean_clients)
GROUP BY domain
