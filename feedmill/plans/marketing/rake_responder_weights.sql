WITH RECURSIVE classified AS (
    SELECT consumer_key, responder, [
        coalesce(person.st_cd, ''), coalesce(person.gendr_cd, ''), coalesce(person.educn_persn_cd::VARCHAR, '')
    ] AS categories
    FROM people
),
steps AS (
    SELECT consumer_key, categories, 0 AS step, if(responder = 'Y', 1, NULL)::DOUBLE AS weight FROM classified
    UNION ALL
    SELECT consumer_key, categories, step + 1, weight * count(*) OVER category / sum(weight) OVER category
    FROM steps WHERE step < 60
    WINDOW category AS (PARTITION BY categories[1 + step % 3])
)
SELECT consumer_key, weight FROM steps WHERE step = 60 AND weight IS NOT NULL
