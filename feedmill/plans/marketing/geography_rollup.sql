SELECT (3 - grouping(st_cd) - grouping(city_nm) - grouping(postl_cd))::INTEGER AS geo_level,
    st_cd, city_nm, postl_cd, count(*) AS consumers, count(DISTINCT address_key) AS households,
    count(*) FILTER (mail_buyer = 'Y') AS mail_buyers, avg(income) AS mean_income
FROM (SELECT *, person.st_cd, person.city_nm, postal_code AS postl_cd FROM people)
GROUP BY ROLLUP (st_cd, city_nm, postl_cd)
