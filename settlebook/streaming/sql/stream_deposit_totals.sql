SELECT platform, posted_on, count(*) AS movements, sum(greatest(round(total, 2), 0)) AS inflow,
       sum(greatest(-round(total, 2), 0)) AS outflow, inflow - outflow AS net
FROM bank_movements
WHERE posted_on IS NOT NULL AND total <> 0
GROUP BY platform, posted_on
