SELECT project_id, sum(kg)::DOUBLE AS kg_6, round(sum(kg), 4)::DOUBLE AS kg_4,
       round(sum(kg), 2)::DOUBLE AS kg_2, round(sum(kg), 1)::DOUBLE AS kg_1,
       round(sum(kg))::DOUBLE AS kg_0
FROM allocated_rows
GROUP BY ALL
