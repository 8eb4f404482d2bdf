WITH RECURSIVE
pairs AS (SELECT DISTINCT linha, veiculo FROM mapa_controle_operacional WHERE linha IS NOT NULL),
links AS (SELECT DISTINCT a.linha, b.linha AS other FROM pairs AS a JOIN pairs AS b USING (veiculo)),
reached AS (
    SELECT DISTINCT linha, linha AS origin FROM pairs
    UNION
    SELECT other, origin FROM reached JOIN links USING (linha) WHERE origin < other
),
grouped AS (SELECT linha, min(origin) AS group_line FROM reached GROUP BY linha),
sizes AS (
    SELECT group_line, count(DISTINCT linha) AS group_lines,
           count(DISTINCT veiculo) AS group_vehicles
    FROM grouped JOIN pairs USING (linha) GROUP BY group_line
)
SELECT linha, group_line, group_lines, group_vehicles
FROM grouped JOIN sizes USING (group_line)
