SELECT as_integer(tipo_de_dia) AS codigo_tipo_dia, descricao AS tipo_dia
FROM tipo_dia
