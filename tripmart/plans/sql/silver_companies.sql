SELECT as_integer(tipo_de_dia) AS codigo_empresa, descricao AS nome_empresa
FROM empresa_operadora
