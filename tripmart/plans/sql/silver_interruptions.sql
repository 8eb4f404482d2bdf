SELECT as_integer(codigo_evento) AS codigo_evento, as_outcome(codigo_viagem) AS realizacao_viagem,
       descricao
FROM codigo_interrupcao_viagem
