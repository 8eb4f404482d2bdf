-- How text is read. Each macro takes one expression that has no parentheses of its own.

CREATE MACRO as_integer(argument) AS
try_cast(regexp_extract(argument, '^[ \t-\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t-\r]*$', 1) AS INTEGER);

CREATE MACRO as_date(argument) AS
CASE WHEN regexp_full_match(argument, '\d\d/\d\d/\d{4}') AND argument NOT LIKE '%/0000'
     THEN try_strptime(argument, '%d/%m/%Y')::DATE END;

CREATE MACRO as_minute(argument) AS
CASE WHEN regexp_full_match(argument, '([01]\d|2[0-3]):[0-5]\d')
     THEN try_cast(left(argument, 2) AS INTEGER) * 60 + try_cast(right(argument, 2) AS INTEGER) END;

CREATE MACRO as_run_time(argument) AS
CASE WHEN regexp_full_match(argument, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])-[0-5]\d-[0-5]\dZ')
          AND argument NOT LIKE '0000%'
     THEN try_strptime(argument, '%Y-%m-%dT%H-%M-%SZ') END;

CREATE MACRO as_date_key(argument) AS
(year(argument) * 10000 + month(argument) * 100 + day(argument))::INTEGER;

CREATE MACRO as_outcome(argument) AS
CASE argument WHEN 'VN' THEN 'Viagem Não Realizada' WHEN 'VI' THEN 'Viagem Interrompida'
     ELSE 'Desconhecido' END;

CREATE MACRO as_fields(argument) AS
list_transform(regexp_extract_all(argument || ';', '("[^"]*"|[^;]*);', 1),
               lambda piece: regexp_replace(piece, '^"([^"]*)"$', '\1'));

CREATE MACRO as_column_name(argument) AS
array_to_string(regexp_extract_all(lower(replace(argument, chr(65279), '')),
                                   '[^\pZ\t-\r\x{85}]+'), '_');

-- The signed XXH64, seed 42, of a text shorter than 32 bytes: 8-byte lanes, one 4-byte lane, single
-- bytes, and the final mix. A product modulo 2^64 - 1 is a rotation to the left.
CREATE MACRO as_hash_key(argument) AS
CASE WHEN argument IS NULL THEN 42
     WHEN strlen(argument) >= 32 THEN error('Only texts under 32 bytes can be hashed in SQL')
ELSE list_transform([list_reduce(
    list_transform(
        list_filter(range(strlen(argument)), lambda at_byte:
            at_byte % 8 = 0 OR at_byte >= strlen(argument) // 4 * 4),
        lambda at_byte: list_transform(
            [CASE WHEN at_byte % 8 > 0 OR strlen(argument) - at_byte < 4 THEN 1
                  WHEN strlen(argument) - at_byte < 8 THEN 4 ELSE 8 END],
            lambda width: (width::UHUGEINT << 64) + ('0x' || array_to_string(list_reverse(
                regexp_extract_all(substr(hex(argument), 2 * at_byte + 1, 2 * width), '..')
            ), ''))::UBIGINT::UHUGEINT)[1]),
    lambda state, lane: CASE lane >> 64
        WHEN 8 THEN xor(state, (lane - (8::UHUGEINT << 64)) * 14029467366897019727::UHUGEINT
                               % (1::UHUGEINT << 64) * (1::UHUGEINT << 31)
                               % 18446744073709551615::UHUGEINT * 11400714785074694791::UHUGEINT
                               % (1::UHUGEINT << 64))
                    * (1::UHUGEINT << 27) % 18446744073709551615::UHUGEINT
                    * 11400714785074694791::UHUGEINT + 9650029242287828579::UHUGEINT
        WHEN 4 THEN xor(state, (lane - (4::UHUGEINT << 64)) * 11400714785074694791::UHUGEINT
                               % (1::UHUGEINT << 64))
                    * (1::UHUGEINT << 23) % 18446744073709551615::UHUGEINT
                    * 14029467366897019727::UHUGEINT + 1609587929392839161::UHUGEINT
        ELSE xor(state, (lane - (1::UHUGEINT << 64)) * 2870177450012600261::UHUGEINT
                        % (1::UHUGEINT << 64))
             * (1::UHUGEINT << 11) % 18446744073709551615::UHUGEINT
             * 11400714785074694791::UHUGEINT
        END % (1::UHUGEINT << 64),
    (2870177450012600261 + 42 + strlen(argument))::UHUGEINT)],
    lambda h: xor(h, h >> 33) * 14029467366897019727::UHUGEINT % (1::UHUGEINT << 64))
    .list_transform(lambda h: xor(h, h >> 29) * 1609587929392839161::UHUGEINT % (1::UHUGEINT << 64))
    .list_transform(lambda h: xor(h, h >> 32)::HUGEINT)
    .list_transform(lambda h: (h - (h >> 63 << 64))::BIGINT)[1]
END;
