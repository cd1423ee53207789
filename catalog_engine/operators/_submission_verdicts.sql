submission_verdicts AS (
    SELECT submission_id, store_norm, game_id, reason IS NULL AS accepted, reason
    FROM (
        SELECT s.submission_id, s.store_norm,
               CASE WHEN id_t IN ('UBIGINT', 'BIGINT') THEN id_text END AS game_id,
               CASE
                   WHEN store_norm IS NULL OR store_norm NOT IN ('steam', 'gog') THEN 'store'
                   WHEN NOT is_object THEN 'payload'
                   WHEN coalesce(id_t NOT IN ('UBIGINT', 'BIGINT'), true) THEN 'id'
                   WHEN NOT (coalesce(name_t = 'VARCHAR', false) AND coalesce(regexp_matches(name, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)) THEN 'name'
                   WHEN NOT (coalesce(price_t IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AND NOT isnan(price) AND price >= 0) THEN 'price'
                   WHEN date_t IS NOT NULL AND date_t <> 'NULL'
                        AND NOT (date_t = 'VARCHAR' AND coalesce(d.is_valid, false)) THEN 'release_date'
               END AS reason
        FROM sub_typed s LEFT JOIN date_check d ON s.date_text = d.date_text AND s.date_t = 'VARCHAR'
    )
)
