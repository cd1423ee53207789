gog_checked AS (
    SELECT f.*, CASE
        WHEN NOT (coalesce(json_type(product, '$.id') IN ('UBIGINT', 'BIGINT'), false)
                  OR (json_type(product, '$.id') = 'VARCHAR' AND regexp_full_match(id, '[0-9]+'))) THEN 'id'
        WHEN NOT coalesce(regexp_matches(title, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'title'
        WHEN final_price IS NULL OR isnan(final_price) OR final_price < 0 THEN 'FinalPrice'
        WHEN NOT coalesce(d.is_valid, false) THEN 'releaseDate'
        WHEN NOT coalesce(regexp_matches(developer, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'Developer'
        WHEN NOT coalesce(regexp_matches(publisher, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'Publisher'
        WHEN NOT coalesce(regexp_matches(os1, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'OperatingSystem1'
        WHEN NOT (coalesce(json_type(product, '$.tags[0]'), 'NULL') IN ('NULL', 'VARCHAR') OR (json_type(product, '$.tags[0]') = 'BOOLEAN' AND json_extract_string(product, '$.tags[0]') = 'false') OR (json_type(product, '$.tags[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(product, '$.tags[0]') AS DOUBLE) = 0)) THEN 'Tag1'
        WHEN NOT (coalesce(json_type(product, '$.tags[1]'), 'NULL') IN ('NULL', 'VARCHAR') OR (json_type(product, '$.tags[1]') = 'BOOLEAN' AND json_extract_string(product, '$.tags[1]') = 'false') OR (json_type(product, '$.tags[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(product, '$.tags[1]') AS DOUBLE) = 0)) THEN 'Tag2'
        WHEN NOT (coalesce(json_type(product, '$.tags[2]'), 'NULL') IN ('NULL', 'VARCHAR') OR (json_type(product, '$.tags[2]') = 'BOOLEAN' AND json_extract_string(product, '$.tags[2]') = 'false') OR (json_type(product, '$.tags[2]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(product, '$.tags[2]') AS DOUBLE) = 0)) THEN 'Tag3'
        WHEN NOT (coalesce(json_type(product, '$.tags[3]'), 'NULL') IN ('NULL', 'VARCHAR') OR (json_type(product, '$.tags[3]') = 'BOOLEAN' AND json_extract_string(product, '$.tags[3]') = 'false') OR (json_type(product, '$.tags[3]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(product, '$.tags[3]') AS DOUBLE) = 0)) THEN 'Tag4'
        WHEN NOT (coalesce(json_type(product, '$.tags[4]'), 'NULL') IN ('NULL', 'VARCHAR') OR (json_type(product, '$.tags[4]') = 'BOOLEAN' AND json_extract_string(product, '$.tags[4]') = 'false') OR (json_type(product, '$.tags[4]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(product, '$.tags[4]') AS DOUBLE) = 0)) THEN 'Tag5'
        WHEN NOT (coalesce(json_type(product, '$.tags[5]'), 'NULL') IN ('NULL', 'VARCHAR') OR (json_type(product, '$.tags[5]') = 'BOOLEAN' AND json_extract_string(product, '$.tags[5]') = 'false') OR (json_type(product, '$.tags[5]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(product, '$.tags[5]') AS DOUBLE) = 0)) THEN 'Tag6'
        WHEN NOT (coalesce(json_type(product, '$.tags[6]'), 'NULL') IN ('NULL', 'VARCHAR') OR (json_type(product, '$.tags[6]') = 'BOOLEAN' AND json_extract_string(product, '$.tags[6]') = 'false') OR (json_type(product, '$.tags[6]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(product, '$.tags[6]') AS DOUBLE) = 0)) THEN 'Tag7'
        WHEN NOT (coalesce(json_type(product, '$.tags[7]'), 'NULL') IN ('NULL', 'VARCHAR') OR (json_type(product, '$.tags[7]') = 'BOOLEAN' AND json_extract_string(product, '$.tags[7]') = 'false') OR (json_type(product, '$.tags[7]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(product, '$.tags[7]') AS DOUBLE) = 0)) THEN 'Tag8'
        WHEN NOT (coalesce(json_type(product, '$.tags[8]'), 'NULL') IN ('NULL', 'VARCHAR') OR (json_type(product, '$.tags[8]') = 'BOOLEAN' AND json_extract_string(product, '$.tags[8]') = 'false') OR (json_type(product, '$.tags[8]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(product, '$.tags[8]') AS DOUBLE) = 0)) THEN 'Tag9'
        WHEN NOT (coalesce(json_type(product, '$.tags[9]'), 'NULL') IN ('NULL', 'VARCHAR') OR (json_type(product, '$.tags[9]') = 'BOOLEAN' AND json_extract_string(product, '$.tags[9]') = 'false') OR (json_type(product, '$.tags[9]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(product, '$.tags[9]') AS DOUBLE) = 0)) THEN 'Tag10'
        END AS failed_field
    FROM gog_flat f LEFT JOIN date_check d ON f.release_text = d.date_text
),
gog_games_checked AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id
                                     ORDER BY final_price ASC, fetched_at DESC, page ASC, item_pos ASC) AS rn
        FROM gog_checked
        WHERE final_price > 0 AND state = 'active' AND id IS NOT NULL
    )
    WHERE rn = 1
)