-- uses: gog_flat
SELECT page, item_pos, id,
       json_extract_string(product, '$.tags[0]') AS tag1, json_extract_string(product, '$.tags[1]') AS tag2,
       json_extract_string(product, '$.tags[2]') AS tag3, json_extract_string(product, '$.tags[3]') AS tag4,
       json_extract_string(product, '$.tags[4]') AS tag5, json_extract_string(product, '$.tags[5]') AS tag6,
       json_extract_string(product, '$.tags[6]') AS tag7, json_extract_string(product, '$.tags[7]') AS tag8,
       json_extract_string(product, '$.tags[8]') AS tag9, json_extract_string(product, '$.tags[9]') AS tag10
FROM gog_flat
