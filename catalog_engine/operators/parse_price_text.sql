-- uses: steam_flat
SELECT DISTINCT price_text, price FROM steam_flat WHERE price_text IS NOT NULL
