-- Staging rows with a comparable name. DuckDB lower-cases letter by letter, so Unicode's two
-- special cases are applied first: the dotted capital I, and a sigma that ends a word.
SELECT *, lower(regexp_replace(
    replace(trim(customer_name, {{functions/white_space}}), 'İ', 'i' || chr(775)),
    '(\p{L}\p{M}*)Σ(\P{L}|$)', '\1ς\2', 'g')) AS name
FROM staging_rows
