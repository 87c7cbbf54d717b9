WITH named AS (
    SELECT consumer_key, address_key, person.brth_yr_indiv_num AS yr, person.brth_mth_indiv_num AS mth,
        string_split(lower(person.frst_nm || ' ' || person.last_nm), '') AS letters
    FROM people
),
pairs AS (
    SELECT a.consumer_key AS left_key, b.consumer_key AS right_key, address_key AS addr_lnk_key,
        a.letters AS left_name, b.letters AS right_name, list_distinct(a.letters || b.letters) AS alphabet
    FROM named AS a JOIN named AS b USING (address_key, yr, mth) WHERE a.consumer_key < b.consumer_key
)
-- DuckDB counts edits of bytes, so each pair is respelled with one byte per letter.
SELECT left_key, right_key, addr_lnk_key, levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN left_name], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN right_name], '')
)::INTEGER AS edit_distance
FROM pairs WHERE edit_distance <= 2
