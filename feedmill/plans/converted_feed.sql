-- Tables that the jobs' expected results are stated over, in DuckDB's dialect.
WITH pointer_lines AS (
    SELECT line_no, appended_at,
        nullif(regexp_replace(line_text, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS delivery
    FROM feed_pointer
),
announced AS (
    SELECT delivery, count(*) AS announcements, min(appended_at) AS announced_at
    FROM pointer_lines WHERE delivery IS NOT NULL GROUP BY delivery
),
current_delivery AS (
    SELECT arg_max(delivery, line_no) AS delivery FROM pointer_lines WHERE delivery IS NOT NULL
),
-- Every row, repeats included.
landed AS (
    SELECT record_id, delivery, landed_at, consumer_link, address_link,
        nullif(regexp_replace(consumer_link, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS consumer_key,
        nullif(regexp_replace(address_link, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS address_key
    FROM consumer_feed
),
current_rows AS (SELECT * FROM landed JOIN current_delivery USING (delivery)),
deliveries AS (
    SELECT delivery, count(*) AS row_count, count(DISTINCT consumer_key) AS distinct_keys,
        lag(delivery) OVER (ORDER BY delivery) AS previous_delivery
    FROM landed GROUP BY delivery
),
-- A consumer's last record in each delivery, and in the current one.
sightings AS (
    SELECT * FROM landed WHERE consumer_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery, consumer_key ORDER BY record_id DESC) = 1
),
consumers AS (SELECT * FROM sightings JOIN current_delivery USING (delivery)),
previous_consumers AS (
    SELECT * FROM sightings
    WHERE delivery = (SELECT previous_delivery FROM deliveries JOIN current_delivery USING (delivery))
),
typed_rows AS (
    SELECT record_id,
        nullif(regexp_replace(consumer_link, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS consumer_key,
        nullif(regexp_replace(address_link, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS address_key
    FROM typed_feed
),
text_cells AS (
    FROM (SELECT DISTINCT * EXCLUDE (delivery, landed_at) FROM consumer_feed)
    UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(* EXCLUDE record_id)))
),
native_cells AS (
    SELECT record_id, feed_dictionary.*, raw, lower(column_type) AS physical_type
    FROM (SELECT DISTINCT record_id, COLUMNS(* EXCLUDE record_id)::VARCHAR FROM typed_feed)
    UNPIVOT INCLUDE NULLS (raw FOR source_column IN (COLUMNS(* EXCLUDE record_id)))
    JOIN feed_dictionary USING (source_column)
    JOIN (DESCRIBE typed_feed) ON column_name = source_column
),
-- Both feeds in long form, native numbers spelled as text that converts to the same value.
raw_cells AS (
    SELECT 'consumer_feed' AS feed, record_id, output_name, raw
    FROM text_cells JOIN feed_dictionary USING (source_column)
    UNION ALL
    SELECT 'typed_feed', record_id, output_name,
        CASE WHEN physical_type = 'boolean' THEN TRY_CAST(raw AS BOOLEAN)::INTEGER::VARCHAR
            WHEN physical_type = 'double' AND target_type LIKE '%int'
                THEN coalesce(TRY_CAST(trunc(TRY_CAST(raw AS DOUBLE)) AS BIGINT)::VARCHAR, raw)
            ELSE raw END
    FROM native_cells
),
spellings AS (
    SELECT raw, type, regexp_replace(raw, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS trimmed,
        regexp_full_match(trimmed, CASE WHEN type LIKE '%int' THEN '[+-]?[0-9]+'
            ELSE '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' END) AS is_well_formed
    FROM (
        SELECT DISTINCT raw, unnest([target_type, corrected_type]) AS type
        FROM (SELECT DISTINCT output_name, raw FROM raw_cells) JOIN feed_dictionary USING (output_name)
    )
),
conversions AS (
    SELECT *, CASE
        WHEN type = 'string' THEN nullif(trimmed, '')
        WHEN NOT is_well_formed THEN NULL
        WHEN type = 'tinyint' THEN TRY_CAST(trimmed AS TINYINT)::VARCHAR
        WHEN type = 'smallint' THEN TRY_CAST(trimmed AS SMALLINT)::VARCHAR
        WHEN type = 'int' THEN TRY_CAST(trimmed AS INTEGER)::VARCHAR
        WHEN abs(TRY_CAST(trimmed AS DECIMAL(18, 2))) < 10 ** (TRY_CAST(type[9] AS INTEGER) - 2)
            THEN TRY_CAST(trimmed AS DECIMAL(18, 2))::VARCHAR
        END AS value
    FROM spellings
),
-- One row per record and attribute, with its converted values as text.
all_cells AS (
    SELECT feed, record_id, entry.*, cell.raw, declared.trimmed, declared.is_well_formed,
        coalesce(declared.trimmed <> '', false) AS is_filled,
        declared.value, corrected.value AS corrected_value
    FROM raw_cells AS cell
    JOIN feed_dictionary AS entry USING (output_name)
    LEFT JOIN conversions AS declared ON declared.raw = cell.raw AND declared.type = target_type
    LEFT JOIN conversions AS corrected ON corrected.raw = cell.raw AND corrected.type = corrected_type
),
cells AS (SELECT * EXCLUDE feed FROM all_cells WHERE feed = 'consumer_feed'),
-- One row per record and subject, with its values by output name.
all_subjects AS (
    SELECT feed, record_id, subject,
        map(list(output_name), list(value)) AS declared,
        map(list(output_name), list(corrected_value)) AS corrected,
        map(list(output_name), list(if(target_type = 'string', raw, value))) AS verbatim,
        string_agg(coalesce(value, ''), '|' ORDER BY col_pos)
            FILTER (target_type <> 'string') AS numeric_values
    FROM all_cells GROUP BY ALL
),
subjects AS (SELECT * EXCLUDE feed FROM all_subjects WHERE feed = 'consumer_feed'),
-- The seven header columns of each row of the current and of the typed delivery.
headers AS (
    SELECT feed, record_id, consumer_key, {
        'cret_ts': TIMESTAMPTZ '2024-06-01 00:00:00+00', 'chnl_cd': 'VENDOR', 'chnl_src_cd': 'VENDOR',
        'addr_lnk_key': address_key, 'hshld_lnk_key': address_key, 'curr_rcd_ind': 'Y'} AS audit
    FROM (
        SELECT 'consumer_feed' AS feed, record_id, consumer_key, address_key FROM current_rows
        UNION ALL SELECT 'typed_feed', * FROM typed_rows
    )
),
published AS (SELECT * FROM headers JOIN all_subjects USING (feed, record_id)),
all_individuals AS (
    SELECT feed, record_id, variant, {
        'frst_nm': m['frst_nm'], 'mid_init_nm': m['mid_init_nm'], 'last_nm': m['last_nm'],
        'addr_ln_1': m['addr_ln_1'], 'addr_ln_2': m['addr_ln_2'], 'st_nm': m['st_nm'],
        'st_dirctn_cd': m['st_dirctn_cd'], 'addr_comprs_txt': m['addr_comprs_txt'],
        'city_nm': m['city_nm'], 'st_cd': m['st_cd'],
        'postl_cd': m['postl_cd']::TINYINT,
        'postl_ext_cd': m['postl_ext_cd']::SMALLINT,
        'pfx_txt': m['pfx_txt'],
        'use_num': m['use_num']::TINYINT,
        'dlvry_pnt_num': m['dlvry_pnt_num']::SMALLINT,
        'gendr_cd': m['gendr_cd'],
        'brth_day_indiv_num': m['brth_day_indiv_num']::SMALLINT,
        'brth_mth_indiv_num': m['brth_mth_indiv_num']::SMALLINT,
        'brth_yr_indiv_num': m['brth_yr_indiv_num']::SMALLINT,
        'occup_persn_cd': m['occup_persn_cd'], 'occup_dtl_persn_cd': m['occup_dtl_persn_cd'],
        'educn_persn_cd': m['educn_persn_cd']::TINYINT,
        'pltcl_party_persn_cd': m['pltcl_party_persn_cd'], 'race_persn_cd': m['race_persn_cd'],
        'bus_ownr_persn_cd': m['bus_ownr_persn_cd'],
        'study_grp_ind': m['study_grp_ind']::TINYINT,
        'antq_grp_ind': m['antq_grp_ind']::TINYINT,
        'electrnc_cmpt_grp_ind': m['electrnc_cmpt_grp_ind']::TINYINT,
        'arng_nutrtn_ind': m['arng_nutrtn_ind']::TINYINT,
        'exrcs_hlth_grp_ind': m['exrcs_hlth_grp_ind']::TINYINT,
        'home_imprvmt_grp_ind': m['home_imprvmt_grp_ind']::TINYINT,
        'entmt_grp_ind': m['entmt_grp_ind']::TINYINT,
        'outsd_acty_grp_ind': m['outsd_acty_grp_ind']::TINYINT,
        'phy_acty_grp_ind': m['phy_acty_grp_ind']::TINYINT,
        'trvl_grp_ind': m['trvl_grp_ind']::TINYINT,
        'fund_or_financ_grp_ind': m['fund_or_financ_grp_ind']::TINYINT,
        'totl_mthd_of_paymt_amex_card_cnt': m['totl_mthd_of_paymt_amex_card_cnt']::INTEGER,
        'totl_mthd_of_paymt_vstr_card_cnt': m['totl_mthd_of_paymt_vstr_card_cnt']::INTEGER,
        'infer_rank_in_hshld': m['infer_rank_in_hshld']::TINYINT} AS person
    FROM (
        SELECT feed, record_id,
            unnest(['declared', 'verbatim']) AS variant, unnest([declared, verbatim]) AS m
        FROM all_subjects WHERE subject = 'indiv_dtl'
    )
),
individuals AS (
    SELECT record_id, person FROM all_individuals WHERE feed = 'consumer_feed' AND variant = 'declared'
),
-- The attributes of other subjects that analyses use.
facts AS (
    SELECT record_id,
        (max(value) FILTER (output_name = 'totl_poptn_per_capita_incm_amt'))::INTEGER AS income,
        max(value) FILTER (output_name = 'prodt_purchs_via_mail_ind') AS mail_buyer,
        max(value) FILTER (output_name = 'collatrl_respdr_via_mail_ind') AS responder,
        max(corrected_value) FILTER (output_name = 'postl_cd') AS postal_code
    FROM cells GROUP BY record_id
),
people AS (SELECT * FROM consumers JOIN individuals USING (record_id) JOIN facts USING (record_id)),
set_flags AS (
    SELECT * FROM consumers JOIN cells USING (record_id) WHERE target_type = 'tinyint' AND value = '1'
)
