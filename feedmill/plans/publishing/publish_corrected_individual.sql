SELECT * EXCLUDE corrected REPLACE (
    corrected['postl_cd'] AS postl_cd,
    corrected['postl_ext_cd'] AS postl_ext_cd,
    corrected['dlvry_pnt_num'] AS dlvry_pnt_num)
FROM (
    SELECT consumer_key AS indiv_dtl_key, audit.*, person.*, corrected
    FROM published JOIN individuals USING (record_id)
    WHERE feed = 'consumer_feed' AND subject = 'indiv_dtl'
)
