"""Data dictionary names of the published attributes that the analyses depend on."""

FIRST_NAME = "frst_nm"
LAST_NAME = "last_nm"
GENDER = "gendr_cd"
EDUCATION = "educn_persn_cd"
BIRTH_YEAR = "brth_yr_indiv_num"
BIRTH_MONTH = "brth_mth_indiv_num"
BIRTH_DAY = "brth_day_indiv_num"
AGE_CODE = "age_persn_in_2_yr_incrmt_cd"
HOUSEHOLD_RANK = "infer_rank_in_hshld"

ADDRESS_LINE_1 = "addr_ln_1"
ADDRESS_LINE_2 = "addr_ln_2"
CITY = "city_nm"
STATE = "st_cd"
POSTAL_CODE = "postl_cd"
AREA_INCOME = "totl_poptn_per_capita_incm_amt"

MAIL_BUYER = "prodt_purchs_via_mail_ind"
MAIL_RESPONDER = "collatrl_respdr_via_mail_ind"
