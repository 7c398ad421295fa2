-- uses: loaded_records
SELECT filename, line_no,
    v['filing_id']::INT AS filing_id, v['amend_id']::INT AS amend_id, v['line_item']::INT AS line_item,
    v['rec_type'] AS rec_type, v['form_type'] AS form_type, v['tran_id'] AS tran_id, v['entity_cd'] AS entity_cd,
    v['ctrib_naml'] AS ctrib_naml, v['ctrib_namf'] AS ctrib_namf, v['ctrib_namt'] AS ctrib_namt,
    v['ctrib_nams'] AS ctrib_nams, v['ctrib_city'] AS ctrib_city, v['ctrib_st'] AS ctrib_st,
    v['ctrib_zip4'] AS ctrib_zip4, v['ctrib_emp'] AS ctrib_emp, v['ctrib_occ'] AS ctrib_occ,
    v['ctrib_self'] AS ctrib_self, v['tran_type'] AS tran_type, v['rcpt_date']::DATE AS rcpt_date,
    v['date_thru']::DATE AS date_thru, v['amount']::DECIMAL(12, 2) AS amount, v['cum_ytd']::DECIMAL(12, 2) AS cum_ytd,
    v['cum_oth']::DECIMAL(12, 2) AS cum_oth, v['ctrib_dscr'] AS ctrib_dscr, v['cmte_id'] AS cmte_id,
    v['tres_naml'] AS tres_naml, v['tres_namf'] AS tres_namf, v['tres_namt'] AS tres_namt,
    v['tres_nams'] AS tres_nams, v['tres_city'] AS tres_city, v['tres_st'] AS tres_st, v['tres_zip4'] AS tres_zip4,
    v['intr_naml'] AS intr_naml, v['intr_namf'] AS intr_namf, v['intr_namt'] AS intr_namt,
    v['intr_nams'] AS intr_nams, v['intr_city'] AS intr_city, v['intr_st'] AS intr_st, v['intr_zip4'] AS intr_zip4,
    v['intr_emp'] AS intr_emp, v['intr_occ'] AS intr_occ, v['intr_self'] AS intr_self, v['cand_naml'] AS cand_naml,
    v['cand_namf'] AS cand_namf, v['cand_namt'] AS cand_namt, v['cand_nams'] AS cand_nams,
    v['office_cd'] AS office_cd, v['offic_dscr'] AS offic_dscr, v['juris_cd'] AS juris_cd,
    v['juris_dscr'] AS juris_dscr, v['dist_no'] AS dist_no, v['off_s_h_cd'] AS off_s_h_cd, v['bal_name'] AS bal_name,
    v['bal_num'] AS bal_num, v['bal_juris'] AS bal_juris, v['sup_opp_cd'] AS sup_opp_cd, v['memo_code'] AS memo_code,
    v['memo_refno'] AS memo_refno, v['bakref_tid'] AS bakref_tid, v['xref_schnm'] AS xref_schnm,
    v['xref_match'] AS xref_match, v['int_rate'] AS int_rate, v['intr_cmteid'] AS intr_cmteid
FROM loaded_records
WHERE snapshot = 'data_20221126' AND ends_with(filename, '/RCPT_CD.TSV')
