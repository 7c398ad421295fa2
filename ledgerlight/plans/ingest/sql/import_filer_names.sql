-- uses: loaded_records
SELECT filename, line_no, knit, v['xref_filer_id'] AS xref_filer_id, v['filer_id'] AS filer_id,
    v['filer_type'] AS filer_type, v['status'] AS status, v['effect_dt']::DATE AS effect_dt,
    v['naml'] AS naml, v['namf'] AS namf, v['namt'] AS namt, v['nams'] AS nams, v['adr1'] AS adr1, v['adr2'] AS adr2,
    v['city'] AS city, v['st'] AS st, v['zip4'] AS zip4, v['phon'] AS phon, v['fax'] AS fax, v['email'] AS email
FROM loaded_records
WHERE snapshot = 'data_20221126' AND ends_with(filename, '/FILERNAME_CD.TSV')
