SELECT unnest(labels) AS label, generate_subscripts(labels, 1) AS place
FROM (SELECT [
    'cvr_e530-pmnt_amount', 'debt-amt_incur', 'debt-amt_paid', 'expn-amount', 'f495p2-contribamt', 'latt-amount',
    'lccm-amount', 'lexp-amount', 'lexp-bene_amt', 'loan-loan_amt1', 'loan-loan_amt2', 'loan-loan_amt3',
    'loan-loan_amt4', 'loan-loan_amt5', 'loan-loan_amt6', 'loan-loan_amt7', 'loan-loan_amt8', 'loth-amount',
    'lpay-fees_amt', 'lpay-reimb_amt', 'lpay-advan_amt', 'rcpt-amount', 's401-amount', 's496-amount', 's497-amount',
    's498-amt_rcvd', 's498-amt_attrib', 'smry-amount_a', 'smry-amount_b', 'smry-amount_c', 'splt-elec_amount'
] AS labels)
