SELECT record_id, len(reasons) = 0 AS kept, reasons AS rejection_reasons
FROM rule_verdicts
WHERE rule_set = 'standard'
