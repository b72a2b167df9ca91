-- What the streams count as they write must add up to the batch audit.
FROM {{quality_rule_audit}}
