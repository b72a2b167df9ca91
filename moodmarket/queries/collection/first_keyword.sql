-- The keyword of highest priority that the enclosing query's `text` holds.
SELECT arg_min(k.keyword, priority) FROM asset_keywords k WHERE contains(lower(text), k.keyword)
