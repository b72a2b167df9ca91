SELECT * EXCLUDE (record) FROM {{post_objects}}
