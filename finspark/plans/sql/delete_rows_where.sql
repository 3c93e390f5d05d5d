SELECT arap_id, state FROM instalments WHERE NOT COALESCE(state <> 1, false)
