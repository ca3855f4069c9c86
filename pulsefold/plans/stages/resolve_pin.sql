SELECT recording_id, id_kind, id_text, pwid FROM {{grouped_identities}}
