SELECT archivo_id, status, inserted AS first_inserted, updated AS first_updated,
       0::BIGINT AS second_inserted, inserted + updated AS second_updated
FROM ${load_batches}
