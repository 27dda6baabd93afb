-- However the files arrive, the stream ends where one load of all of them does.
SELECT * FROM ${upsert_measurements}
