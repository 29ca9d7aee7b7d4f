"""Writers: Avro files, relational tables over JDBC (append, upsert, schema evolution)."""
