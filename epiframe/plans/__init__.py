"""Named jobs over a folder of tables.

Every job is a function ``job(spark, tables_dir)`` that reads the Parquet
tables it needs from ``tables_dir`` and returns a DataFrame. Jobs that also
write files (reports, loaded tables, prediction folders, stream sinks) put
them in a fresh folder under the session's checkpoint root.
"""
