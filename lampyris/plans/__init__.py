"""Jobs: each reads the tables of a data folder and returns its result DataFrame.

Every job takes ``(spark, tables_dir)``; ``tables_dir`` holds one parquet
table per name (``meter_documents``, ``towns``, ``feed_messages``,
``flag_history``).
"""
